import math
import random

import numpy as np

from hazecast.operators.surroundings import (
    compare_with_neighbours,
    aggregate_pollution_by_wind,
)
from tests.helpers import (
    NAN,
    SITE_SERIES_SCHEMA,
    make_df,
    report,
    site_weather,
    collect_tuples,
)

LOCATIONS_SCHEMA = "location_id bigint, lat double, lon double"


def test_hours_are_grouped_by_wind_sector(spark):
    points = enumerate([40, 20, 6, 10, 99, 99])
    series_df = make_df(
        spark, SITE_SERIES_SCHEMA, [(1, hour, level) for hour, level in points]
    )
    weather_df = site_weather(
        spark,
        *[report(1, 0, winddir=direction) for direction in (350, 10, 10)],
        report(1, 1.5, winddir=337.5),
        report(1, 2, winddir=22.5, windspeed=None),
        report(1, 3, winddir=None, windspeed=1),
        report(1, 4, winddir=NAN),
    )
    assert collect_tuples(aggregate_pollution_by_wind(series_df, weather_df)) == [
        (1, "N", 2, 30, 0.5, 11),
        (1, "NE", 1, 6, 0, -13),
        (1, "calm", 1, 10, 0, -9),
    ]


def test_neighbour_means_match_brute_force_search(spark, any_limits):
    rng = random.Random(13)
    coords = {
        site: (rng.uniform(-0.3, 0.3), rng.uniform(-0.3, 0.3)) for site in range(25)
    }
    coords |= dict.fromkeys(range(25, 40), (0.01, 0.01))
    levels = [
        (site, hour, rng.random())
        for site in coords
        for hour in (0, 1)
        if site % 7 != hour
    ]

    def is_neighbour(site, other):
        coord_pairs = zip(coords[site], coords[other])
        return all(
            abs(math.floor(10 * a) - math.floor(10 * b)) <= 1 for a, b in coord_pairs
        )

    expected = []
    for site, hour, _ in levels:
        other_levels = {
            other: level
            for other, other_hour, level in levels
            if other_hour == hour and other != site
        }
        neighbour_levels = [
            level for other, level in other_levels.items() if is_neighbour(site, other)
        ]
        expected.append(
            (
                site,
                hour,
                len(neighbour_levels),
                round(np.mean(neighbour_levels), 6) if neighbour_levels else None,
            )
        )
    locations_df = make_df(
        spark, LOCATIONS_SCHEMA, [(site, *lat_lon) for site, lat_lon in coords.items()]
    )
    result_df = compare_with_neighbours(
        make_df(spark, SITE_SERIES_SCHEMA, levels), locations_df
    )
    assert (
        collect_tuples(
            result_df, "location_id", "datetime", "n_neighbours", "neighbour_mean"
        )
        == expected
    )


def test_neighbours_match_across_antimeridian_and_require_coordinates(spark):
    locations = [
        (1, 0, 179.99),
        (2, 0, -179.99),
        (3, NAN, 0),
        (4, NAN, 0),
        (5, 0, None),
    ]
    series_df = make_df(
        spark, SITE_SERIES_SCHEMA, [(site, 0, site) for site in range(1, 7)]
    )
    result_df = compare_with_neighbours(
        series_df, make_df(spark, LOCATIONS_SCHEMA, locations)
    )
    assert collect_tuples(result_df, "location_id", "n_neighbours", "local_excess") == [
        (1, 1, -1),
        (2, 1, 1),
        *[(site, 0, None) for site in range(3, 7)],
    ]

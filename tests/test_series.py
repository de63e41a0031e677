from datetime import date

import numpy as np
import pytest

from hazecast.operators import air_quality, calibration, gaps, hourly, trimming
from hazecast.operators.validation import summarize_feed_quality
from tests.helpers import (
    INF,
    NAN,
    SITE_SERIES_SCHEMA,
    make_df,
    reading,
    readings,
    collect_tuples,
)


@pytest.fixture
def network(spark):
    return readings(
        spark,
        *[
            reading(1, hour, value)
            for hour, value in [(0, 10), (0.5, 20), (1, 30), (1.5, 1000)]
        ],
        *[
            reading(2, *point, site=2)
            for point in [(0, 40), (1, 40), (2, NAN), (2, INF)]
        ],
        reading(3, 3, -7, site=None),
        reading(None, 0, 5),
        reading(4, 0, 5, parameter="PM25"),
        reading(4, 0, 6, parameter="pm25 "),
    )


def test_sensors_are_weighted_equally_after_trimming(network, any_limits):
    assert collect_tuples(hourly.hourly_series(network)) == [
        (0, 2, 27.5),
        (1, 2, 35),
        (3, 1, -7),
    ]


def test_cutoffs_are_interpolated_and_do_not_trim_constant_sensors(network):
    cutoffs_df = trimming.compute_sensor_cutoffs(
        trimming.filter_valid_readings(network)
    )
    assert collect_tuples(cutoffs_df) == [
        (1, 4, 970.9, 1),
        (2, 2, 40, 0),
        (3, 1, -7, 0),
    ]


@pytest.mark.parametrize("parameter", [None, ""])
def test_filter_parameter_is_noop_without_pollutant(network, parameter):
    assert trimming.filter_parameter(network, parameter).count() == network.count()


def test_cutoff_includes_rows_with_null_timestamp_or_site(spark):
    readings_df = readings(
        spark,
        *[reading(1, 0, 1), reading(1, 1, 2), reading(1, None, 50)],
        *[reading(2, 0, 3), reading(2, 1, 4, site=9), reading(2, 2, 50, site=None)],
    )
    series_df = hourly.hourly_series(readings_df, series=["location_id"])
    assert collect_tuples(series_df) == [(1, 0, 2, 2), (1, 1, 1, 2), (9, 1, 1, 4)]


def test_empty_input_returns_empty_series(spark):
    assert collect_tuples(hourly.hourly_series(readings(spark))) == []


def test_pollutant_name_variants_form_separate_series(network):
    midnight_rows = [
        row
        for row in collect_tuples(hourly.build_pollutant_series(network))
        if row[1] == 0
    ]
    assert midnight_rows == [
        ("PM25", 0, 1, 5),
        ("pm25", 0, 2, 27.5),
        ("pm25 ", 0, 1, 6),
    ]


def test_district_names_are_normalized(spark):
    sites = [(1, "ÉCLUSE "), (2, " écluse"), (3, "  "), (4, None)]
    locations_df = make_df(spark, "location_id bigint, district string", sites)
    rows = [reading(i, 0, i, site=site) for i, site in enumerate([1, 2, 3, 4, 5, None])]
    series_df = hourly.build_district_series(readings(spark, *rows), locations_df)
    assert collect_tuples(series_df) == [("unknown", 0, 4, 3.5), ("écluse", 0, 2, 0.5)]


def test_trim_impact_includes_fully_trimmed_hour(spark):
    rows = [reading(1, 0, 1), reading(1, 0, 3), reading(1, 1, 99), reading(2, 0, 8)]
    impact_df = hourly.compute_trim_impact(readings(spark, *rows))
    assert collect_tuples(impact_df) == [(0, 3, 0, 4, 5, 5), (1, 1, 1, 99, 99, None)]


def test_only_short_gaps_are_filled(spark):
    series_df = make_df(
        spark, SITE_SERIES_SCHEMA, [(1, 0, 0), (1, 4, 8), (1, 9, 1), (2, 50, 5)]
    )
    assert collect_tuples(gaps.fill_gaps(series_df)) == [
        (1, 0, 0, "observed", 0),
        *[(1, hour, 2 * hour, "filled", 3) for hour in (1, 2, 3)],
        (1, 4, 8, "observed", 0),
        *[(1, hour, None, "missing", 4) for hour in (5, 6, 7, 8)],
        (1, 9, 1, "observed", 0),
        (2, 50, 5, "observed", 0),
    ]


def test_outage_detection_uses_per_sensor_reporting_interval(spark, any_limits):
    hours_by_sensor = {
        1: [*range(30), 32, 32, 36],
        2: [0, 24, 48, 96],
        3: [0, 0.25, 0.5, 0.75, 2.75],
        4: [5],
    }
    rows = [
        reading(sensor, hour, 1)
        for sensor, hours in hours_by_sensor.items()
        for hour in hours
    ]
    outages_df = gaps.find_outages(readings(spark, *rows, reading(1, 34, NAN)))
    assert collect_tuples(outages_df) == [(1, 32, 36, 4 * 3600, 3600)]


def test_day_at_threshold_is_not_flagged_poor(spark):
    series_df = make_df(
        spark, SITE_SERIES_SCHEMA, [(1, 0, 10), (1, 23, 20 + 1e-9), (1, 24, 15.1)]
    )
    assert collect_tuples(
        air_quality.summarize_days(series_df), "day", "n_hours", "poor"
    ) == [
        (date(2024, 1, 1), 2, False),
        (date(2024, 1, 2), 1, True),
    ]


def test_episodes_cross_midnight_but_not_gaps_or_sites(spark):
    levels = [
        (1, 23, 40),
        (1, 24, 50),
        (1, 26, 60),
        (1, 27, 35),
        (1, 28, 36),
        (2, 25, 70),
    ]
    assert collect_tuples(
        air_quality.find_episodes(make_df(spark, SITE_SERIES_SCHEMA, levels))
    ) == [
        (1, 23, 24, 2, 50, 45),
        (1, 26, 26, 1, 60, 60),
        (1, 28, 28, 1, 36, 36),
        (2, 25, 25, 1, 70, 70),
    ]


def test_cleanest_hours_break_ties_by_hour_of_day(spark):
    levels = [
        (1, 0, 9),
        (1, 1, 2 + 1e-9),
        (1, 2, 1),
        (1, 170, 3),
        (1, 3, 1),
        (1, 24, 5),
    ]
    ranked_df = air_quality.rank_cleanest_hours(
        make_df(spark, SITE_SERIES_SCHEMA, levels)
    )
    ranks = collect_tuples(ranked_df, "day_of_week", "place", "hour", "n_days")
    assert ranks == [(0, 1, 3, 1), (0, 2, 1, 1), (0, 3, 2, 2), (1, 1, 0, 1)]


def test_cleanest_window_uses_contiguous_daytime_hours(spark):
    levels = {5: 0, 6: 9, 7: 5, 8: 5 + 1e-9, 9: 5, 10: 30, 12: 1, 19: 20, 20: 1, 21: 0}
    series_df = make_df(
        spark,
        SITE_SERIES_SCHEMA,
        [*[(1, *point) for point in levels.items()], (2, 12, 1)],
    )
    assert collect_tuples(
        air_quality.find_cleanest_window(series_df, "pm25_hourly_avg")
    ) == [(1, 7, 9, 5, 17.5)]


def test_feed_quality_distinguishes_duplicates_from_conflicts(spark):
    readings_df = readings(
        spark,
        *[reading(1, 0, 5), reading(1, 0, 5, received=4), reading(1, 0, NAN)],
        *[reading(1, 1, -1), reading(1, 1, 2), reading(1, 1, 3, parameter="no2")],
        *[reading(None, None, 1, site=None), reading(None, None, 2)],
    )
    assert collect_tuples(summarize_feed_quality(readings_df)) == [
        (None, 2, 2, 1, 0, 0, 0, 0, 0),
        (1, 6, 0, 0, 1, 1, 1, 3, 1),
    ]


def test_offsets_recover_constant_bias(spark, any_limits):
    biases = {1: -2, 2: 2}
    rows = [
        (sensor, hour, 10 + hour + biases[sensor])
        for sensor in biases
        for hour in range(30)
    ]
    schema = "sensors_id bigint, datetime timestamp, pm25_hourly double"
    offsets_df = calibration.estimate_offsets(
        make_df(spark, schema, [*rows, (3, 99, 50)]), passes=2
    )
    assert collect_tuples(offsets_df) == [(1, 30, -2, 0), (2, 30, 2, 0), (3, 1, 0, 0)]


@pytest.mark.parametrize("max_passes", [2, 20])
def test_sigma_clipping_matches_numpy_reference(spark, max_passes):
    samples = np.random.default_rng(4).normal(10, 1, 200).tolist()
    values_by_sensor = {
        1: [*samples, -999, 30, 1e4, 1e8, 1e12],
        2: [0.1] * 900,
        3: [5.0],
        4: samples * 3,
    }
    expected = []
    for sensor, values in values_by_sensor.items():
        inliers, passes = np.array(values), 0
        while passes < max_passes:
            is_outlier = abs(inliers - inliers.mean()) > 4 * inliers.std() + 1e-6
            if not is_outlier.any():
                break
            inliers, passes = inliers[~is_outlier], passes + 1
        expected.append(
            (
                sensor,
                len(values),
                len(inliers),
                passes,
                inliers.min(),
                inliers.max(),
                inliers.mean(),
            )
        )

    rows = [
        reading(sensor, 0, value)
        for sensor, values in values_by_sensor.items()
        for value in values
    ]
    clipped_df = calibration.sigma_clip(readings(spark, *rows), max_passes=max_passes)
    np.testing.assert_allclose(
        collect_tuples(clipped_df.drop("parameter")), expected, atol=1e-6
    )

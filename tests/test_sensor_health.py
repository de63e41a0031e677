from itertools import groupby

import numpy as np
import pytest

from hazecast.operators.sensor_health import find_stuck_periods, measure_drift
from tests.helpers import NAN, make_df, reading, readings, collect_tuples

SENSOR_HOURLY_SCHEMA = "sensors_id bigint, datetime timestamp, pm25_hourly double"


def test_stuck_period_spans_gaps_but_ends_on_value_change(spark):
    rows = [reading(1, hour, 7) for hour in (0, 0, 0.5, 1, 9, 10, 11, 12, None)]
    rows += [
        reading(1, 1.5, NAN),
        reading(1, 10.5, 8),
        reading(1, 5, 3, parameter="no2"),
    ]
    rows += [reading(None, hour, 7) for hour in range(9)]
    actual = find_stuck_periods(readings(spark, *rows), fewest_hours=3)
    assert collect_tuples(actual) == [(1, "pm25", 0, 9, 3, 5, 7)]


def test_stuck_periods_match_reference_implementation(spark):
    values = np.random.default_rng(12).choice([0.0, 1.5], 400, p=[0.8, 0.2]).tolist()
    expected = []
    for value, run in groupby(enumerate(values), key=lambda point: point[1]):
        hours = [hour for hour, _ in run]
        if len(hours) >= 6:
            expected.append((hours[0], hours[-1], len(hours), value))
    rows = [reading(1, hour, value) for hour, value in enumerate(values)]
    actual = find_stuck_periods(readings(spark, *rows))
    assert (
        collect_tuples(actual, "first_hour", "last_hour", "n_hours", "value")
        == expected
    )


def test_distinguishes_drift_from_constant_offset_and_shared_trend(spark, any_limits):
    faults = {0: lambda hour: hour / 12, 1: lambda hour: 30}
    rows = [
        (sensor, hour, hour + faults.get(sensor, lambda hour: 0)(hour))
        for sensor in range(11)
        for hour in range(97)
    ]
    non_overlapping_rows = [(99, 500 + hour, hour) for hour in range(97)]
    actual = measure_drift(
        make_df(spark, SENSOR_HOURLY_SCHEMA, rows + non_overlapping_rows)
    ).collect()
    actual = {row["sensors_id"]: row for row in actual}
    assert [sensor for sensor, row in actual.items() if row["drifting"]] == [0]
    assert sorted(actual) == [*range(11), 99]
    assert actual[99] == (99, 0, None, None, None, None, None)
    assert actual[0][1:6] == pytest.approx((97, 1, 2, 8, 1))
    assert actual[1]["drift_per_day"] == pytest.approx(-0.2)


def test_single_overlapping_hour_has_no_trend(spark):
    actual = measure_drift(
        make_df(spark, SENSOR_HOURLY_SCHEMA, [(1, 0, 5), (2, 0, 3)]), fewest_hours=1
    )
    no_trend = (None, None, None, False)
    assert collect_tuples(actual) == [(1, 1, 2, *no_trend), (2, 1, -2, *no_trend)]

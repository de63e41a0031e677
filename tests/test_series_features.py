"""Tests that per-series features match whether a series fits in one task or spans several."""

import random

import pandas as pd
import pytest

from hazecast.operators.features import (
    build_features_by_series,
    split_and_build_features,
)
from hazecast.operators.training_table import join_weather, split_chronologically
from hazecast.schemas import BY_SITE, MEASURES, TARGET
from hazecast.session import TASK_ROWS, configured, stage
from tests.compare import as_pandas
from tests.helpers import NAN, make_df

SITE_HOUR_SCHEMA = "location_id bigint, datetime timestamp"


@pytest.fixture(scope="module")
def joined(spark):
    """Site series of 60, 30 and 1 hours with duplicate hours and sparse, all-null and constant weather."""
    rng = random.Random(4)
    site_hours = [
        (site, hour)
        for site, length in enumerate((60, 30, 1))
        for hour in range(length)
    ]
    levels = [(*key, rng.uniform(1, 40)) for key in site_hours]
    reports = [
        (*key, rng.choice([None, NAN, *range(9)]), rng.random(), None, 0.1, 90.0)
        for key in site_hours + site_hours[1::7]
    ]
    measures_ddl = ", ".join(f"{measure} double" for measure in MEASURES)
    hourly_df = make_df(spark, f"{SITE_HOUR_SCHEMA}, {TARGET} double", levels)
    return stage(
        join_weather(
            hourly_df,
            make_df(spark, f"{SITE_HOUR_SCHEMA}, {measures_ddl}", reports),
            BY_SITE,
        )
    )


def test_features_are_independent_of_task_row_limit(spark, joined):
    def to_sorted_pandas(df):
        return as_pandas(df).sort_values(["location_id", "position"], ignore_index=True)

    expected = to_sorted_pandas(
        build_features_by_series(split_chronologically(joined, BY_SITE), BY_SITE)
    )
    for max_task_rows in ("1000", "50"):
        with configured(spark, {TASK_ROWS: max_task_rows}):
            actual = to_sorted_pandas(split_and_build_features(joined, BY_SITE))
        pd.testing.assert_frame_equal(actual, expected, rtol=1e-12, atol=1e-12)


def test_short_series_are_shuffled_once(joined, capsys):
    split_and_build_features(joined, BY_SITE).explain()
    assert capsys.readouterr().out.count("Exchange") == 1

"""Tests that single-shuffle row numbers and lags for all sites match the two-step result."""

import numpy as np
import pytest

from hazecast.operators.features import FeatureSpec
from hazecast.operators.pooling import build_pooled_table_with_lags
from hazecast.operators.training_table import split_chronologically
from hazecast.schemas import BY_SITE, TARGET
from hazecast.session import BROADCAST_BYTES, TASK_ROWS, configured, materialize
from tests.helpers import INF, NAN, make_df

SCHEMA = f"location_id bigint, datetime timestamp, {TARGET} double, temperature double"
SPEC = FeatureSpec(lags=(1, 24, -2), windows=(6, 24, 500))


def collect_sorted_by_position(rows):
    return [
        repr(row) for row in sorted(rows.collect(), key=lambda row: row["position"])
    ]


@pytest.fixture(scope="module")
def rows(spark):
    rng, records = np.random.default_rng(12), []
    for site in [None, *range(-3, 20)]:
        for hour in [None, *rng.permutation(60)[: rng.integers(50)].tolist()]:
            level = [None, NAN, INF, *rng.normal(size=17)][rng.integers(20)]
            temperatures = [2.0, None, 2.0, -1.0][: rng.choice([1, 1, 4])]
            records += [
                (site, hour, level, temperature) for temperature in temperatures
            ]
    return materialize(make_df(spark, SCHEMA, records))


@pytest.fixture(scope="module")
def expected(rows):
    return collect_sorted_by_position(
        SPEC.add_history(split_chronologically(rows, tie_breaks=BY_SITE), BY_SITE)
    )


@pytest.mark.parametrize("limits", [{}, {BROADCAST_BYTES: "0"}])
def test_small_sites_match_reference_without_window_function(
    spark, rows, expected, limits, monkeypatch
):
    monkeypatch.setattr(
        FeatureSpec, "add_history", lambda *_: pytest.fail("shuffled again")
    )
    with configured(spark, limits):
        assert (
            collect_sorted_by_position(
                build_pooled_table_with_lags(rows, SPEC, sized_by=rows.union(rows))
            )
            == expected
        )


def test_site_exceeding_task_row_limit_is_split(spark, rows, expected, monkeypatch):
    monkeypatch.setattr(
        type(rows), "repartitionById", lambda *_: pytest.fail("kept whole")
    )
    with configured(spark, {TASK_ROWS: "20"}):
        assert (
            collect_sorted_by_position(build_pooled_table_with_lags(rows, SPEC))
            == expected
        )


def test_empty_input_returns_empty_table(rows):
    assert (
        build_pooled_table_with_lags(rows.where("false"), SPEC, sized_by=rows).collect()
        == []
    )

"""Tests for building the pooled model's examples from the source tables."""

import pytest

from hazecast.operators import training_table
from hazecast.plans.features import pooled_examples, build_pooled_table
from hazecast.schemas import BY_SITE
from tests.helpers import (
    reading,
    readings,
    make_seasonal_data,
    site_weather,
    collect_tuples,
)


def test_examples_match_pooled_table_without_global_sort(spark, tmp_path, monkeypatch):
    levels, reports = make_seasonal_data(40, sites=(1, 2, 3))
    readings_df = readings(
        spark, *[reading(site, hour, level, site) for site, hour, level in levels]
    )
    readings_df.write.parquet(str(tmp_path / "readings.parquet"))
    weather_df = site_weather(spark, *reports, *reports[::9])
    weather_df.write.parquet(str(tmp_path / "site_weather.parquet"))
    pooled_df = build_pooled_table(spark, str(tmp_path))
    monkeypatch.setattr(
        training_table, "number_rows", lambda *_, **__: pytest.fail("sorted")
    )
    examples = pooled_examples(spark, str(tmp_path))
    expected = examples.spec.add_history(pooled_df, BY_SITE)
    assert collect_tuples(examples.rows, *expected.columns) == collect_tuples(expected)
    assert (examples.n_rows, examples.n_train) == (
        pooled_df.count(),
        pooled_df.count() * 4 // 5,
    )

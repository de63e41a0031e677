"""Tests for the history table that live scoring uses to look up lag features."""

from types import SimpleNamespace

import pytest
from pyspark.sql import Window

from hazecast.models.forecaster import Forecaster
from hazecast.operators.features import FeatureSpec
from hazecast.schemas import TARGET
from hazecast.streaming.scoring import LiveScoring
from tests.helpers import make_df, report, site_weather, collect_tuples


def test_lags_span_gaps_within_each_site_without_window_function(
    spark, tmp_path, monkeypatch
):
    model = SimpleNamespace(
        spec=FeatureSpec(lags=(1, 3), windows=(2,)),
        predict_from_history=lambda df: df.withColumn("prediction", df.temperature),
    )
    monkeypatch.setattr(Forecaster, "load", lambda *_: model)
    monkeypatch.setattr(
        Window, "partitionBy", lambda *_: pytest.fail("a window was used")
    )
    sites = range(20)
    series = [(400, 16), (0, 2), (4, 8), (1, 4)]
    schema = f"location_id bigint, datetime timestamp, {TARGET} double"
    job = LiveScoring(spark, str(tmp_path), "unused")
    job.store_history(
        make_df(spark, schema, [(site, *point) for site in sites for point in series])
    )
    lags_by_hour = {
        0: (None, None, None),
        1: (2, None, 2),
        4: (4, None, 3),
        5: (8, 2, 6),
        400: (8, 2, 6),
        401: (16, 4, 12),
    }
    job.process(
        site_weather(
            spark, *[report(site, hour) for site in sites for hour in lags_by_hour]
        ),
        0,
    )
    expected = [
        (site, hour, *lags, 1) for site in sites for hour, lags in lags_by_hour.items()
    ]
    assert collect_tuples(job.predictions.read()) == expected

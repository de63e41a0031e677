"""Tests that forecast replay collects only the history its forecast origins need."""

from types import SimpleNamespace

from hazecast.models import horizons
from hazecast.operators.features import FeatureSpec
from hazecast.schemas import TARGET
from tests.helpers import (
    forecast,
    make_forecasts,
    make_df,
    get_query_plan,
    collect_tuples,
)


def test_origin_history_collects_only_latest_training_rows(spark, monkeypatch, capsys):
    hours = [*range(60), 30, 30, 49]
    df = make_df(
        spark,
        f"location_id bigint, datetime timestamp, {TARGET} double, split string",
        [(1, hour, hour, "train" if hour < 50 else "holdout") for hour in hours],
    )
    monkeypatch.setattr(
        horizons, "forecast_from_origins", lambda _, origins_df, *args: origins_df
    )
    model = SimpleNamespace(spec=FeatureSpec(), target=TARGET)
    forecasts_df = make_forecasts(
        spark, *[forecast(1, issued_at, 70) for issued_at in (49, 50, 58)]
    )
    origins_df = horizons.replay_forecasts(model, df, forecasts_df)
    assert "WindowGroupLimit" in get_query_plan(origins_df, capsys)
    assert collect_tuples(origins_df) == [
        (
            1,
            origin,
            sorted((hour for hour in hours if hour <= origin), reverse=True)[:24],
        )
        for origin in (50, 58)
    ]

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from hazecast.jobs.scoring import apply_weather_scaler, store_weather_scaler
from hazecast.operators import diagnostics, scaling
from hazecast.operators.features import (
    FeatureSpec,
    add_cyclical_features,
    build_features_by_series,
)
from hazecast.operators.training_table import (
    join_weather,
    split_chronologically,
    build_training_table,
)
from hazecast.schemas import BY_SITE
from tests.helpers import (
    INF,
    NAN,
    SITE_SERIES_SCHEMA,
    at,
    make_skewed_df,
    make_df,
    max_partition_fraction,
    report,
    site_weather,
    collect_tuples,
)


def test_weather_join_matches_exact_timestamps_and_keeps_duplicates(spark):
    series_df = make_df(spark, SITE_SERIES_SCHEMA, [(1, 0, 9), (1, 1, 9)]).withColumn(
        "source", lit("a")
    )
    weather_df = site_weather(
        spark, report(1, 0, NAN), report(1, 0, 2), report(1, 1.5), report(1, None)
    )
    joined_df = join_weather(
        series_df, weather_df.withColumn("source", lit("b")), BY_SITE
    )
    actual = collect_tuples(
        joined_df, "datetime", "temperature", "source_x", "source_y"
    )
    assert actual == [(0, None, "a", "b"), (0, 2, "a", "b")]


def test_weather_join_spreads_skewed_key_across_partitions(spark, cramped):
    series_df = (
        make_df(spark, SITE_SERIES_SCHEMA, [(1, 0, 9)])
        .groupBy("location_id", "datetime")
        .count()
    )
    skewed_df = make_skewed_df(spark).select(
        (col("id") + 1).alias("location_id"),
        timestamp_seconds(col("id") + at(0).timestamp()).alias("datetime"),
    )
    joined_df = join_weather(series_df, skewed_df, BY_SITE)
    assert joined_df.count() == 640
    assert max_partition_fraction(joined_df) < 0.4


def test_split_assigns_first_80_percent_of_each_series_to_train(spark, any_limits):
    train_sizes = {1: 0, 5: 4, 7: 5, 10: 8, 35: 28}
    series_df = make_df(
        spark,
        SITE_SERIES_SCHEMA,
        [(n, -hour, 1) for n in train_sizes for hour in range(n)],
    )
    actual = collect_tuples(
        split_chronologically(series_df, BY_SITE), "location_id", "datetime", "split"
    )
    expected = [
        split
        for n, k in train_sizes.items()
        for split in ["train"] * k + ["holdout"] * (n - k)
    ]
    assert [split for _, _, split in actual] == expected


def test_timestamp_ties_are_broken_by_weather_values(spark):
    weather_df = site_weather(
        spark, *[report(1, 0, value) for value in (3, NAN, -2, 3, INF)]
    )
    training_df = build_training_table(
        make_df(spark, SITE_SERIES_SCHEMA, [(1, 0, 9)]), weather_df, BY_SITE
    )
    assert collect_tuples(training_df, "position", "temperature", "split") == [
        (1, None, "train"),
        (2, None, "train"),
        (3, -2, "train"),
        (4, 3, "train"),
        (5, 3, "holdout"),
    ]


def test_cyclical_features(spark):
    df = make_df(spark, "hour int, winddir double", [(6, 360), (None, NAN)])
    encoded_df = add_cyclical_features(df, ["hour", "winddir"], [24, 360])
    assert collect_tuples(encoded_df.drop("hour", "winddir")) == [
        (None,) * 4,
        (1, 0, 0, 1),
    ]
    with pytest.raises(ValueError, match="2 cyclical column.* but 1 period"):
        add_cyclical_features(df, ["hour", "winddir"], [24])
    with pytest.raises(ValueError, match="month"):
        add_cyclical_features(df, ["month"], [12])


def test_scaler_statistics_include_imputed_values(spark):
    schema = "varied double, constant double, absent double"
    train_df = make_df(
        spark, schema, [(value, 0.1, None) for value in (1, 2, 3, 10, NAN)]
    )
    stats_df = scaling.fit_statistics(train_df, train_df.columns)
    assert collect_tuples(stats_df) == [
        ("absent", 0, 5, 0, 0, 1),
        ("constant", 5, 0, 0.1, 0.1, 1),
        ("varied", 4, 1, 2.5, 3.7, 3.218695),
    ]
    test_df = make_df(spark, schema, [(None, 0.1, 7), (100, 2.1, None)])
    scaled_df = scaling.standardize(
        test_df, scaling.collect_statistics_by_measure(stats_df)
    )
    assert collect_tuples(scaled_df) == [(-0.372822, 0, 0), (29.918954, 2, 0)]


def test_scaler_statistics_on_empty_input(spark):
    stats_df = scaling.fit_statistics(make_df(spark, "x double", []), ["x"])
    assert collect_tuples(stats_df) == [("x", 0, 0, 0, 0, 1)]


def test_stored_scaler_rejects_missing_measure_column(spark, tmp_path):
    weather_df = site_weather(spark, report(1, 0, 0), report(1, 1, 4))
    store_weather_scaler(
        weather_df, str(tmp_path), ["datetime"], ["temperature", "precip"]
    )
    assert collect_tuples(apply_weather_scaler(weather_df, str(tmp_path))) == [
        (0, -1, 0),
        (1, 1, 0),
    ]
    with pytest.raises(ValueError, match="precip"):
        apply_weather_scaler(weather_df.drop("precip"), str(tmp_path))


def test_holdout_resets_lags_and_does_not_leak_into_scaler(spark):
    series_df = make_df(
        spark,
        SITE_SERIES_SCHEMA,
        [(1, hour, 10 * hour) for hour in range(6)] + [(2, 0, 5)],
    )
    temperatures = [0, 2, 0, 2, 1001, None]
    weather_df = site_weather(
        spark, *[report(1, *row) for row in enumerate(temperatures)], report(2, 0)
    )
    features_df = build_features_by_series(
        build_training_table(series_df, weather_df, BY_SITE), BY_SITE
    )
    assert collect_tuples(
        features_df, "location_id", "label", "pm25_hourly_avg_lag1", "temperature"
    ) == [
        (1, 0, None, -1),
        (1, 10, 0, 1),
        (1, 20, 10, -1),
        (1, 30, 20, 1),
        (1, 40, None, 1000),
        (1, 50, 40, 0),
        (2, 5, None, 0),
    ]


def test_feature_names_follow_the_spec():
    spec = FeatureSpec(
        ["x"], lags=[2, -1], windows=[3], cyclical=["hour"], periods=[24], scaled=["y"]
    )
    assert spec.names == ["x_lag2", "x_lead1", "x_roll3", "hour_sin", "hour_cos", "y"]
    assert len(FeatureSpec().names) == 16


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        {"a": rng.normal(1e6, 1, 300), "b": rng.normal(size=300), "flat": 0.1}
    )
    pdf["c"] = (pdf["a"] - pdf["b"]).mask(pdf.index % 3 == 0)
    pdf["b"] = pdf["b"].mask(pdf.index % 7 == 0)
    pdf["lone"] = pdf["a"].where(pdf.index == 1)
    df = spark.createDataFrame(pdf).repartition(5)
    actual = diagnostics.compute_correlations(df, pdf.columns).collect()
    assert len(actual) == 10
    for a, b, n_rows, correlation in actual:
        assert n_rows == len(pdf[[a, b]].dropna())
        if {a, b} & {"flat", "lone"}:
            assert correlation is None
        else:
            assert correlation == pytest.approx(pdf[a].corr(pdf[b]), abs=1e-9)


def test_autocorrelations_use_time_based_lags(spark, any_limits):
    levels = pd.Series(np.random.default_rng(6).normal(size=120)).mask(
        lambda x: x.index % 11 == 0
    )
    series_df = make_df(
        spark, SITE_SERIES_SCHEMA, [(1, *point) for point in levels.dropna().items()]
    )
    actual = collect_tuples(
        diagnostics.compute_autocorrelations(series_df, max_lag=12).drop("location_id")
    )
    expected = [
        (lag, (levels + levels.shift(lag)).count(), levels.corr(levels.shift(lag)))
        for lag in range(1, 13)
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-6)


def test_split_drift_is_kolmogorov_smirnov_statistic(spark, any_limits):
    rows = [("train", value, 1, 1) for value in (1, 2, 3, 4, None)]
    rows += [("holdout", value, 1, NAN) for value in (3 + 1e-12, 9)]
    df = make_df(spark, "split string, moved double, same double, gone double", rows)
    assert collect_tuples(
        diagnostics.compute_split_drift(df, ["moved", "same", "gone"])
    ) == [
        ("gone", 5, 0, 1, None, None),
        ("moved", 4, 2, 2.5, 6, 0.5),
        ("same", 5, 2, 1, 1, 0),
    ]

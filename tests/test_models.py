import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from hazecast.jobs.scoring import FeatureTable, score_sites
from hazecast.models import baselines, outlook, pooled
from hazecast.models.forecaster import Forecaster, train_on_table
from hazecast.models.grids import Grid, fit_grids
from hazecast.models.inspection import explain_predictions, predict_by_depth
from hazecast.models.registry import ModelRegistry
from hazecast.models.skill import warning_skill
from hazecast.operators.training_table import (
    build_pooled_training_table,
    build_training_table,
)
from hazecast.schemas import BY_SITE, SITE_WEATHER, TARGET
from hazecast.session import TASK_ROWS, configured
from hazecast.streaming.replay import RecordedFeed, replay
from hazecast.streaming.scoring import LiveScoring
from tests.compare import as_pandas
from tests.helpers import (
    SITE_SERIES_SCHEMA,
    SMALL_FOREST,
    forecast,
    make_forecasts,
    make_df,
    get_query_plan,
    report,
    make_seasonal_data,
    site_weather,
    stopped_at_commit,
    collect_tuples,
    write_files,
)

NUM_HOURS = 500


@pytest.fixture(scope="module")
def inputs(spark):
    """Return the series and weather for two sites with a daily cycle and one with a single hour."""
    levels, reports = make_seasonal_data(NUM_HOURS, sites=(1, 2))
    series_df = make_df(spark, SITE_SERIES_SCHEMA, [*levels, (3, 450, 20)])
    return series_df, site_weather(spark, *reports, report(3, 450))


@pytest.fixture(scope="module")
def site_table(inputs):
    return build_training_table(*inputs, BY_SITE)


@pytest.fixture(scope="module")
def examples(inputs):
    return pooled.Examples.of(build_pooled_training_table(*inputs, BY_SITE))


@pytest.fixture(scope="module")
def forecaster(examples):
    return examples.fit(settings=SMALL_FOREST)


def collect_holdout_predictions(forecaster, examples):
    return collect_tuples(
        forecaster.predict_from_history(examples.holdout), "position", "prediction"
    )


def test_forest_learns_daily_cycle(forecaster, examples):
    predictions_df = forecaster.predict_from_history(examples.holdout)
    metrics = forecaster.evaluate(predictions_df).first()
    assert metrics["n_rows"] == 201
    assert metrics["rmse"] < metrics["baseline_rmse"] / 3
    labels = as_pandas(examples.train)["label"]
    assert (
        as_pandas(predictions_df)["prediction"]
        .between(labels.min(), labels.max())
        .all()
    )
    assert forecaster.mean_label == pytest.approx(labels.mean())


def test_fit_is_independent_of_holdout_data_partitioning_and_parallelism(
    forecaster, examples, monkeypatch
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)

    def corrupt_holdout(name):
        return when(col("split") == "holdout", 1e6).otherwise(col(name))

    corrupted_df = examples.rows.withColumns(
        {name: corrupt_holdout(name) for name in (TARGET, "temperature")}
    )
    refitted = replace(examples, rows=corrupted_df.repartition(7)).fit(
        settings=SMALL_FOREST
    )
    assert collect_holdout_predictions(
        refitted, examples
    ) == collect_holdout_predictions(forecaster, examples)


def test_single_outlier_does_not_reduce_bin_resolution(spark):
    levels = np.random.default_rng(1).lognormal(2.5, 0.6, 30_000)
    df = make_df(
        spark, "plain double, wild double", [*zip(levels, levels), (None, 99_999)]
    )
    fitted = fit_grids(df, {"plain": 48, "wild": 48}).orderBy("measure").collect()
    clean_grid, outlier_grid = (Grid(row["edges"], row["median"]) for row in fitted)
    assert (
        len(set(outlier_grid.cells(levels))) == len(set(clean_grid.cells(levels))) == 48
    )
    assert np.abs(outlier_grid.cells(levels) - clean_grid.cells(levels)).max() <= 1
    assert (np.array(outlier_grid.edges) > np.quantile(levels, 0.97)).sum() >= 11
    numpy_bins = clean_grid.cells(np.append(levels, np.nan))
    assert collect_tuples(df.select(clean_grid.cell("plain").alias("cell"))) == sorted(
        zip(numpy_bins)
    )


def test_binning_codegen_stays_within_jit_method_size_limit(
    spark, forecaster, examples, capsys
):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        forecaster.vectorize(examples.rows).select("features").explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8000


def test_saved_model_builds_features_from_raw_input(
    spark, forecaster, examples, site_table, tmp_path
):
    for _ in range(2):
        forecaster.save(spark, str(tmp_path))
    columns = ("location_id", "datetime", "prediction")
    expected = collect_tuples(forecaster.predict_from_history(examples.rows), *columns)
    raw_df = site_table.drop("position", "split")
    assert (
        collect_tuples(Forecaster.load(spark, str(tmp_path)).predict(raw_df), *columns)
        == expected
    )
    assert (
        collect_tuples(PipelineModel.load(str(tmp_path)).transform(raw_df), *columns)
        == expected
    )


def test_single_site_scoring_matches_multi_site_scoring(
    spark, forecaster, site_table, tmp_path
):
    model_path = forecaster.save(spark, str(tmp_path / "model"))
    output_path = write_files(tmp_path / "scores", {"notes.txt": "unrelated"})
    expected = collect_tuples(
        score_sites(site_table, model_path, output_path).where("location_id = 2")
    )
    assert (
        collect_tuples(
            score_sites(site_table.where("location_id = 2"), model_path, output_path)
        )
        == expected
    )
    with pytest.raises(ValueError, match="humidity"):
        score_sites(site_table.drop("humidity"), model_path, output_path)


def test_custom_target_changes_only_the_label(site_table):
    site_df = site_table.where("location_id = 1")
    model, holdout_df = train_on_table(site_df, "windspeed", settings=SMALL_FOREST)
    assert model.spec.history == [TARGET]
    labels = collect_tuples(model.predict(holdout_df), "datetime", "label")
    assert labels == collect_tuples(holdout_df, "datetime", "windspeed")


def test_empty_training_set_raises_value_error(site_table):
    with pytest.raises(ValueError, match="training set is empty"):
        train_on_table(site_table.where("location_id = 3"))


def test_importances_sum_to_one_and_are_zero_for_constant_features(spark, forecaster):
    importances = dict(
        forecaster.importances(spark).select("feature", "importance").collect()
    )
    assert list(importances) == forecaster.spec.names
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["precip"] == importances["month_sin"] == 0


def test_truncated_forest_matches_shallower_forest(forecaster, examples):
    shallow_model = examples.fit(settings=replace(SMALL_FOREST, max_depth=2))
    by_depth_df = predict_by_depth(forecaster, examples.holdout, [2, 30])
    for depth, model in [(2, shallow_model), (30, forecaster)]:
        actual = collect_tuples(
            by_depth_df.where(col("max_depth") == depth), "position", "prediction"
        )
        assert actual == collect_holdout_predictions(model, examples)


def test_explanations_share_the_same_baseline(forecaster, examples):
    explanations = as_pandas(
        explain_predictions(forecaster, examples.rows, ["position"], above=25)
    )
    spikes_df = forecaster.predict_from_history(examples.rows).where("prediction > 25")
    contributions = explanations.filter(like="from_")
    assert len(explanations) == spikes_df.count() > 0
    assert np.ptp(explanations["baseline"]) < 1e-9
    assert explanations["baseline"][0] == pytest.approx(forecaster.mean_label, abs=0.5)
    assert (contributions["from_precip"] == 0).all()
    assert (contributions.idxmax(axis=1) == "from_" + explanations["main_cause"]).all()


def test_tuning_refits_with_best_hyperparameters(examples):
    scores_df, model = pooled.tune(
        examples, depths=(1, 4), leaf_sizes=(1, 300), settings=SMALL_FOREST
    )
    assert scores_df.count() == 4
    chosen = collect_tuples(
        scores_df.where("chosen"),
        "max_depth",
        "min_leaf_rows",
        "fit_rows",
        "validation_rows",
    )
    assert chosen == [(4, 1, 640, 160)]
    assert model.forest.getMaxDepth() == 4
    assert model.mean_label == pytest.approx(as_pandas(examples.train)["label"].mean())


def test_backtest_trains_only_on_earlier_rows(examples):
    folds = as_pandas(
        pooled.backtest(examples, folds=2, settings=SMALL_FOREST)
    ).sort_values("fold")
    assert folds[["train_rows", "test_rows"]].values.tolist() == [
        [333, 334],
        [667, 334],
    ]
    assert (
        (folds["mae"] <= folds["rmse"]) & (folds["rmse"] < folds["baseline_rmse"])
    ).all()
    assert pooled.backtest(replace(examples, n_rows=1)).count() == 0


def test_prediction_interval_coverage_is_about_90_percent(examples):
    intervals = as_pandas(pooled.predict_with_bounds(examples, settings=SMALL_FOREST))
    assert (
        intervals["prediction"]
        .between(intervals["lower_bound"], intervals["upper_bound"])
        .all()
    )
    assert (
        0.8
        < intervals["label"]
        .between(intervals["lower_bound"], intervals["upper_bound"])
        .mean()
        < 0.98
    )


def test_calibration_rows_are_scored_once(examples, forecaster, monkeypatch, capsys):
    query_plans = []

    def fake_quantile(df, *_):
        query_plans.append(get_query_plan(df, capsys))
        return 1.0

    monkeypatch.setattr(pooled.Examples, "fit", lambda *_: forecaster)
    monkeypatch.setattr(pooled, "overall_quantile", fake_quantile)
    assert "UDF" in get_query_plan(pooled.predict_with_bounds(examples), capsys)
    assert ["UDF" in plan for plan in query_plans] == [False]


def test_registry_promotes_only_improved_and_committed_models(
    spark, examples, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path))
    assert registry.retrain(examples, up_to=20, settings=SMALL_FOREST)
    with stopped_at_commit(2):
        registry.retrain(examples, settings=SMALL_FOREST)
    assert registry.current_version() == 1
    assert registry.retrain(examples, settings=SMALL_FOREST)
    assert not registry.retrain(examples, settings=SMALL_FOREST)
    assert collect_tuples(
        registry.history(), "version", "train_rows", "train_end", "is_current"
    ) == [
        (1, 20, 9, False),
        (2, 800, 399, True),
        (3, 800, 399, False),
    ]


def test_feature_table_persists_names_statistics_and_splits(examples, tmp_path):
    feature_table = FeatureTable.build(examples, str(tmp_path))
    assert (
        feature_table.read().columns[5:] == feature_table.names == examples.spec.names
    )
    assert feature_table.statistics["humidity"]["median"] == 50
    assert collect_tuples(feature_table.read("holdout"), "position") == [
        (i,) for i in range(801, 1002)
    ]


def test_recursive_forecast_matches_rescoring_with_predictions_as_history(
    spark, forecaster, examples, inputs
):
    last_hour = NUM_HOURS - 1
    weather_forecasts = [
        forecast(1, last_hour + offset, last_hour + 2, windspeed=9 + offset)
        for offset in (-6, 0, 1)
    ]
    forecast_df = outlook.forecast_recursively(
        forecaster, examples.rows, make_forecasts(spark, *weather_forecasts), horizons=8
    )
    assert forecast_df.count() == 3 * 8
    matched_rows = collect_tuples(
        forecast_df.where("issued_at IS NOT NULL"),
        "location_id",
        "horizon",
        "issued_at",
    )
    assert matched_rows == [(1, 2, last_hour)]

    forecast_keys = collect_tuples(forecast_df, "location_id", "datetime")
    null_reports = [
        (site, hour, *[None] * 5)
        for site, hour in forecast_keys
        if (site, hour) != (1, last_hour + 2)
    ]
    levels_df, weather_df = inputs
    extended_df = build_training_table(
        levels_df.union(forecast_df.select("location_id", "datetime", "prediction")),
        weather_df.union(
            site_weather(spark, *null_reports, report(1, last_hour + 2, windspeed=9))
        ),
        BY_SITE,
    )
    rescored_df = forecaster.predict(extended_df).join(
        forecast_df, ["location_id", "datetime"], "left_semi"
    )
    columns = ["location_id", "datetime", *forecaster.spec.history_names, "prediction"]
    assert collect_tuples(forecast_df, *columns) == collect_tuples(
        rescored_df, *columns
    )


def test_streaming_predictions_match_batch(
    spark, forecaster, examples, inputs, tmp_path
):
    levels_df, weather_df = inputs
    extra_reports = [
        report(9, 0),
        *[report(1, hour) for hour in (-5, 9000, 9000, 0.5, None)],
    ]
    job = LiveScoring(
        spark, str(tmp_path / "job"), forecaster.save(spark, str(tmp_path / "model"))
    )
    job.store_history(levels_df)
    reports_df = weather_df.union(site_weather(spark, *extra_reports))
    replay(job.start, RecordedFeed(reports_df, "datetime", SITE_WEATHER))

    streamed_df = job.predictions.read()
    join_keys = ["location_id", "datetime"]
    batch_df = forecaster.predict_from_history(examples.rows).select(
        *streamed_df.columns
    )
    assert collect_tuples(
        streamed_df.join(levels_df, join_keys, "left_semi")
    ) == collect_tuples(batch_df)
    latest_level = collect_tuples(levels_df.where("location_id = 1"))[-1][-1]
    unmatched_rows = collect_tuples(
        streamed_df.join(levels_df, join_keys, "left_anti"),
        *join_keys,
        f"{TARGET}_lag1",
    )
    assert unmatched_rows == [
        (1, -5, None),
        (1, 9000, latest_level),
        (1, 9000, latest_level),
        (9, 0, None),
    ]


def test_near_epoch_timestamp_does_not_inflate_history_partition_count(
    spark, forecaster, tmp_path
):
    levels_df = make_df(
        spark, SITE_SERIES_SCHEMA, [(1, -473_000, 3), (1, 0, 5), (1, 2, 7)]
    )
    job = LiveScoring(
        spark, str(tmp_path / "job"), forecaster.save(spark, str(tmp_path / "model"))
    )
    job.store_history(levels_df)
    lag_by_hour = {-473_000: None, -9: 3, 0: 3, 1: 5, 2: 5, 3: 7}
    job.process(site_weather(spark, *[report(1, hour) for hour in lag_by_hour]), 0)
    assert collect_tuples(job.predictions.read(), "datetime", f"{TARGET}_lag1") == list(
        lag_by_hour.items()
    )
    assert len(list(tmp_path.glob("job/history/*/part=*"))) == 1


def test_split_excludes_forecasts_spanning_the_cutoff(spark):
    hours_by_issue = {0: (1, 2, 9, 10, 11), 5: (9, 10), 10: (11, 12), 12: (13,)}
    rows = [
        (issued_at, hour)
        for issued_at, hours in hours_by_issue.items()
        for hour in hours
    ]
    split_df = outlook.split_by_issue(
        make_df(spark, "issued_at timestamp, datetime timestamp", rows)
    )
    assert collect_tuples(split_df) == [
        *[
            (issued_at, hour, "train")
            for issued_at, hour in [(0, 1), (0, 2), (0, 9), (5, 9)]
        ],
        *[(issued_at, hour, "holdout") for issued_at, hour in rows[-3:]],
    ]


def test_warning_skill_counts_only_rows_covered_by_all_forecasts(spark):
    rows = [
        (40, 50, 0),
        (40, 35, 0),
        (40, 36, 0),
        (35, 99, 0),
        (1, 1, 0),
        (40, 40, None),
    ]
    df = make_df(
        spark, "label double, bold double, timid double", [*rows, (np.nan, 99, 99)]
    )
    assert collect_tuples(warning_skill(df, {"a": "bold", "b": "timid"}, [35])) == [
        ("a", 35, 5, 2, 1, 1, 0.666667, 0.333333, 0.5),
        ("b", 35, 5, 0, 3, 0, 0, None, 0),
    ]


def compute_reference_smoothing(values, alpha):
    level, squared_errors = values[0], []
    for value in values[1:]:
        squared_errors.append((value - level) ** 2)
        level = alpha * value + (1 - alpha) * level
    n_train = int(0.8 * len(values))
    return (
        alpha,
        np.sqrt(np.mean(squared_errors[: n_train - 1])),
        np.sqrt(np.mean(squared_errors[n_train - 1 :])),
        level,
    )


def test_smoothing_matches_reference_implementation(spark):
    rng = np.random.default_rng(10)
    random_walk = rng.normal(size=60).cumsum() + rng.normal(size=60)
    values_by_site = {1: random_walk, 2: np.full(5, 0.3), 3: np.ones(4)}

    def find_best_fit(values):
        fits = [
            compute_reference_smoothing(values, alpha)
            for alpha in baselines.SMOOTHING_WEIGHTS
        ]
        return min(fits, key=lambda fit: round(fit[1], 9))

    levels = [
        (site, 3 * i, value)
        for site, values in values_by_site.items()
        for i, value in enumerate(values)
    ]
    actual = collect_tuples(
        baselines.fit_smoothing(make_df(spark, SITE_SERIES_SCHEMA, levels[::-1]))
    )
    expected = [
        (site, len(values_by_site[site]), *find_best_fit(values_by_site[site]))
        for site in (1, 2)
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-6)


@pytest.mark.parametrize("alpha", [0.5, 1.0])
def test_blockwise_smoothing_matches_single_pass(spark, cramped, alpha):
    values = np.random.default_rng(14).normal(size=3500).cumsum()
    series_df = make_df(
        spark,
        SITE_SERIES_SCHEMA,
        [(1, hour, value) for hour, value in enumerate(values)],
    )
    (actual,) = baselines.fit_smoothing(series_df, weights=[alpha]).collect()
    assert actual[2:] == pytest.approx(
        compute_reference_smoothing(values, alpha), rel=1e-12
    )


def test_ridge_matches_penalized_least_squares(spark):
    x = np.random.default_rng(11).normal(size=(80, 2)) * [0.1, 30] + 5
    y = x @ [2, -0.1] + 3
    schema = "a double, b double, flat double, label double"
    complete_rows = [(*point, 0.7, label) for point, label in zip(x, y)]
    df = make_df(spark, schema, [*complete_rows, (None, 1, 1, 99)])
    design_matrix = np.vstack(
        [np.column_stack([x, np.ones(80)]), np.sqrt(0.01 * 80) * np.eye(2, 3)]
    )
    a, b, intercept = np.linalg.lstsq(design_matrix, np.append(y, [0, 0]))[0].round(6)
    actual = collect_tuples(baselines.fit_ridge(df, ["a", "b", "flat"]))
    assert actual == [
        ("a", a, 80),
        ("b", b, 80),
        ("flat", 0, 80),
        ("intercept", intercept, 80),
    ]
    assert collect_tuples(baselines.fit_ridge(df.where("a IS NULL"), ["a", "b"])) == []

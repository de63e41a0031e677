from pathlib import Path

import pytest
from pyspark.sql.functions import count

from hazecast import session
from tests.helpers import make_df, collect_tuples


@pytest.mark.parametrize("store", [session.materialize_with, session.stage_with])
@pytest.mark.parametrize("rows", [[(-5_000_000, 1.5), (0.25, None)], []])
def test_intermediate_results_are_written_to_checkpoint_dir(spark, store, rows):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.rglob("*"))
    stored_df, metrics = store(
        make_df(spark, "datetime timestamp, x double", rows), n=count("*")
    )
    assert (collect_tuples(stored_df), metrics) == (rows, {"n": len(rows)})
    assert set(checkpoint_dir.rglob("*")) - paths_before


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.new_scratch_path(spark, "anything")


def test_config_is_restored_after_failure(spark):
    overrides = {session.TASK_ROWS: "1", session.SHUFFLE_PARTITIONS: "3"}
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), session.configured(spark, overrides):
        assert session.get_task_rows(spark) == 1
        raise InterruptedError
    assert spark.conf.getAll == original_conf

"""Spark session setup, configurable size limits and fault-tolerant intermediate results."""

import math
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from hazecast.sources.storage import escape_glob, make_temporary_folder

BROADCAST_BYTES = "spark.hazecast.broadcastBytes"
TASK_ROWS = "spark.hazecast.taskRows"
CACHED_FIT_ROWS = "spark.hazecast.cachedFitRows"
CSV_BLOCK_BYTES = "spark.hazecast.csvBlockBytes"
BATCH_BYTES = "spark.hazecast.batchBytes"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Unlike Spark's default, INT96, this type has statistics, so time filters skip row groups.
MICROSECOND_TIMESTAMP_CONF = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}
# The row limit already bounds Arrow batches of narrow numeric rows. At this value, Spark skips
# checking the batch's byte size after every row.
NARROW_ROWS_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}

_FULL_GROUPS_PER_TASK = 20
_DEFAULTS = {
    **MICROSECOND_TIMESTAMP_CONF,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Sensor uploads are a few kilobytes each; the default would put only 32 in a task.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "hazecast", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session tuned for these jobs. The tuning doesn't affect results."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_DEFAULTS, **(conf or {})}).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL ``settings``, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def get_task_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group in a single task; larger groups are split."""
    return int(spark.conf.get(TASK_ROWS, "50000"))


def get_cached_fit_rows(spark: SparkSession) -> int:
    """Return the maximum training rows to cache when fitting a forest (about 2 KB each)."""
    return int(spark.conf.get(CACHED_FIT_ROWS, "2000000"))


def get_csv_block_bytes(spark: SparkSession) -> int:
    """Return the block size, in bytes, for parsing CSV files. It doesn't affect results."""
    return int(spark.conf.get(CSV_BLOCK_BYTES, str(2**20)))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hazecast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under the cluster's shared ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def create_temporary_folder(spark: SparkSession, prefix: str) -> str:
    """Like :func:`new_scratch_path`, but create the folder and delete it on application exit."""
    return make_temporary_folder(spark, _get_checkpoint_dir(spark), prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result survives executor loss."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet, for large tables that are read several times.

    Writing is slower than checkpointing, but reads benefit from column pruning and row group
    skipping, and are partitioned by size instead of inheriting the upstream partitioning.
    """
    spark = rows.sparkSession
    staging_dir = create_temporary_folder(spark, "stage")
    with configured(spark, MICROSECOND_TIMESTAMP_CONF):
        rows.write.mode("append").parquet(staging_dir)
    return spark.read.schema(rows.schema).parquet(escape_glob(staging_dir))


def get_bounded_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks needed to sort or hash ``n_rows`` rows in memory."""
    return max(1, math.ceil(n_rows / (_FULL_GROUPS_PER_TASK * get_task_rows(spark))))


def compute_with_bounded_tasks(rows: DataFrame, source: DataFrame) -> DataFrame:
    """Compute ``rows`` with one task per million ``source`` rows in every stage.

    Spark sizes tasks by compressed bytes, but narrow rows take about 20 times that in a sort or
    hash table. The limit scales with :func:`get_task_rows`; within it, ``rows`` stays lazy.
    """
    spark = rows.sparkSession
    required_tasks = get_bounded_task_count(spark, source.count())
    if required_tasks <= 1:
        return rows
    n_partitions = str(max(required_tasks, spark.sparkContext.defaultParallelism))
    settings = {
        "spark.sql.files.minPartitionNum": n_partitions,
        SHUFFLE_PARTITIONS: n_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        return stage(rows)


def materialize_with(
    rows: DataFrame, keep: Column | None = None, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also evaluate ``aggregates`` over the rows in the same job.

    The optional ``keep`` predicate filters the stored rows. Aggregates still cover all rows.
    """
    observed, observation = _observe(rows, aggregates)
    return (
        materialize(observed if keep is None else observed.where(keep)),
        observation.get,
    )


def stage_with(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`stage`, but also evaluate ``aggregates`` over the rows in the same job."""
    observed, observation = _observe(rows, aggregates)
    return stage(observed), observation.get


def _observe(
    rows: DataFrame, aggregates: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.observe(observation, *metrics), observation

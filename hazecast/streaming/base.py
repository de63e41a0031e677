"""Base class and shared helpers for the streaming jobs.

A watermark bounds Spark's state store by dropping late rows. Sensor data can arrive weeks late and
must still be processed, so these jobs keep their state in partitioned tables instead. A micro-batch
is pre-aggregated, reads only the hours or keys it touches, and commits under its batch ID.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from hazecast.session import BATCH_BYTES
from hazecast.sources import storage
from hazecast.sources.stored_table import (
    Reducer,
    PartitionLayout,
    MergedTable,
    StoredTable,
)

END_OF_FEED = 2**62


def read_feed(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Stream the Parquet files that land in ``folder``.

    A micro-batch includes all available files unless ``spark.hazecast.batchBytes`` limits it. Spark
    then splits batches by file rather than by arrival time, which the jobs account for.
    """
    reader = spark.readStream.schema(schema)
    if batch_bytes := spark.conf.get(BATCH_BYTES, None):
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(storage.escape_glob(folder))


def latest_arrival(df: DataFrame) -> Column:
    """Return the maximum ``received_at`` as a literal column, or null if ``df`` is empty."""
    micros = df.agg(F.max(unix_micros("received_at"))).first()[0]
    return timestamp_micros(lit(micros).cast("bigint"))


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. If interrupted, Spark replays it with the same rows."""

    def start(
        self, stream: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the job with trigger interval ``every``, or else run until caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(self.process).trigger(**trigger)
        return [
            writer.start(
                checkpointLocation=storage.join_path(self.location, "checkpoint")
            )
        ]

    def _table(
        self, name: str, schema: str, layout: PartitionLayout | None = None
    ) -> StoredTable:
        return StoredTable(
            self.spark, storage.join_path(self.location, name), schema, layout
        )

    def _merged_table(
        self, name: str, schema: str, layout: PartitionLayout, reducer: Reducer
    ) -> MergedTable:
        return MergedTable(
            self.spark, storage.join_path(self.location, name), schema, layout, reducer
        )


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for a job's queries to terminate, and stop them all if one fails."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()

"""Compact small upload files into one validated table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    monotonically_increasing_id,
)

from hazecast.functions.clock import utc_month
from hazecast.operators.validation import LOADED, upload_row_status
from hazecast.session import get_bounded_task_count, materialize_with
from hazecast.sources import storage, versions
from hazecast.sources.reading_files import (
    UPLOAD_SCHEMA,
    open_uploads,
    report_rejections,
    parse_readings,
)

UNKNOWN_MONTH = "unknown"

_SORT_COLUMNS = ("month", "parameter", "sensors_id", "datetime")


class Archive:
    """Valid ``readings`` by UTC month, invalid rows in ``quarantine``, and ``rejected`` files."""

    def __init__(self, spark: SparkSession, location: str):
        version_dir = storage.escape_glob(versions.current(spark, location))

        def read_table(name: str, schema: str) -> DataFrame:
            return spark.read.schema(schema).parquet(
                storage.join_path(version_dir, name)
            )

        self.readings = read_table("readings", f"{UPLOAD_SCHEMA}, month string").drop(
            "datetime_text"
        )
        self.quarantine = read_table(
            "quarantine", f"{UPLOAD_SCHEMA}, month string, verdict string"
        )
        self.rejected = read_table("rejected", "path string, status string")

    @classmethod
    def build(cls, spark: SparkSession, input_dir: str, location: str) -> "Archive":
        """Archive the uploads under ``input_dir``, publishing all three outputs as one new version."""
        uploads = open_uploads(spark, input_dir)
        rejected = report_rejections(uploads.verdicts())
        month = coalesce(utc_month("datetime"), lit(UNKNOWN_MONTH))
        classified = parse_readings(uploads).withColumns(
            {"month": month, "verdict": upload_row_status()}
        )
        is_valid = col("verdict") == LOADED
        df, metrics = materialize_with(classified, loaded=count_if(is_valid))
        # Size partitions by row count: these rows compress so well that sizing by shuffle bytes
        # would leave each task sorting millions of them.
        n_partitions = get_bounded_task_count(spark, metrics["loaded"])

        def write_outputs(output_dir: str) -> None:
            (
                df.where(is_valid)
                .drop("verdict", "datetime_text")
                # Break ties by checkpoint row position so duplicates can be split across partitions.
                .withColumn("_place", monotonically_increasing_id())
                .repartitionByRange(n_partitions, *_SORT_COLUMNS, "_place")
                .drop("_place")
                .sortWithinPartitions(*_SORT_COLUMNS)
                .write.partitionBy("month")
                .parquet(storage.join_path(output_dir, "readings"))
            )
            df.where(~is_valid).hint("rebalance").write.parquet(
                storage.join_path(output_dir, "quarantine")
            )
            rejected.hint("rebalance").write.parquet(
                storage.join_path(output_dir, "rejected")
            )

        versions.publish(spark, location, write_outputs)
        return cls(spark, location)

    def summary(self) -> DataFrame:
        """Return the row count, source file count and value sum per month and verdict."""
        valid_readings = self.readings.withColumn("verdict", lit(LOADED))
        return (
            valid_readings.unionByName(self.quarantine.drop("datetime_text"))
            .groupBy("month", "verdict")
            .agg(
                count("*").alias("n_rows"),
                count_distinct("path").alias("n_files"),
                F.sum("value").alias("value_sum"),
            )
        )

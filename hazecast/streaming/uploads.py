"""Watch a directory tree for sensor uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from hazecast.functions.clock import utc_date
from hazecast.operators.trimming import filter_not_null
from hazecast.sources import storage
from hazecast.sources.reading_files import (
    UPLOAD_SCHEMA,
    UploadLedger,
    open_uploads,
    rejected_files,
    report_rejections,
    parse_readings,
)
from hazecast.sources.stored_table import layout_by_period
from hazecast.streaming.base import StreamJob, await_all


class UploadStream(StreamJob):
    """Ingests new, complete CSV files into ``readings`` and logs validation results in ``ledger``.

    Spark's file source ignores some file names, expires old files and tracks the rest on the
    driver. Instead, each micro-batch lists the folder on the executors and ingests the files that
    are not yet in the ledger.
    """

    def __init__(self, spark: SparkSession, location: str, folder: str):
        super().__init__(spark, location)
        self.folder = storage.qualify(spark, folder, "readings folder")
        self.readings = self._table("readings", UPLOAD_SCHEMA, layout_by_period())
        self.ledger = UploadLedger(spark, storage.join_path(location, "ledger"))

    def watch(self, every: str | None = None) -> list[StreamingQuery]:
        """Start or resume the job with trigger interval ``every``, or run once if it is None."""
        trigger_stream = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return self.start(trigger_stream, every)

    def catch_up(self) -> None:
        """Ingest the entire file backlog, blocking until done."""
        await_all(self.watch())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        last_run_id = self.ledger.table.last_batch()
        if not self.readings.has_batch(last_run_id):
            self._take_in(last_run_id)
        self._take_in(last_run_id + 1)

    def _take_in(self, run_id: int) -> None:
        files = self.ledger.files_for(self.folder, run_id)
        if files is not None:
            uploads = open_uploads(self.spark, self.folder, files)
            report_rejections(uploads.verdicts())
            # Write the ledger first, so a retried run ingests the same files.
            self.ledger.record(files, uploads, run_id)
            self.readings.append(parse_readings(uploads), run_id)

    def rejected(self) -> DataFrame:
        """Return all rejected files with their rejection reasons."""
        return rejected_files(self.ledger.read())

    def daily_summary(self) -> DataFrame:
        """Return the current row count, file count and mean per sensor, pollutant and UTC day."""
        return (
            filter_not_null(self.readings.read(), "sensors_id", "parameter", "datetime")
            .groupBy("sensors_id", "parameter", utc_date("datetime").alias("day"))
            .agg(
                count("*").alias("n_rows"),
                count_distinct("path").alias("n_files"),
                avg("value").alias("mean_value"),
            )
        )

"""Join the live sensor feed to the live weather feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from hazecast.functions.clock import epoch_hour, is_on_the_hour
from hazecast.functions.numbers import finite_columns
from hazecast.operators.lookup import SkewedKeys, Lookup
from hazecast.operators.trimming import filter_valid_readings
from hazecast.schemas import MEASURES, PM25
from hazecast.session import get_bounded_task_count, materialize
from hazecast.sources.stored_table import layout_by_period
from hazecast.streaming.base import StreamJob

_JOIN_KEYS = ["location_id", "hour"]
_READING_COLUMNS = ["sensors_id", "location_id", "datetime", "value"]
_PAIR_SCHEMA = (
    "sensors_id bigint, location_id bigint, datetime timestamp, value double, "
    + ", ".join(f"{measure} double" for measure in MEASURES)
)


class WeatherJoin(StreamJob):
    """Joins each reading to every weather report for the start of its hour, writing to ``pairs``.

    A pair is emitted by the batch in which the second of its two rows arrives. Either side may
    arrive first, and there is no limit on the delay between them.
    """

    def __init__(self, spark: SparkSession, location: str, parameter: str = PM25):
        super().__init__(spark, location)
        self.parameter = parameter
        self.pairs = self._table("pairs", _PAIR_SCHEMA, layout_by_period())
        self._waiting = self._table(
            "waiting", f"is_reading boolean, {_PAIR_SCHEMA}", layout_by_period()
        )

    def join(
        self, readings: DataFrame, weather: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the job on the two streams."""
        readings = filter_valid_readings(
            readings, self.parameter, needs=["location_id", "datetime"]
        )
        reports = weather.where(is_on_the_hour("datetime")).withColumns(
            finite_columns(MEASURES)
        )
        combined_df = readings.select(
            lit(True).alias("is_reading"), *_READING_COLUMNS
        ).unionByName(
            reports.select(
                lit(False).alias("is_reading"), "location_id", "datetime", *MEASURES
            ),
            allowMissingColumns=True,
        )
        return self.start(combined_df, every)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df, partitions = self._waiting.locate(batch_df)
        buffered_df = _prefilter_buffered_rows(
            self._waiting.read_near(partitions), incoming_df
        )
        combined_df = buffered_df.unionByName(incoming_df)
        # Either feed can be skewed on a site-hour, so salt each side on its own hot keys.
        reading_skew = SkewedKeys(_readings(combined_df), _JOIN_KEYS)
        report_skew = SkewedKeys(_select_weather_reports(combined_df), _JOIN_KEYS)

        def join_with_salt(readings: DataFrame, reports: DataFrame) -> DataFrame:
            readings, reports = reading_skew.salt(readings, reports, "readings_share")
            reports, readings = report_skew.salt(reports, readings, "reports_share")
            return readings.join(
                reports, [*_JOIN_KEYS, "readings_share", "reports_share"]
            )

        new_reading_pairs = join_with_salt(
            _readings(incoming_df), _select_weather_reports(combined_df)
        )
        new_report_pairs = join_with_salt(
            _readings(buffered_df), _select_weather_reports(incoming_df)
        )
        # Write the pairs first, so a retried batch does not join against its own buffered rows.
        self.pairs.append(new_reading_pairs.unionByName(new_report_pairs), batch_id)
        self._waiting.append(incoming_df, batch_id)


def _prefilter_buffered_rows(
    buffered_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return a superset of the buffered rows that share a site and hour with an incoming row.

    For a small batch, a semi join avoids shuffling unmatched rows. A large batch skips the filter,
    which would cost as much as the downstream joins that drop those rows anyway.
    """
    if get_bounded_task_count(incoming_df.sparkSession, incoming_df.count()) > 1:
        return buffered_df
    hour = epoch_hour("datetime").alias("hour")
    site_hours = Lookup.of(
        incoming_df.select("location_id", hour).distinct(), _JOIN_KEYS
    )
    return materialize(
        site_hours.attach(buffered_df.select("*", hour), "left_semi").drop("hour")
    )


def _readings(df: DataFrame) -> DataFrame:
    return df.where("is_reading").select(
        *_READING_COLUMNS, epoch_hour("datetime").alias("hour")
    )


def _select_weather_reports(df: DataFrame) -> DataFrame:
    hour = epoch_hour("datetime").alias("hour")
    return df.where("NOT is_reading").select("location_id", hour, *MEASURES)

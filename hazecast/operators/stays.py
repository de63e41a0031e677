"""Derive each sensor's deployment history from the readings feed."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, struct, when

from hazecast.operators.lags import add_window_features_by_block
from hazecast.operators.ordering import number_rows, add_running_total
from hazecast.operators.trimming import filter_not_null
from hazecast.schemas import BY_SENSOR


def find_sensor_deployments(readings: DataFrame) -> DataFrame:
    """Return one row per deployment (``stay``): a maximal run of a sensor's timestamps at one site.

    A deployment runs from ``valid_from`` to ``valid_to``, the next one's start (null for the last).
    It has ``n_times`` distinct timestamps, up to ``last_seen``. Data gaps don't end it, and a return
    to an earlier site starts a new one. Conflicts at one timestamp are resolved by latest arrival,
    then highest site ID. Readings without a sensor, site or timestamp are ignored.

    No task has to hold a sensor's full history, however often it samples or moves.
    """
    latest_location = F.max(struct("received_at", "location_id"))["location_id"]
    sensor_locations = (
        filter_not_null(readings, "sensors_id", "location_id", "datetime")
        .groupBy("sensors_id", "datetime")
        .agg(latest_location.alias("location_id"))
    )
    numbered = number_rows(sensor_locations, ["datetime"], BY_SENSOR, "step")
    boundaries = add_window_features_by_block(
        numbered, BY_SENSOR, "step", _site_change_columns, behind=1, ahead=1
    ).where("arrivals = 1 OR leaves")
    return (
        add_running_total(boundaries, "arrivals", ["step"], BY_SENSOR, "stay")
        .groupBy("sensors_id", "stay", "location_id")
        .agg(
            F.min("datetime").alias("valid_from"),
            F.max(when(col("leaves"), col("next_time"))).alias("valid_to"),
            F.max("datetime").alias("last_seen"),
            (F.max("step") - F.min("step") + 1).alias("n_times"),
        )
    )


def _site_change_columns(in_time: WindowSpec) -> dict[str, Column]:
    site = col("location_id")
    return {
        "arrivals": (~site.eqNullSafe(lag(site).over(in_time))).cast("bigint"),
        "leaves": ~site.eqNullSafe(lead(site).over(in_time)),
        "next_time": lead("datetime").over(in_time),
    }

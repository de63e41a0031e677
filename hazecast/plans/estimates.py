"""Approximate statistics with bounded error, for histories too large to aggregate exactly."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs.cutoffs import MonthlySketches
from hazecast.operators import sketches
from hazecast.plans.series import read_valid_pm25
from hazecast.schemas import LINEAR_MEASURES
from hazecast.session import new_scratch_path
from hazecast.sources.tables import read_table


def approx_sensor_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each PM2.5 sensor's 99th percentile, within a rank error of 0.001."""
    return sketches.estimate_cutoffs(read_valid_pm25(spark, data_dir))


def approx_running_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each PM2.5 sensor's cumulative cutoff per month, using only stored sketches."""
    monthly_sketches = MonthlySketches(spark, new_scratch_path(spark, "sketches"))
    monthly_sketches.store_months(read_table(spark, data_dir, "readings"))
    return monthly_sketches.cutoffs()


def approx_weather_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the medians used to impute missing weather, within a rank error of 0.001."""
    return sketches.estimate_medians(
        read_table(spark, data_dir, "site_weather"), LINEAR_MEASURES
    )


def approx_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active sensor counts and quantiles of the raw feed by day and pollutant."""
    return sketches.summarize_feed_by_day(read_table(spark, data_dir, "readings"))

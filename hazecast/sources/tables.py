"""Read the Parquet tables in a data folder, and export results as Parquet."""

from pyspark.sql import DataFrame, SparkSession

from hazecast import schemas
from hazecast.sources import versions
from hazecast.sources.storage import join_path, escape_glob

TABLE_SCHEMAS = {
    "readings": schemas.READINGS,
    "reading_files": schemas.STORED_OBJECTS,
    "weather": schemas.WEATHER,
    "weather_files": schemas.STORED_OBJECTS,
    "site_weather": schemas.SITE_WEATHER,
    "weather_forecasts": schemas.WEATHER_FORECASTS,
    "locations": schemas.LOCATIONS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        join_path(data_dir, f"{name}.parquet")
    )


def export_table(df: DataFrame, location: str) -> DataFrame:
    """Replace the Parquet table in the folder ``location``, and read it back.

    Other files in that folder are neither modified nor read.
    """
    spark = df.sparkSession
    folder = escape_glob(versions.export(spark, location, df.write.parquet))
    return spark.read.schema(df.schema).parquet(folder, pathGlobFilter="part-*.parquet")

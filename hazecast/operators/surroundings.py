"""Attribute a site's pollution to wind direction, the surrounding area or local sources."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    lit,
    pmod,
    try_divide,
    when,
    zeroifnull,
)

from hazecast.functions.numbers import round_mean
from hazecast.operators.air_quality import HIGH_LEVEL, exceeds
from hazecast.operators.lookup import Lookup
from hazecast.operators.trimming import filter_not_null
from hazecast.operators.weather import SITE_HOUR_KEYS, aggregate_hourly_weather
from hazecast.schemas import BY_SITE, TARGET
from hazecast.session import stage

# The compass sectors, clockwise and centred on their directions.
SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
CALM = "calm"


def aggregate_pollution_by_wind(
    hourly: DataFrame,
    weather: DataFrame,
    calm_speed: float = 2.0,
    threshold: float = HIGH_LEVEL,
) -> DataFrame:
    """Aggregate each site's pollution by the ``sector`` that the wind blew from.

    Below ``calm_speed`` km/h the direction is unreliable, so the sector is ``calm``. Returns
    ``n_hours``, ``mean_level``, the ``high_share`` of hours above ``threshold``, and the ``excess``
    of the sector mean over the site mean. Hours without wind data are excluded.
    """
    sector_index = floor(col("winddir") / 360 * len(SECTORS) + 0.5) % len(SECTORS)
    sector = when(round_mean("windspeed") < calm_speed, CALM).otherwise(
        get(lit(list(SECTORS)), sector_index.cast("int"))
    )
    wind = filter_not_null(
        aggregate_hourly_weather(weather).select(
            *SITE_HOUR_KEYS, sector.alias("sector")
        ),
        "sector",
    )
    site_window = Window.partitionBy("location_id")
    site_mean = F.sum(expr("mean_level * n_hours")).over(site_window) / F.sum(
        "n_hours"
    ).over(site_window)
    return (
        hourly.join(wind, SITE_HOUR_KEYS)
        .groupBy("location_id", "sector")
        .agg(
            count("*").alias("n_hours"),
            avg(TARGET).alias("mean_level"),
            avg(exceeds(TARGET, threshold).cast("double")).alias("high_share"),
        )
        .withColumn("excess", col("mean_level") - site_mean)
    )


def compare_with_neighbours(
    hourly: DataFrame, locations: DataFrame, cells_per_degree: int = 10
) -> DataFrame:
    """Add the mean of neighbouring sites, and the ``local_excess`` over it, to each site-hour.

    Neighbours are other sites in the same or an adjacent latitude/longitude grid cell. Each cell's
    hourly total is exploded to its 3x3 neighbourhood, which avoids a pairwise join of sites however
    dense a cell is. A site without valid coordinates has no neighbours.
    """
    n_lon_cells = 360 * cells_per_degree
    cells = locations.where("abs(lat) <= 90 AND abs(lon) <= 180").select(
        "location_id",
        floor(col("lat") * cells_per_degree).alias("north"),
        pmod(floor(col("lon") * cells_per_degree), n_lon_cells).alias("east"),
    )
    hourly_with_cells = stage(Lookup.of(cells, BY_SITE).attach(hourly, "left"))

    cell_hour_keys = ["north", "east", "datetime"]
    offsets = explode(lit([-1, 0, 1]))
    neighbourhood_totals = (
        filter_not_null(hourly_with_cells, "north")
        .groupBy(*cell_hour_keys)
        .agg(count("*").alias("sites"), F.sum(TARGET).alias("total"))
        .withColumn("up", offsets)
        .withColumn("across", offsets)
        .withColumn("north", col("north") + col("up"))
        .withColumn("east", pmod(col("east") + col("across"), n_lon_cells))
        .groupBy(*cell_hour_keys)
        .agg(F.sum("sites").alias("sites"), F.sum("total").alias("total"))
    )
    neighbour_mean = try_divide(col("total") - col(TARGET), col("sites") - 1)
    return hourly_with_cells.join(neighbourhood_totals, cell_hour_keys, "left").select(
        *hourly.columns,
        zeroifnull(col("sites") - 1).alias("n_neighbours"),
        neighbour_mean.alias("neighbour_mean"),
        (col(TARGET) - neighbour_mean).alias("local_excess"),
    )

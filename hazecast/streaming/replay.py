"""Replay recorded feeds through a job in arrival order to rebuild or validate its tables."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from hazecast.session import (
    MICROSECOND_TIMESTAMP_CONF,
    configured,
    create_temporary_folder,
)
from hazecast.streaming.base import await_all, read_feed

STEPS = 3


class RecordedFeed(NamedTuple):
    """A feed's recorded rows, arrival timestamp column and schema."""

    rows: DataFrame
    arrival: str
    schema: str


def split_into_time_slices(
    df: DataFrame, arrival_col: str, steps: int = STEPS
) -> list[DataFrame]:
    """Split rows into ``steps`` slices of equal duration. Null timestamps go in the first slice."""
    micros = unix_micros(arrival_col)
    min_ts, max_ts = df.agg(
        zeroifnull(F.min(micros)), zeroifnull(F.max(micros))
    ).first()
    upper_bounds = [
        min_ts + (max_ts + 1 - min_ts) * step // steps for step in range(1, steps + 1)
    ]
    is_before = [
        col(arrival_col) < timestamp_micros(lit(bound)) for bound in upper_bounds
    ]
    conditions = [
        ~previous & current for previous, current in zip(is_before, is_before[1:])
    ]
    return [
        df.where(cond)
        for cond in (is_before[0] | col(arrival_col).isNull(), *conditions)
    ]


def replay(
    start_job: Callable[..., list[StreamingQuery]],
    *feeds: RecordedFeed,
    steps: int = STEPS
) -> None:
    """Write the feeds one time slice at a time, resuming the job from its checkpoint after each.

    ``start_job`` takes one stream per feed and returns queries that terminate once they have
    processed all available data.
    """
    spark = feeds[0].rows.sparkSession
    folders = [create_temporary_folder(spark, "feed") for _ in feeds]
    for slices in zip(
        *[split_into_time_slices(feed.rows, feed.arrival, steps) for feed in feeds]
    ):
        with configured(spark, MICROSECOND_TIMESTAMP_CONF):
            for slice_df, folder in zip(slices, folders):
                slice_df.write.mode("append").parquet(folder)
        streams = [
            read_feed(spark, folder, feed.schema)
            for feed, folder in zip(feeds, folders)
        ]
        await_all(start_job(*streams))

"""Global chronological row numbers and per-site lags from a single shuffle.

Row numbering needs time-range partitions, while lags need partitions by site. Range-partitioning by
site supports both: within an hour, each partition's rows directly follow the previous partition's.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hazecast.operators.features import FeatureSpec
from hazecast.operators.lookup import Lookup
from hazecast.operators.ordering import add_running_total
from hazecast.operators.site_rows import (
    SiteRows,
    lagged_schema,
    positions_within_runs,
    get_site_task_count,
)
from hazecast.operators.training_table import (
    add_split,
    get_measure_columns,
    split_chronologically,
)
from hazecast.schemas import BY_SITE, require_columns, require_time_column
from hazecast.session import (
    NARROW_ROWS_CONF,
    get_broadcast_bytes,
    configured,
    materialize_with,
    stage,
    get_task_rows,
)


def build_pooled_table_with_lags(
    df: DataFrame, spec: FeatureSpec = FeatureSpec(), sized_by: DataFrame | None = None
) -> DataFrame:
    """Materialize ``df`` with a global ``position`` and ``split``, and per-site lag features.

    Equivalent to :func:`split_chronologically` followed by ``spec.add_history``, which is the
    fallback if a site is too large for one task. Site row counts come from ``sized_by`` if given:
    a table that is cheaper to read and has at least as many rows for every site.
    """
    require_time_column(df, "datetime")
    require_columns(df, [*BY_SITE, *spec.history])
    spark = df.sparkSession
    site_counts_df, metrics = materialize_with(
        (df if sized_by is None else sized_by).groupBy(*BY_SITE).count(),
        longest=F.max("count"),
        total=F.sum("count"),
    )
    if not metrics["total"] or metrics["longest"] > get_task_rows(spark):
        return stage(
            spec.add_history(split_chronologically(df, tie_breaks=BY_SITE), BY_SITE)
        )

    n_tasks = get_site_task_count(spark, metrics["total"])
    site_partitions_df = add_running_total(
        site_counts_df, "count", BY_SITE, (), "_so_far"
    ).selectExpr(
        *BY_SITE, f"int((_so_far - count) * {n_tasks} DIV {metrics['total']}) AS _sites"
    )
    partitioned_df = (
        Lookup.of(site_partitions_df, BY_SITE)
        .attach(df)
        .repartitionById(n_tasks, "_sites")
    )
    lag_and_rank = partial(_add_lags_and_rank, spec, get_measure_columns(df))
    with configured(spark, NARROW_ROWS_CONF):
        lagged_df = stage(
            partitioned_df.mapInArrow(
                lag_and_rank, lagged_schema(partitioned_df, spec, "_rank")
            )
        )
    return _add_position_and_split(lagged_df).select(
        *df.columns, "position", "split", *spec.history_names
    )


def _add_position_and_split(ranked_df: DataFrame) -> DataFrame:
    """Derive the global ``position`` and ``split`` from the ``_rank`` per hour and partition."""
    keys = ["datetime", "_sites"]
    counts_df, metrics = materialize_with(
        ranked_df.groupBy(*keys).count(), total=F.sum("count")
    )
    cumulative_df = add_running_total(counts_df, "count", keys, (), "_so_far")
    offset_lookup = Lookup.of(
        cumulative_df.selectExpr(*keys, "_so_far - count AS _shift"), keys
    )
    numbered_df = offset_lookup.attach(ranked_df).withColumn(
        "position", expr("_shift + _rank")
    )
    if offset_lookup.size_bytes > get_broadcast_bytes(ranked_df.sparkSession):
        numbered_df = stage(numbered_df)
    return add_split(numbered_df, metrics["total"] or 0)


def _add_lags_and_rank(
    spec: FeatureSpec, tie_breaks: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add lag features and each row's rank within its hour to a partition of complete sites."""
    if rows := SiteRows.of(batches, tie_breaks):
        timestamps = (
            rows.table["datetime"].cast(pa.int64()).fill_null(-(2**63)).to_numpy()
        )
        sort_idx = np.argsort(timestamps, kind="stable")
        rank = np.empty(len(timestamps), np.int32)
        rank[sort_idx] = positions_within_runs(timestamps[sort_idx]) + 1
        yield from rows.with_columns(rows.history(spec) | {"_rank": rank})

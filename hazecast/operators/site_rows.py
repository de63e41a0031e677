"""Vectorized lag features for data partitioned by site.

A Spark window re-aggregates its frame for every row. This module sums whole columns at once.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from hazecast.operators.features import FeatureSpec
from hazecast.schemas import BY_SITE
from hazecast.session import get_task_rows

_FULL_SITES_PER_TASK = 6
_BATCH_ROWS = 2**14


def get_site_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return how many tasks ``n_rows`` rows need for each partition to fit in memory as arrays."""
    cores = spark.sparkContext.defaultParallelism
    return cores * (1 + n_rows // (cores * _FULL_SITES_PER_TASK * get_task_rows(spark)))


def lagged_schema(df: DataFrame, spec: FeatureSpec, rank_col: str) -> StructType:
    """Return the schema of ``df`` plus the lag features and the integer column ``rank_col``."""
    features = dict.fromkeys(spec.history_names, lit(None).cast("double"))
    return df.withColumns(features | {rank_col: lit(0)}).schema


def add_lags_and_recency_rank(
    hourly: DataFrame, n_rows: int, spec: FeatureSpec
) -> DataFrame:
    """Add lag features and the recency rank ``age`` (1 = latest) to about ``n_rows`` site-hours."""
    by_site = hourly.repartition(
        get_site_task_count(hourly.sparkSession, n_rows), *BY_SITE
    )
    return by_site.mapInArrow(
        partial(_compute_lags_and_recency_rank, spec),
        lagged_schema(hourly, spec, "age"),
    )


class SiteRows(NamedTuple):
    """Rows sorted by site and time, with counts of same-site rows ``behind`` and ``ahead``."""

    table: pa.Table
    behind: np.ndarray
    ahead: np.ndarray

    @classmethod
    def of(
        cls, batches: Iterator[pa.RecordBatch], tie_breaks: Sequence[str] = ()
    ) -> "SiteRows | None":
        """Sort a partition's rows with nulls first. Return ``None`` if it is empty."""
        if not (non_empty_batches := [batch for batch in batches if len(batch)]):
            return None
        table = pa.Table.from_batches(non_empty_batches).combine_chunks()
        non_empty_batches.clear()
        sort_keys = [
            (name, "ascending") for name in (*BY_SITE, "datetime", *tie_breaks)
        ]
        table = table.sort_by(sort_keys, null_placement="at_start")
        sites = (
            table["location_id"]
            .combine_chunks()
            .dictionary_encode("encode")
            .indices.to_numpy()
        )
        return cls(
            table,
            positions_within_runs(sites),
            positions_within_runs(sites[::-1])[::-1],
        )

    def history(self, spec: FeatureSpec) -> dict[str, pa.Array]:
        """Compute the same features as ``spec.add_history``."""
        features = []
        for values in map(self._values, spec.history):
            features += self._features(spec, values, np.isfinite(values), shift=0)
        return dict(zip(spec.history_names, features))

    def next_history(self, spec: FeatureSpec) -> dict[str, pa.Array]:
        """Compute the features one step ahead of each row. Only nulls count as missing."""
        features = []
        for column in spec.history:
            is_valid = self.table[column].is_valid().to_numpy()
            features += self._features(spec, self._values(column), is_valid, shift=1)
        return dict(zip(spec.history_names, features))

    def with_columns(
        self, new_cols: Mapping[str, pa.Array | np.ndarray]
    ) -> list[pa.RecordBatch]:
        existing_cols = dict(zip(self.table.column_names, self.table.columns))
        return pa.table(existing_cols | dict(new_cols)).to_batches(_BATCH_ROWS)

    def _values(self, column: str) -> np.ndarray:
        return self.table[column].cast(pa.float64(), safe=False).to_numpy()

    def _features(
        self, spec: FeatureSpec, values: np.ndarray, is_valid: np.ndarray, shift: int
    ) -> Iterator[pa.Array]:
        for lag in (lag - shift for lag in spec.lags):
            has_value = (
                np.roll(is_valid, lag) & (self.behind >= lag) & (self.ahead >= -lag)
            )
            yield pa.array(np.roll(values, lag), mask=~has_value)
        for size in spec.windows:
            total = np.zeros(len(values))
            count = np.zeros(len(values), np.int32)
            # Sum oldest first to match the floating-point rounding of a Spark window.
            for lag in range(size - shift, -shift, -1):
                lag_slice = slice(-lag or None)
                has_value = is_valid[lag_slice] & (self.behind[lag:] >= lag)
                np.add(total[lag:], values[lag_slice], out=total[lag:], where=has_value)
                count[lag:] += has_value
            yield pa.array(total / np.maximum(count, 1), mask=count == 0)


def positions_within_runs(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based position within its run of consecutive equal keys."""
    indices = np.arange(len(keys), dtype=np.int32)
    return indices - np.maximum.accumulate(indices * (keys != np.roll(keys, 1)))


def _compute_lags_and_recency_rank(
    spec: FeatureSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if rows := SiteRows.of(batches):
        yield from rows.with_columns(rows.history(spec) | {"age": rows.ahead + 1})

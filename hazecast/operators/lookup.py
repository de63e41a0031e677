"""Lookup joins that handle skewed join keys.

Adaptive query execution splits a skewed join only in some plans, and detects skew by compressed
size, which underestimates many identical rows. These joins use measured sizes and row counts.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    count,
    count_if,
    desc,
    expr,
    least,
    lit,
    pmod,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    IntegralType,
    StringType,
    TimestampType,
)

from hazecast.session import (
    SHUFFLE_PARTITIONS,
    get_broadcast_bytes,
    materialize_with,
    get_task_rows,
)

# Any key outside the 10,000 most frequent holds under 1/10,000 of the rows, which a regular
# shuffle can balance.
_MAX_SALTED_KEYS = 10_000
_MAX_SALTS = 4096
_MAX_CHUNKS = 4096
_KEY_BUCKETS = 2**14
# These types are stable on recomputation, whereas a floating-point sum may differ in its last bits.
_EXACT_TYPES = (IntegralType, StringType, TimestampType)


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one or a few rows per key, plus statistics for choosing a join strategy.

    A table without statistics is treated as unbounded in size and is never broadcast.
    """

    table: DataFrame
    keys: Sequence[str]
    size_bytes: float = math.inf
    has_null_keys: bool = True

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Materialize ``table`` and collect its statistics."""
        return cls.with_totals(table, keys)[0]

    @classmethod
    def with_totals(
        cls, table: DataFrame, keys: Sequence[str], /, **aggregates: Column
    ) -> tuple["Lookup", dict[str, Any]]:
        """Like :meth:`of`, but also evaluate ``aggregates`` over the table in the same job."""
        materialized_df, metrics = materialize_with(
            table, _size=_total_bytes(table), _null_keys=_null_keys(keys), **aggregates
        )
        return (
            cls(materialized_df, keys, metrics["_size"], metrics["_null_keys"] > 0),
            metrics,
        )

    @classmethod
    def of_stored(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Collect statistics for an already materialized table, without copying it."""
        size_bytes, n_null_keys = table.agg(
            _total_bytes(table), _null_keys(keys)
        ).first()
        return cls(table, keys, size_bytes, n_null_keys > 0)

    def select(self, *columns: Column | str) -> "Lookup":
        """Keep only the keys and ``columns``, which must be no wider than those they replace."""
        return replace(self, table=self.table.select(*self.keys, *columns))

    def where(self, condition: Column | str) -> "Lookup":
        return replace(self, table=self.table.where(condition))

    def attach(
        self, rows: DataFrame, how: str = "inner", condition: str = "true"
    ) -> DataFrame:
        """Join the table to ``rows`` on null-safe key equality and the SQL ``condition``.

        A table within the broadcast limit is broadcast, so ``rows`` is not shuffled. A larger one
        uses a shuffle join with skewed keys salted. Without skewed keys, a table of known size uses
        a shuffle hash join with partitions sized to that limit, which avoids a sort.
        """
        spark = rows.sparkSession
        table = self.table
        keys = self.keys
        broadcast_limit = get_broadcast_bytes(spark)
        # For semi and anti joins and null-safe keys, Spark repartitions with no bound on size.
        preserves_partitioning = how in ("inner", "left") and not self.has_null_keys
        if self.size_bytes <= broadcast_limit:
            table = broadcast(table)
        elif skewed_keys := SkewedKeys(rows, keys):
            rows, table = skewed_keys.salt(rows, table, "_salt")
            keys = [*keys, "_salt"]
        elif (
            preserves_partitioning and self.size_bytes <= _MAX_CHUNKS * broadcast_limit
        ):
            shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
            n_partitions = max(
                shuffle_partitions, math.ceil(self.size_bytes / broadcast_limit)
            )
            rows = rows.repartition(n_partitions, *keys)
            table = table.repartition(n_partitions, *keys).hint("shuffle_hash")
        return _join(rows, table, keys, how, self.has_null_keys, condition).drop(
            "_salt"
        )


class SkewedKeys:
    """The keys in ``rows`` that exceed the per-task row limit, and the number of salts for each."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._keys, self._any = keys, False
        max_task_rows = get_task_rows(rows.sparkSession)
        # Cheap pre-check: bucket counts are an upper bound on key counts and combine map-side.
        bucket_counts_df = rows.groupBy(pmod(F.hash(*keys), _KEY_BUCKETS)).count()
        if (bucket_counts_df.agg(F.max("count")).first()[0] or 0) <= max_task_rows:
            return
        n_salts = least(ceil(count("*") / max_task_rows), lit(_MAX_SALTS))
        skewed_keys_df = (
            rows.groupBy(*keys)
            .agg(n_salts.alias("_shares"))
            .where("_shares > 1")
            .orderBy(desc("_shares"))
            .limit(_MAX_SALTED_KEYS)
        )
        self._shares, metrics = materialize_with(skewed_keys_df, keys=count("*"))
        self._any = metrics["keys"] > 0

    def __bool__(self) -> bool:
        return self._any

    def salt(
        self, skewed_df: DataFrame, replicated_df: DataFrame, salt_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Add ``salt_col`` to both sides as an extra join key, without changing which rows match.

        A skewed key's rows in ``skewed_df`` are distributed across salt values, and its rows in
        ``replicated_df`` are replicated once per salt value.
        """
        if not self._any:
            return skewed_df.withColumn(salt_col, lit(0)), replicated_df.withColumn(
                salt_col, lit(0)
            )

        def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            joined_df = _join(
                df, broadcast(self._shares), self._keys, "left", null_safe=True
            )
            return (
                joined_df.fillna({"_shares": 1})
                .withColumn(salt_col, expr(salt_expr))
                .drop("_shares")
            )

        # The hash spreads rows within an input partition, and the partition ID spreads exact
        # duplicates. Unlike a random salt, both are deterministic across task retries.
        hash_cols = [
            f"`{field.name}`"
            for field in skewed_df.schema
            if isinstance(field.dataType, _EXACT_TYPES)
        ]
        row_hash = f"bigint(hash({', '.join(hash_cols) or 0}))"
        return (
            add_salt(skewed_df, f"pmod({row_hash} + spark_partition_id(), _shares)"),
            add_salt(replicated_df, "explode(sequence(0L, _shares - 1))"),
        )


def _null_keys(keys: Sequence[str]) -> Column:
    return count_if(expr(" OR ".join(f"`{key}` IS NULL" for key in keys)))


def _total_bytes(rows: DataFrame) -> Column:
    """Build an aggregate estimating the size of ``rows``. Unmeasured nested types count as infinite."""
    size_exprs = [f"{16 + 8 * len(rows.columns)}D"]
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append("double('inf')")
    return expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def _join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool,
    condition: str = "true",
) -> DataFrame:
    # Plain equality lets Spark use its much faster hash table for a single integer key.
    equality_op = "<=>" if null_safe else "="
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    key_conditions = [
        f"`{key}` {equality_op} `{alias}`" for key, alias in key_aliases.items()
    ]
    join_condition = expr(" AND ".join([*key_conditions, f"({condition})"]))
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )

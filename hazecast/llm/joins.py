"""A salted lookup join for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
)

ROWS_PER_SALT = 200
MAX_SALTS = 10_000
# Caps the broadcast size. Any key outside the top 2,000 accounts for under 0.05% of the rows.
MAX_SALTED_KEYS = 2_000


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Prefix ``name`` with underscores as needed to avoid colliding with a column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread: Sequence[str],
    counts: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``df`` with ``lookup``, which must have one row per key. Null keys never match.

    Rows with a hot key are distributed across tasks by hashing their ``spread`` columns, and the
    matching lookup row is replicated for each salt. ``counts`` can supply the keys and their
    precomputed ``count`` in ``df``; otherwise ``df`` is scanned twice.
    """
    keys = list(keys)
    salt_col = unique_column_name("salt", df, lookup)
    counts = df.groupBy(*keys).count() if counts is None else counts
    hot_keys = broadcast(
        counts.where(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), *keys)
        .limit(MAX_SALTED_KEYS)
        .select(*keys, ceil(col("count") / ROWS_PER_SALT).alias(salt_col))
    )
    num_salts = least(coalesce(salt_col, lit(1)), lit(MAX_SALTS)).cast("int")
    salted = df.join(hot_keys, keys, "left").withColumn(
        salt_col, pmod(F.hash(*spread), num_salts)
    )
    replicated_lookup = lookup.join(hot_keys, keys, "left").withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*keys, salt_col], "left").drop(salt_col)

"""Builders for small test corpora. All texts in these tests are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "fingerprint",
        "count",
        "salt",
        "leader",
        "blob",
        "findings",
        "leaks",
        "grading",
        "spans",
    ),
    *("key", "size", "draw", "version", "part", "block", "vector", "training", "a.b"),
)


def table(spark, schema: str, rows) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def read_input_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def prose(seed: int, num_words: int) -> str:
    """Generate random text that is unlikely to share word n-grams with other seeds' output."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "ru", "só", "ti", "ve", "zü", "pa", "do", "gi"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def collect_sorted(rows) -> list[tuple]:
    """Return rows as tuples, sorted with a null-safe key."""
    return sorted(map(tuple, rows), key=repr)


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        marker in plan for marker in ("Python", "Pandas", "Arrow", "CartesianProduct")
    )

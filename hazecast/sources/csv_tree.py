"""Read many CSV files, each with its own header, and reject invalid files in full.

Spark's CSV source maps the columns of all files by position and validates row by row, so it
would silently swap reordered columns and keep half of a truncated upload. Here every block of a
file carries its header and is parsed once, in the task that reads it, into both a validation
status and data rows. No text is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    arrays_overlap,
    bool_or,
    col,
    exists,
    explode,
    get,
    inline,
    lit,
    max_by,
    posexplode_outer,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from hazecast.functions.csv_fields import (
    ends_inside_quotes,
    split_fields,
    split_records,
    unquote,
)
from hazecast.operators.lookup import Lookup
from hazecast.session import stage_with
from hazecast.sources.csv_blocks import read_blocks

SUFFIX = ".csv"
ACCEPTED = "accepted"
EMPTY = "empty"
IGNORED = "ignored"
MALFORMED = "malformed"
UNREADABLE = "unreadable"

_IS_ACCEPTED = f"_status = '{ACCEPTED}'"
_SPOILS_ITS_FILE = f"_blocks > 1 AND _status IN ('{MALFORMED}', '{UNREADABLE}')"


class CsvFiles:
    """Parses and validates the listed ``files`` (``path``, ``size``) under ``folder_uri``.

    A file is ``ignored`` unless its name ends in ``.csv``, ``unreadable`` if it can't be opened or
    read, ``empty`` if it has no non-blank line, and ``malformed`` if it has an unclosed quote or a
    row with more fields than the header. It is ``no_{required}`` if the header lacks that column.
    When no column is required, it is ``no_columns`` if the header has none of ``columns``.
    """

    def __init__(
        self,
        files: DataFrame,
        folder_uri: str,
        columns: Sequence[str],
        required: str | None,
    ):
        is_csv = col("path").endswith(SUFFIX)
        self._columns = columns
        self._ignored = files.where(~is_csv).select(
            "path", lit(IGNORED).alias("status")
        )
        missing_status = f"no_{required or 'columns'}"
        # In ascending order of severity. A file gets the most severe status among its blocks.
        self._severity = [EMPTY, ACCEPTED, missing_status, MALFORMED, UNREADABLE]

        blocks = read_blocks(files.where(is_csv), folder_uri)
        validated = _parse_and_validate_blocks(
            blocks, columns, [required] if required else list(columns), missing_status
        )
        self._parsed, self._found = stage_with(
            _explode_records(validated, columns),
            long=bool_or(col("_blocks") > 1),
            spoiled=bool_or(F.expr(_SPOILS_ITS_FILE)),
            **self._totals(),
        )
        if self._found["long"]:
            aggregates = [expr.alias(name) for name, expr in self._totals().items()]
            self._found |= self._files().agg(*aggregates).first().asDict()

    @property
    def n_accepted(self) -> int:
        return self._found["accepted"]

    @property
    def columns_found(self) -> set[str]:
        """The requested columns that are present in at least one accepted file."""
        return {name for name in self._columns if self._found[f"has_{name}"]}

    def verdicts(self) -> DataFrame:
        """Return each file's ``path``, validation ``status`` and, if accepted, ``data_rows``."""
        data_rows = when(F.expr(_IS_ACCEPTED), col("_data_rows")).alias("data_rows")
        statuses = self._files().select(
            "path", col("_status").alias("status"), data_rows
        )
        return statuses.unionByName(self._ignored, allowMissingColumns=True)

    def rows(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Return the accepted files' rows: ``path`` and ``columns`` as strings, null if absent."""
        rows = self._parsed.where("_status IS NULL").select(
            "path", *(columns or self._columns)
        )
        if not self._found["spoiled"]:
            return rows
        corrupt_paths = self._parsed.where(_SPOILS_ITS_FILE).select("path").distinct()
        return Lookup.of(corrupt_paths, ["path"]).attach(rows, "left_anti")

    def _files(self) -> DataFrame:
        blocks = self._parsed.where("_status IS NOT NULL")
        if not self._found["long"]:
            return blocks
        severity = array_position(lit(self._severity), col("_status"))
        return blocks.groupBy("path").agg(
            max_by("_status", severity).alias("_status"),
            max_by("_places", severity).alias("_places"),
            F.sum("_data_rows").alias("_data_rows"),
        )

    def _totals(self) -> dict[str, Column]:
        presence_flags = {
            f"has_{name}": F.expr(f"bool_or({_IS_ACCEPTED} AND _places[{index}] >= 0)")
            for index, name in enumerate(self._columns)
        }
        return {"accepted": F.expr(f"count_if({_IS_ACCEPTED})"), **presence_flags}


def _parse_and_validate_blocks(
    blocks: DataFrame,
    columns: Sequence[str],
    required_any: list[str],
    missing_status: str,
) -> DataFrame:
    """Parse each block into a ``table`` of fields, a status and the positions of ``columns``."""
    header = get("table", 0)
    too_wide = exists("table", lambda fields: array_size(fields) > array_size(header))
    names = transform(header, unquote)
    status = (
        when(col("records").isNull(), UNREADABLE)
        .when(header.isNull(), EMPTY)
        .when(
            ends_inside_quotes(try_element_at("records", lit(-1))) | too_wide, MALFORMED
        )
        .when(arrays_overlap(names, lit(required_any)), ACCEPTED)
        .otherwise(missing_status)
    )
    positions = transform(
        lit(list(columns)), lambda name: array_position(names, name) - 1
    )
    validation = struct(
        status.alias("_status"), positions.cast("array<int>").alias("_places")
    )
    return (
        blocks.select(
            "path",
            "blocks",
            _evaluate_once(split_records(col("content"))).alias("records"),
        )
        .withColumn("table", _evaluate_once(transform("records", split_fields)))
        .select(
            "path", col("blocks").alias("_blocks"), "table", inline(array(validation))
        )
    )


def _explode_records(blocks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the data rows of accepted blocks, plus one ``_status`` summary row for every block."""
    counted = blocks.withColumn(
        "_data_rows", F.expr("bigint(greatest(size(table) - 1, 0))")
    )
    accepted = when(F.expr(_IS_ACCEPTED), col("table"))
    records = counted.select(
        "*", posexplode_outer(accepted).alias("line", "fields")
    ).drop("table")
    is_data = zeroifnull("line") > 0
    data_cols = [
        when(is_data, F.expr(f"get(fields, _places[{index}])")).alias(name)
        for index, name in enumerate(columns)
    ]
    summary_cols = ("_blocks", "_status", "_places", "_data_rows")
    quoted = records.select(
        "path",
        *data_cols,
        *[when(~is_data, col(name)).alias(name) for name in summary_cols],
    )
    # Unquoting references a field many times. Extracting it again for each reference would make
    # the generated method too large for the JVM to compile.
    return quoted.withColumns({name: unquote(col(f"`{name}`")) for name in columns})


def _evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so the optimizer can't inline and recompute it downstream."""
    return explode(array(value))

"""Read CSV files of any size as blocks of complete records, each with its file's header.

A block contains the records that start in its byte range. Its first line starts a record only if
it is outside a quoted field. For multi-block files, a first pass therefore computes each block's
final quote state for both possible initial states, and composes these transitions in file order.
Each block is then parsed as a standalone file, so block size affects neither validation results
nor the parsed rows.
"""

import io
import math
import re
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    last,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.functions.csv_fields import CLOSED_FIELDS
from hazecast.session import get_csv_block_bytes, materialize_with
from hazecast.sources.listing import open_filesystem

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_CLOSED_FIELDS = re.compile(CLOSED_FIELDS.encode())
_UNCLOSED_QUOTE = b'"'
_MAX_ATTEMPTS = 3
_FILE_OPEN_COST_BYTES = 2**16
_TASK_BYTES = 2**26
_BATCH_BYTES = 2**22


def read_blocks(files: DataFrame, folder_uri: str) -> DataFrame:
    """Read ``files`` into rows of ``path``, ``block`` (index), ``blocks`` (count) and ``content``.

    Every file has at least one block. The content is null if the file couldn't be read.
    """
    spark = files.sparkSession
    block_size = get_csv_block_bytes(spark)
    n_blocks = greatest(ceil(col("size") / block_size), lit(1))
    files, stats = materialize_with(
        files.select("path", "size", n_blocks.alias("blocks")),
        cost=zeroifnull(F.sum(col("size") + _FILE_OPEN_COST_BYTES)),
        longest=zeroifnull(F.max("blocks")),
    )
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        stats["cost"] / (8 * _FILE_OPEN_COST_BYTES),
    )
    n_partitions = math.ceil(max(1, parallelism, stats["cost"] / _TASK_BYTES))
    blocks = files.withColumn("block", explode(expr("sequence(0L, blocks - 1)")))
    default_quote_state = dict.fromkeys(["open_before", "unclosed"], lit(False))
    splits = blocks.where("blocks = 1").withColumns(default_quote_state)
    if stats["longest"] > 1:
        large_file_blocks = blocks.where("blocks > 1").repartition(
            n_partitions, "path", "block"
        )
        splits = splits.unionByName(
            _with_quote_states(large_file_blocks, folder_uri, block_size)
        )

    def read_content(file: BinaryIO, block: dict) -> dict:
        return {"content": _read_block_content(file, block, block_size)}

    repartitioned = splits.repartition(n_partitions, "path", "block")
    with_content = _map_blocks(
        repartitioned, folder_uri, read_content, "content binary"
    )
    return with_content.select("path", "block", "blocks", col("content").cast("string"))


def _with_quote_states(
    blocks: DataFrame, folder_uri: str, block_size: int
) -> DataFrame:
    """Flag an open quoted field at block start (``open_before``) and end of file (``unclosed``)."""

    def compute_transitions(file: BinaryIO, block: dict) -> dict:
        lines = _read_block_lines(file, block["block"], block_size)
        return {
            "if_closed": _ends_inside_quotes(lines, False),
            "if_open": _ends_inside_quotes(lines, True),
        }

    # A block resets the quote state to a fixed value, preserves it or toggles it. Its final state
    # is therefore the parity of the blocks that map closed to open, from the last reset onward.
    file_window = Window.partitionBy("path").orderBy("block")
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_openings = count_if("if_closed").over(file_window)
    openings_before_reset = expr(
        "if(if_closed = if_open, openings - int(if_closed), 0)"
    )
    open_after = (
        col("openings") - F.max(openings_before_reset).over(file_window)
    ) % 2 == 1
    all_blocks_read = count("if_closed").over(full_window) == col("blocks")
    return (
        _map_blocks(
            blocks,
            folder_uri,
            compute_transitions,
            "if_closed boolean, if_open boolean",
        )
        .withColumn("openings", n_openings)
        .withColumn("open_after", open_after)
        .select(
            *blocks.columns,
            lag("open_after", 1, False).over(file_window).alias("open_before"),
            when(all_blocks_read, last("open_after").over(full_window)).alias(
                "unclosed"
            ),
        )
    )


def _map_blocks(
    blocks: DataFrame,
    folder_uri: str,
    read_fn: Callable[[BinaryIO, dict], dict],
    extra_ddl: str,
) -> DataFrame:
    """Add the columns ``read_fn`` returns for each block, or nulls if every read attempt fails."""
    schema = StructType.fromDDL(f"{blocks.schema.toNullable().toDDL()}, {extra_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_filesystem(folder_uri)
        buffer, buffered_bytes = [], 0
        for block in (row for batch in batches for row in batch.to_pylist()):
            for _ in range(_MAX_ATTEMPTS):
                try:
                    with filesystem.open_input_file(f"{root}/{block['path']}") as file:
                        block |= read_fn(
                            io.BufferedReader(file, _FILE_OPEN_COST_BYTES), block
                        )
                    break
                except OSError:
                    continue
            buffer.append(block)
            buffered_bytes += len(block.get("content") or "") + len(block["path"])
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return blocks.mapInArrow(read_partition, schema)


def _read_block_content(file: BinaryIO, block: dict, block_size: int) -> bytes | None:
    """Read the header and the block's records. Files truncated inside quotes aren't reread."""
    if block["unclosed"] is not False:
        return _UNCLOSED_QUOTE if block["unclosed"] else None
    header, header_end = b"", 0
    if block["block"]:
        _skip_byte_order_mark(file)
        while (header := _read_rest_of_record(file, False)) and not header.strip(
            b" \r\n"
        ):
            continue
        header_end = file.tell()
    lines = io.BytesIO(_read_block_lines(file, block["block"], block_size))
    if block["open_before"]:
        _read_rest_of_record(lines, True)
    records = lines.read()
    if file.tell() - len(records) < header_end:
        records = records[header_end - (file.tell() - len(records)) :]
    spans_next_block = block["block"] + 1 < block["blocks"] and _ends_inside_quotes(
        records, False
    )
    return (
        header
        + records
        + (_read_rest_of_record(file, True) if spans_next_block else b"")
    )


def _read_block_lines(file: BinaryIO, block_index: int, block_size: int) -> bytes:
    """Read the complete lines that start in a block, leaving the file positioned after them."""
    if block_index:
        file.seek(block_index * block_size - 1)
        file.readline(block_size + 1)
    else:
        _skip_byte_order_mark(file)
    lines = file.read(
        max((block_index + 1) * block_size - file.tell(), int(block_index == 0))
    )
    return lines + file.readline() if lines and not lines.endswith(b"\n") else lines


def _skip_byte_order_mark(file: BinaryIO) -> None:
    if file.read(len(_BYTE_ORDER_MARK)) != _BYTE_ORDER_MARK:
        file.seek(0)


def _read_rest_of_record(file: BinaryIO, in_quotes: bool) -> bytes:
    """Read lines until one ends outside quotes."""
    lines = []
    while line := file.readline():
        lines.append(line)
        if not (in_quotes := _ends_inside_quotes(line, in_quotes)):
            break
    return b"".join(lines)


def _ends_inside_quotes(lines: bytes, starts_in_quotes: bool) -> bool:
    """Return whether ``lines`` ends inside a quoted field."""
    if b'"' not in lines:
        return starts_in_quotes
    return not _CLOSED_FIELDS.fullmatch(b'"' * starts_in_quotes + lines + b"\n")

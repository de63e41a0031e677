"""Deduplicate passages using content-defined chunking with a gear rolling hash.

Each byte updates the hash as ``h = (h << 1) + GEAR[byte]``, so a 16-bit hash depends only on the
last 16 bytes. A chunk ends where the hash's top bits are zero. Identical passages therefore get the
same boundaries at any offset, and an insertion only affects nearby boundaries. Chunks are compared
by a 128-bit digest. The first occurrence of each is kept, and runs of later duplicates are removed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    lit,
    rank,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

HASH_BITS = 16
GEAR = np.array(
    [xxh3_64_intdigest(bytes([byte])) >> 48 for byte in range(256)], np.uint16
)

_BATCH_BYTES = 2**18
_CHUNK_SCHEMA = "doc_id bigint, version bigint, start int, end int, high bigint, low bigint, repeat boolean"
_RESULT_SCHEMA = (
    "doc_id bigint, text string, removed_spans array<struct<start: bigint, end: bigint>>, "
    "removed_chars bigint"
)


@dataclass(frozen=True)
class Chunker:
    """Split text into chunks of ``min_bytes`` to ``max_bytes``, about 48 bytes for prose.

    The final chunk may be shorter. A boundary requires the hash's top ``word_bits`` to be zero
    after whitespace, which keeps words intact. After 16 bytes without whitespace, a boundary can
    fall between any two characters where the top ``letter_bits`` are zero.
    """

    min_bytes: int = 24
    max_bytes: int = 256
    word_bits: int = 2
    letter_bits: int = 4

    def cuts(self, text: bytes) -> list[int]:
        """Return the byte offsets of chunk boundaries in UTF-8 ``text``, from 0 to its length."""
        boundaries, last = [0], 0
        for candidate in self._candidates(text):
            while candidate - last > self.max_bytes:
                last += self.max_bytes
                last -= next((k for k in range(4) if text[last - k] & 0xC0 != 0x80), 0)
                boundaries.append(last)
            if candidate - last >= self.min_bytes:
                boundaries.append(last := candidate)
        return boundaries if last == len(text) else [*boundaries, len(text)]

    def _candidates(self, text: bytes) -> Iterator[int]:
        for start in range(0, len(text), _BATCH_BYTES):
            overlap = min(start, HASH_BITS)
            data = np.frombuffer(
                text[start - overlap : start + _BATCH_BYTES + 1], np.uint8
            )
            hashes, is_space = GEAR.take(data), data <= 0x20
            window_has_space = is_space.copy()
            # Four doubling steps match the byte-by-byte rolling hash at every position.
            for width in (1, 2, 4, 8):
                hashes[width:] += hashes[:-width] << width
                window_has_space[width:] |= window_has_space[:-width].copy()
            after_word = is_space & (hashes < 1 << HASH_BITS - self.word_bits)
            after_letter = ~window_has_space & (
                hashes < 1 << HASH_BITS - self.letter_bits
            )
            is_candidate = (after_word | after_letter)[:-1] & (data[1:] & 0xC0 != 0x80)
            yield from (np.flatnonzero(is_candidate[overlap:]) + (start + 1)).tolist()
        yield len(text)


def remove_repeated_chunks(
    documents: DataFrame, chunker: Chunker = Chunker(), min_run_bytes: int = 64
) -> DataFrame:
    """Remove duplicate chunks from ``documents`` (``doc_id``, ``text``), keeping the first of each.

    Occurrences are ordered by ``doc_id``, nulls last, then by offset, so duplicates within a text
    also count. Adjacent duplicates form a run. To preserve common phrases, a run is removed only if
    it spans at least ``min_run_bytes`` or the entire text. Returns ``doc_id``, the remaining
    ``text``, ``removed_spans`` (in code points of the original text) and ``removed_chars`` per row.

    Null and empty texts are unchanged, and long texts are never truncated. Rows with the same id
    and text count as one document and get the same result; different texts with the same id are
    ordered by hash. Other columns are ignored, and empty input returns an empty result.
    """
    versioned = documents.select(
        col("doc_id").cast("bigint"),
        xxhash64("doc_id", "text").alias("version"),
        col("text").cast("binary"),
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _chunk_batch(batch, chunker)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _remove_duplicate_runs(batch, min_run_bytes)

    # Duplicates within a batch are already flagged, so partition them by document. Only each batch's
    # first occurrence of a chunk is ranked across batches, which avoids skew from common passages.
    window = Window.partitionBy("high", "low", when(col("repeat"), col("version")))
    is_duplicate = (
        rank().over(window.orderBy(asc_nulls_last("doc_id"), "version", "start")) > 1
    )
    # Version hashes can collide across billions of documents, so include the id in the join key.
    doc_key = zeroifnull("doc_id").alias("owner")
    duplicates = (
        versioned.withColumn("text", coalesce("text", lit(b"")))
        .mapInArrow(chunk_batches, _CHUNK_SCHEMA)
        .withColumn("repeat", col("repeat") | is_duplicate)
        .where("repeat")
        .groupBy("version", doc_key)
        .agg(collect_set(struct("start", "end")).alias("repeats"))
    )
    joined = versioned.select("*", doc_key).join(
        duplicates, ["version", "owner"], "left"
    )
    return joined.mapInArrow(deduplicate_batches, _RESULT_SCHEMA)


def _chunk_batch(batch: pa.RecordBatch, chunker: Chunker) -> pa.RecordBatch:
    """Chunk the distinct documents in a batch and flag duplicate chunks within that batch."""
    keys = batch.select(["doc_id", "version"]).append_column(
        "row", pa.array(range(len(batch)))
    )
    keys = keys.take(np.unique(batch["version"].to_numpy(), return_index=True)[1])
    keys = keys.sort_by([("doc_id", "ascending"), ("version", "ascending")])
    boundaries, digests = [], bytearray()
    for row in keys["row"].to_pylist():
        text = batch["text"][row].as_py()
        offsets = chunker.cuts(text)
        boundaries.append(np.array(offsets, np.int32))
        digests += b"".join(
            [xxh3_128_digest(text[start:end]) for start, end in pairwise(offsets)]
        )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    order = np.argsort(high, kind="stable")
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order[1:]] = (np.diff(high[order]) == 0) & (np.diff(low[order]) == 0)
    doc_keys = keys.take(
        np.repeat(np.arange(len(keys)), [len(offsets) - 1 for offsets in boundaries])
    )
    return pa.record_batch(
        {
            "doc_id": doc_keys["doc_id"],
            "version": doc_keys["version"],
            "start": np.concatenate([offsets[:-1] for offsets in boundaries]),
            "end": np.concatenate([offsets[1:] for offsets in boundaries]),
            "high": high,
            "low": low,
            "repeat": is_duplicate,
        }
    )


def _remove_duplicate_runs(batch: pa.RecordBatch, min_run_bytes: int) -> pa.RecordBatch:
    texts = batch["text"].to_pylist()
    removed_spans = [[] for _ in range(len(batch))]
    for row, duplicates in enumerate(batch["repeats"]):
        if duplicates.is_valid:
            starts, ends = (
                np.sort(field.to_numpy()) for field in duplicates.values.flatten()
            )
            is_gap = starts[1:] != ends[:-1]
            runs = np.column_stack(
                [starts[np.append(True, is_gap)], ends[np.append(is_gap, True)]]
            )
            to_remove = runs[
                runs[:, 1] - runs[:, 0] >= min(min_run_bytes, len(texts[row]))
            ]
            texts[row], removed_spans[row] = _remove_spans(
                texts[row], to_remove.ravel().tolist()
            )
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "removed_spans": pa.array(removed_spans, span_type),
            "removed_chars": [
                sum(end - start for start, end in spans) for spans in removed_spans
            ],
        }
    )


def _remove_spans(
    text: bytes, boundaries: list[int]
) -> tuple[bytes, list[tuple[int, int]]]:
    """Remove the spans given by alternating start and end byte offsets in ``boundaries``.

    Returns the remaining text and the removed spans as code point offsets.
    """
    segments = [text[start:end] for start, end in pairwise([0, *boundaries, len(text)])]
    ends = np.cumsum(
        [len(segment.decode(errors="replace")) for segment in segments]
    ).tolist()
    return b"".join(segments[::2]), list(zip(ends[::2], ends[1::2]))

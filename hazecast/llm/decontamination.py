"""Detect benchmark contamination in documents using word-level approximate matching.

An item allowed ``k`` word edits is split into ``k + 1`` segments, at least one of which must match
exactly. A single pass over a document finds all exact segment matches, and only the surrounding
words are verified with Myers' bit-parallel edit distance. Case, punctuation and whitespace are
ignored. The corpus is not shuffled if the benchmark fits in a single index.
"""

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
)

from hazecast.llm.joins import salted_join, unique_column_name
from hazecast.llm.texts import plain_words, readable_text, text_digest
from hazecast.session import stage, stage_with

_LEAK_FIELDS = ("item_id", "distance", "item_words", "start_word", "end_word")
_LEAKS_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: bigint' for name in _LEAK_FIELDS)}>>"
)
_LEAKS_ARROW_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in _LEAK_FIELDS]))
_SEGMENTS_SCHEMA = "array<struct<key: bigint, start: int, end: int>>"
_SEGMENTS_ARROW_TYPE = pa.list_(
    pa.struct({"key": pa.int64(), "start": pa.int32(), "end": pa.int32()})
)
_BYTES_PER_ITEM = 64
_BYTES_PER_SHARD = 4 * 2**20
_HASHED_WORDS = 8
_FILTER_SLOTS_PER_SEGMENT = 8
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

BenchmarkItem = tuple[int | None, str]


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    index_bytes: int = 64 * 2**20,
    output: str = "leaks",
) -> DataFrame:
    """Add an ``output`` column of ``benchmark`` items (``item_id``, ``text``) found in ``text``.

    An item of ``n`` words may differ by up to ``floor(error_rate * n)`` word insertions, deletions
    or substitutions. Each leak contains ``item_id``, the minimum edit ``distance``, ``item_words``,
    and the match's ``start_word`` and ``end_word``. Ties are broken by earliest end, then shortest
    match. Leaks are sorted by item.

    Items are split into segments on the executors. A benchmark of at most ``index_bytes`` is
    broadcast. A larger one stays distributed and is joined to the texts on segment hashes; the
    leaks are then joined back, salted by ``doc_id`` to handle duplicate texts. Both strategies
    return the same result.

    Null texts and texts with no words never match, on either side, and long texts are searched in
    full. Benchmark rows are deduplicated, and item ids may be null. Document rows are processed
    independently, so duplicates and null ids have no effect. Other columns are preserved, but an
    existing ``output`` column is replaced. An empty benchmark produces no leaks, and empty
    ``documents`` input returns an empty result.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and less than 1")
    items = benchmark.select(col("item_id").cast("bigint"), "text").dropna(
        subset="text"
    )
    items, metrics = stage_with(
        _add_segments(items.distinct(), error_rate),
        size=F.sum(octet_length("text") + _BYTES_PER_ITEM),
    )
    documents = documents.drop(output)
    size = metrics["size"] or 0
    if size > index_bytes:
        return _find_leaks_by_join(
            documents, items, size // _BYTES_PER_SHARD + 1, error_rate, output
        )
    item_table = items.toArrow()
    item_list = list(
        zip(item_table["item_id"].to_pylist(), item_table["text"].to_pylist())
    )
    index = PieceIndex.of_pieces(
        item_list, item_table["pieces"].combine_chunks(), error_rate
    )
    return documents.withColumn(output, _search_index(documents.sparkSession, index))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.2
) -> DataFrame:
    """Drop the ``documents`` in which :func:`find_leaks` finds a match, preserving all columns."""
    leaks_col = unique_column_name("leaks", documents)
    with_leaks = find_leaks(documents, benchmark, error_rate, output=leaks_col)
    return with_leaks.where(F.size(leaks_col) == 0).drop(leaks_col)


def _add_segments(items: DataFrame, error_rate: float) -> DataFrame:
    """Add each item's segments (``pieces``) and a surrogate key (``number``)."""

    @arrow_udf(_SEGMENTS_SCHEMA)
    def segment_texts(texts: pa.Array) -> pa.Array:
        return _split_into_segments(texts.to_pylist(), error_rate)

    sanitized = items.withColumn("text", readable_text())
    return sanitized.withColumns(
        {"pieces": segment_texts("text"), "number": monotonically_increasing_id()}
    )


def _split_into_segments(texts: Iterable[str], error_rate: float) -> pa.ListArray:
    """Return the hash key and the start and end word offsets of each text's segments."""

    def iter_segments(words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        hashes = {
            size: keys.view(np.int64)
            for size, keys in _ngram_hashes(words, _HASHED_WORDS)
        }
        num_segments = int(error_rate * len(words)) + 1
        for start, end in pairwise(
            len(words) * k // num_segments for k in range(num_segments + 1)
        ):
            yield hashes[min(end - start, _HASHED_WORDS)][start], start, end

    segments = [
        list(iter_segments(words)) if words else [] for words in map(plain_words, texts)
    ]
    return pa.array(segments, _SEGMENTS_ARROW_TYPE)


def _search_index(spark: SparkSession, index: "PieceIndex") -> Column:
    broadcast_index = spark.sparkContext.broadcast(vars(index))

    @arrow_udf(_LEAKS_SCHEMA)
    def search(texts: pa.Array) -> pa.Array:
        local_index = PieceIndex(**broadcast_index.value)
        return pa.array(
            [local_index.leaks(text.as_py()) for text in texts], _LEAKS_ARROW_TYPE
        )

    return array_sort(search(readable_text()))


def _find_leaks_by_join(
    documents: DataFrame,
    items: DataFrame,
    num_shards: int,
    error_rate: float,
    output: str,
) -> DataFrame:
    """Verify each distinct text against items with a matching segment hash, and add ``output``.

    Items are hashed into ``num_shards`` shards so that no single row collects every item that
    shares a common segment.
    """

    @arrow_udf(_LEAKS_SCHEMA)
    def verify_candidates(texts: pa.Array, candidate_lists: pa.Array) -> pa.Array:
        leaks = []
        for text, candidate_items in zip(texts, candidate_lists):
            item_list = [
                (item["item_id"], item["text"]) for item in candidate_items.as_py()
            ]
            leaks.append(PieceIndex.of(item_list, error_rate).leaks(text.as_py()))
        return pa.array(leaks, _LEAKS_ARROW_TYPE)

    digest_col = unique_column_name("digest", documents)
    with_digest = documents.withColumn(digest_col, text_digest())
    texts = stage(
        with_digest.select(digest_col, readable_text().alias("text")).distinct()
    )
    candidates = (
        _candidates(texts, items, digest_col)
        .join(items, "number")
        .groupBy(digest_col, pmod(F.hash("number"), lit(num_shards)))
        .agg(collect_list(struct("item_id", "text")).alias("suspects"))
        .join(texts, digest_col)
    )
    verified = stage(
        candidates.select(
            digest_col, verify_candidates("text", "suspects").alias("leaks")
        )
    )
    merged_leaks = array_sort(flatten(collect_list("leaks"))).alias(output)
    joined = salted_join(
        with_digest,
        verified.groupBy(digest_col).agg(merged_leaks),
        [digest_col],
        ["doc_id"],
    )
    return joined.withColumn(output, coalesce(output, array())).drop(digest_col)


def _candidates(texts: DataFrame, items: DataFrame, digest_col: str) -> DataFrame:
    """Return (text digest, item ``number``) pairs where an n-gram hash matches a segment key."""
    segments = items.select("number", inline("pieces"))
    prefix_lengths = segments.select(
        least(col("end") - col("start"), lit(_HASHED_WORDS))
    )
    lengths = {length for (length,) in prefix_lengths.distinct().collect()}

    def extract_keys(text: pa.Scalar) -> np.ndarray:
        hashes = _ngram_hashes(plain_words(text.as_py()), max(lengths, default=0))
        key_arrays = (
            keys.view(np.int64) for length, keys in hashes if length in lengths
        )
        return np.unique(np.concatenate([np.zeros(0, np.int64), *key_arrays]))

    @arrow_udf("array<bigint>")
    def extract_keys_udf(batch: pa.Array) -> pa.Array:
        return pa.array([extract_keys(text) for text in batch], pa.list_(pa.int64()))

    ngram_keys = texts.select(
        digest_col, explode(extract_keys_udf("text")).alias("key")
    )
    return ngram_keys.join(segments, "key").select(digest_col, "number").distinct()


@dataclass(frozen=True)
class PieceIndex:
    """An array-backed index of the pigeonhole segments of ``items``, about the size of their texts.

    A segment's key is the hash of its leading words; ``lengths`` lists the prefix lengths in use.
    For each of the sorted ``keys``, ``pieces`` stores the item index and the segment's start and
    end. ``sieve`` is a prefilter on the keys' leading bits that rejects most n-grams without a
    binary search.
    """

    items: Sequence[BenchmarkItem]
    error_rate: float
    keys: np.ndarray
    pieces: np.ndarray
    lengths: list[int]
    sieve: np.ndarray

    @classmethod
    def of(cls, items: Sequence[BenchmarkItem], error_rate: float) -> "PieceIndex":
        return cls.of_pieces(
            items,
            _split_into_segments((text for _, text in items), error_rate),
            error_rate,
        )

    @classmethod
    def of_pieces(
        cls, items: Sequence[BenchmarkItem], segments: pa.ListArray, error_rate: float
    ) -> "PieceIndex":
        """Build an index from ``items`` and their precomputed ``segments``."""
        hashes, starts, ends = (
            field.to_numpy() for field in segments.flatten().flatten()
        )
        entries = np.column_stack(
            [pc.list_parent_indices(segments).to_numpy(), starts, ends]
        )
        order = np.argsort(hashes.view(np.uint64))
        keys = hashes.view(np.uint64)[order]
        sorted_entries = entries.astype(np.int32)[order]
        lengths = np.unique(
            np.minimum(sorted_entries[:, 2] - sorted_entries[:, 1], _HASHED_WORDS)
        ).tolist()
        prefilter = np.zeros(
            2 ** (_FILTER_SLOTS_PER_SEGMENT * len(keys) + 1).bit_length(), bool
        )
        prefilter[_filter_slot_indices(keys, prefilter)] = True
        return cls(items, error_rate, keys, sorted_entries, lengths, prefilter)

    def leaks(self, text: str) -> list[tuple]:
        words = plain_words(text)
        matches = []
        for item_index, hits in self._hits(words).items():
            item_id, item_text = self.items[item_index]
            pattern = plain_words(item_text)
            # Candidate start offsets for the item, assuming no edits before the exact match.
            starts = {
                offset - start
                for offset, start, end in hits
                if words[offset : offset + end - start] == pattern[start:end]
            }
            if match := _best_match(
                pattern, words, starts, int(self.error_rate * len(pattern))
            ):
                distance, start, end = match
                matches.append((item_id, distance, len(pattern), start, end))
        return matches

    def _hits(self, words: list[bytes]) -> dict[int, list[tuple[int, int, int]]]:
        """Map item indices to hash matches as (offset in ``words``, segment start, segment end)."""
        hits = defaultdict(list)
        for length, hashes in _ngram_hashes(words, max(self.lengths, default=0)):
            if length in self.lengths:
                offsets = np.flatnonzero(
                    self.sieve.take(_filter_slot_indices(hashes, self.sieve))
                )
                low, high = (
                    self.keys.searchsorted(hashes[offsets], side)
                    for side in ("left", "right")
                )
                for hit in np.flatnonzero(low < high):
                    for item_index, start, end in self.pieces[
                        low[hit] : high[hit]
                    ].tolist():
                        hits[item_index].append((int(offsets[hit]), start, end))
        return hits


def _ngram_hashes(
    words: list[bytes], max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length ``n`` up to ``max_length`` with the hashes of all n-grams in ``words``."""
    word_hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    hashes = np.ones(len(words) + 1, np.uint64)
    for offset in range(max_length):
        hashes = (hashes[:-1] + word_hashes[offset:]) * _GOLDEN_RATIO
        yield offset + 1, hashes


def _filter_slot_indices(keys: np.ndarray, prefilter: np.ndarray) -> np.ndarray:
    """Map ``keys`` to ``prefilter`` slot indices using their leading bits."""
    return (keys >> 64 - (len(prefilter) - 1).bit_length()).view(np.int64)


def _best_match(
    pattern: list[bytes], words: list[bytes], starts: Iterable[int], max_edits: int
) -> tuple[int, int, int] | None:
    """Return the best match near ``starts`` as (distance, start, end), if within ``max_edits``."""
    candidates = (
        (distance, window_start + length)
        for window_start, window_end in _candidate_windows(
            starts, len(pattern), max_edits
        )
        for distance, length in [myers_search(pattern, words[window_start:window_end])]
    )
    distance, end = min(candidates, default=(len(pattern), 0))
    if distance > max_edits:
        return None
    match_window = words[max(end - len(pattern) - max_edits, 0) : end]
    _, length = myers_search(pattern[::-1], match_window[::-1])
    return distance, end - length, end


def _candidate_windows(
    starts: Iterable[int], length: int, max_edits: int
) -> list[list[int]]:
    """Return the windows that may contain a match, merged so that no word is verified twice."""
    windows = []
    for start in sorted(starts):
        window_start = max(start - max_edits, 0)
        window_end = start + length + max_edits
        if windows and window_start <= windows[-1][1]:
            windows[-1][1] = window_end
        else:
            windows.append([window_start, window_end])
    return windows


def myers_search(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``.

    Implements Myers' algorithm (1999). Each column of the edit distance matrix is encoded as bit
    vectors of its positive and negative vertical deltas, ``v_pos`` and ``v_neg``, with one bit per
    pattern symbol.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        h_pos, h_neg = h_pos << 1, h_neg << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & full_mask
        v_neg = h_pos & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best

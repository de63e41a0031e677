"""Near-duplicate detection using 64-bit SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, some
segment differs by at most one bit. Each segment is indexed by its exact value and once per bit with
that bit as a wildcard, so an equi-join on these signatures has no false negatives. Candidate pairs
are then verified by exact Hamming distance.

Identical fingerprints are deduplicated first. Fingerprints that share a segment value have the same
signatures, so they are grouped into blocks of bounded size, and each block pair emits only a
spanning forest of its edges. No step is quadratic in the size of a duplicate group.
"""

from collections.abc import Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_and,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    posexplode,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from hazecast.llm.components import connected_components
from hazecast.llm.joins import salted_join, unique_column_name
from hazecast.llm.texts import text_or_empty
from hazecast.session import stage

BITS = 64
HASH_SEED = 42
_VOTES_PER_BATCH = 2**15
_PAIRS_PER_BATCH = 2**20


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 4096,
) -> DataFrame:
    """Group ``documents`` (``doc_id``, ``text``) into connected components of near-duplicates.

    Returns one row per input row with ``doc_id``, ``fingerprint`` (a signed 64-bit integer) and
    ``component_id`` (the smallest ``doc_id`` in the group). ``block_size`` is the mean number of
    fingerprints in a full block; it doesn't affect the result.

    Null, empty and blank texts have fingerprint zero and are matched like any other. A text with
    fewer than ``shingle_words`` words forms one shingle, and long texts are not truncated.
    Duplicate rows produce duplicate results, and rows that share a ``doc_id`` may merge their
    groups. A row with a null ``doc_id`` is never matched and has a null ``component_id``. Other
    columns are ignored, and empty input gives an empty result.
    """
    if shingle_words < 1 or not 0 <= max_distance < BITS:
        raise ValueError(
            "shingle_words must be positive and max_distance between 0 and 63"
        )
    fingerprint = fingerprint_column(shingle_words).alias("fingerprint")
    fingerprints_df = stage(documents.select(col("doc_id").cast("bigint"), fingerprint))
    nodes_df = stage(
        fingerprints_df.where(col("doc_id").isNotNull())
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"), count("*").alias("count"))
    )
    roots_df = connected_components(
        find_fingerprint_edges(nodes_df, max_distance, block_size)
    )
    components_df = nodes_df.join(roots_df, "node", "left").select(
        "fingerprint", coalesce("root", "node").alias("root")
    )
    return salted_join(
        fingerprints_df, components_df, ["fingerprint"], ["doc_id"], nodes_df
    ).select(
        "doc_id",
        "fingerprint",
        when(col("doc_id").isNotNull(), col("root")).alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each group, preserving all columns.

    Rows are first deduplicated by ``doc_id``, keeping the smallest text (nulls first) and breaking
    ties by the smallest hash of all columns. Rows with a null ``doc_id`` are ungrouped and all kept.
    """
    has_id = col("doc_id").isNotNull()
    distinct_df = _deduplicate_by_id(documents.where(has_id))
    groups_df = find_near_duplicate_groups(distinct_df, shingle_words, max_distance)
    id_col = unique_column_name("copy", documents)
    # Staging gives the IDs a known size, so Spark avoids shuffling the texts if that size is small.
    duplicates_df = stage(
        groups_df.where("doc_id <> component_id").select(col("doc_id").alias(id_col))
    )
    deduplicated_df = distinct_df.join(
        duplicates_df, col("doc_id") == col(id_col), "left_anti"
    )
    return deduplicated_df.union(documents.where(~has_id))


def _deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``. Check IDs first, as duplicates are rare and texts are large."""
    if documents.groupBy("doc_id").count().where("count > 1").isEmpty():
        return documents
    row = struct("*")
    min_row = min_by(row, struct("text", xxhash64(to_json(row))))
    return stage(documents.groupBy("doc_id").agg(min_row.alias("row")).select("row.*"))


def fingerprint_column(shingle_words: int) -> Column:
    """Return the SimHash fingerprint of the ``text`` column."""

    @arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return fingerprints(text_or_empty().cast("binary"))


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the bits set in more than half of the XXH64 hashes of the lowercased word shingles."""
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _VOTES_PER_BATCH].view(np.uint8))
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def find_fingerprint_edges(
    nodes: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return ``node`` ID pairs that connect all distinct fingerprints within ``max_distance``."""
    num_segments = max_distance // 2 + 1
    segments = [
        range(*bounds)
        for bounds in pairwise(
            BITS * i // num_segments for i in range(num_segments + 1)
        )
    ]
    blocks_df = stage(_blocks(nodes, segments, block_size))
    bit0_df, bit1_df = (
        _build_signatures(blocks_df, segments, bit).alias(f"bit{bit}") for bit in (0, 1)
    )

    # Pair blocks with the same segment value only once; self-pairs need at least two nodes.
    is_unique_pair = expr(
        "wildcard >= 0 OR bit0.part < bit1.part OR bit0.part = bit1.part AND size(bit0.nodes) > 1"
    )
    distance_lower_bound = expr(
        "bit_count(bit0.in_all & ~bit1.in_any | bit1.in_all & ~bit0.in_any)"
    )
    candidates_df = bit0_df.join(bit1_df, ["wildcard", "variant"]).where(
        is_unique_pair & (distance_lower_bound <= max_distance)
    )
    pairs_df = candidates_df.select(
        "bit0.prints", "bit0.nodes", "bit1.prints", "bit1.nodes"
    ).toDF("prints", "nodes", "other_prints", "other_nodes")

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = [
                forest
                for pair in zip(*batch.columns)
                for forest in _compare_blocks(
                    *(block.values.to_numpy() for block in pair), max_distance
                )
            ]
            edges = np.unique(np.concatenate(forests), axis=0)
            yield pa.record_batch({"node": edges[:, 0], "other": edges[:, 1]})

    # Repartition before comparing, so the block pairs of a hot signature are spread across tasks.
    repartitioned_df = pairs_df.repartition(col("nodes")[0], col("other_nodes")[0])
    return repartitioned_df.mapInArrow(verify_candidates, "node bigint, other bigint")


def _blocks(nodes: DataFrame, segments: list[range], block_size: int) -> DataFrame:
    """Group fingerprints into blocks by segment value, splitting hot keys by fingerprint hash."""
    masks = [
        np.uint64(sum(1 << bit for bit in bits)).view(np.int64).item()
        for bits in segments
    ]
    values = array(*(col("fingerprint").bitwiseAND(mask) for mask in masks))
    keyed_df = nodes.select(
        "fingerprint", "node", posexplode(values).alias("segment", "value")
    )
    keys = ["segment", "value"]
    hot_keys_df = stage(
        keyed_df.groupBy(*keys).count().where(col("count") > block_size)
    )
    num_parts = coalesce(ceil(col("count") / block_size), lit(1))
    return (
        salted_join(keyed_df, hot_keys_df, keys, ["node"], hot_keys_df)
        .groupBy(*keys, pmod(xxhash64("fingerprint"), num_parts).alias("part"))
        .agg(
            collect_list(struct("fingerprint", "node")).alias("members"),
            bit_and("fingerprint").alias("in_all"),
            bit_or("fingerprint").alias("in_any"),
        )
        .withColumns(
            {"prints": col("members.fingerprint"), "nodes": col("members.node")}
        )
        .drop("members")
    )


def _build_signatures(blocks: DataFrame, segments: list[range], bit: int) -> DataFrame:
    """Key each block by its exact segment value and a wildcard variant per bit equal to ``bit``.

    Two values that differ at one position have a 0 and a 1 there, so each side of the join needs
    only half of the variants. A negative ``wildcard`` marks an exact segment value.
    """
    positions = lit([[-1 - index, *bits] for index, bits in enumerate(segments)])
    wildcard_mask = expr("if(wildcard < 0, 0L, shiftleft(1L, wildcard))")
    return (
        blocks.withColumn("wildcard", explode(positions[col("segment")]))
        .where(col("value").bitwiseAND(wildcard_mask) == (wildcard_mask if bit else 0))
        .withColumn("variant", col("value").bitwiseOR(wildcard_mask))
        .drop("segment", "value")
    )


def _compare_blocks(
    left_fingerprints: np.ndarray,
    left_nodes: np.ndarray,
    right_fingerprints: np.ndarray,
    right_nodes: np.ndarray,
    max_distance: int,
) -> Iterator[np.ndarray]:
    """Yield a spanning forest of pairs within ``max_distance`` for each batch of the left block."""
    batch_size = _PAIRS_PER_BATCH // len(right_nodes) + 1
    for start in range(0, len(left_nodes), batch_size):
        batch = slice(start, start + batch_size)
        differing_bits = (left_fingerprints[batch, None] ^ right_fingerprints).view(
            np.uint64
        )
        left_idx, right_idx = np.nonzero(
            np.bitwise_count(differing_bits) <= max_distance
        )
        nodes = np.concatenate([right_nodes, left_nodes[batch]])
        yield _spanning_forest_edges(nodes, left_idx + len(right_nodes), right_idx)


def _spanning_forest_edges(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Link each node to its component's smallest ID, given edges as indices into ``nodes``."""
    labels = nodes.copy()
    while not np.array_equal(labels[src], labels[dst]):
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
    return np.column_stack([nodes, labels])[nodes != labels]

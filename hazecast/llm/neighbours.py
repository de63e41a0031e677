"""Approximate nearest neighbour search by inner product, using multiprobe p-stable LSH.

The index is partitioned by id into shards of bounded size, each holding a slice of every hash
table, so a bucket with many duplicates does not cause task skew. Queries are sent to the shards in
blocks. Each shard probes the query's buckets, merges candidates across tables and reranks them by
exact score. Only each shard's top-k results are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    xxhash64,
)

from hazecast.llm.stable_hashing import StableHasher
from hazecast.session import stage, stage_with

_MIN_SHARD_ROWS = 2000
_NEIGHBOURS_SCHEMA = "query_id bigint, vec_id bigint, score double"
# Points lie on the unit sphere, so at the largest width they all hash to the same buckets.
_BUCKET_WIDTHS = np.geomspace(0.25, 64, 96)


@dataclass(frozen=True)
class IndexSettings:
    """LSH settings: ``tables`` tables of ``hashes`` projections, probing ``probes`` buckets each.

    The bucket width is the smallest that reaches ``target_recall`` for ``sample_queries`` queries
    on a seeded sample of at most ``sample_rows`` vectors. All vectors are still indexed. A task
    holds about ``shard_values`` components and keys, and ``block_queries`` queries; these two
    settings don't affect results.
    """

    tables: int = 24
    hashes: int = 12
    probes: int = 32
    target_recall: float = 0.96
    sample_rows: int = 4096
    sample_queries: int = 128
    shard_values: int = 2_000_000
    block_queries: int = 8192
    seed: int = 42


@dataclass(frozen=True)
class VectorIndex:
    """LSH index of ``size`` vectors. ``entries`` holds ``vec_id``, ``vector`` and bucket ``keys``.

    Vectors that are null, empty or zero, contain a null or non-finite component, or have no id are
    excluded from both entries and queries. Duplicate ids are resolved by keeping the
    lexicographically greatest vector. Shorter vectors are zero-padded. Other columns are ignored,
    and an empty index or query table produces an empty result.
    """

    entries: DataFrame
    size: int
    hasher: StableHasher
    settings: IndexSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, k: int = 20, settings: IndexSettings = IndexSettings()
    ) -> "VectorIndex":
        """Index ``vectors`` (``vec_id``, ``embedding``), tuned for top-``k`` searches."""
        norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
        valid_vectors, stats = stage_with(
            _get_valid_vectors(vectors),
            size=count("*"),
            dimension=F.max(F.size("vector")),
            norm=F.max(norm),
        )
        hasher_args = settings.tables, settings.hashes, settings.probes, settings.seed
        hasher = StableHasher(
            stats["dimension"] or 1,
            stats["norm"] or 1.0,
            _BUCKET_WIDTHS[-1],
            *hasher_args,
        )
        permuted = valid_vectors.orderBy(xxhash64(lit(settings.seed), "vec_id"))
        sample = _to_padded_matrix(
            permuted.limit(settings.sample_rows).toArrow()["vector"], hasher.dimension
        )
        if len(sample) > k + 1:
            hasher = _tune_bucket_width(
                hasher, sample, max(round(k * len(sample) / stats["size"]), 1), settings
            )

        @arrow_udf("array<bigint>")
        def compute_bucket_keys(batch: pa.Array) -> pa.Array:
            keys = hasher.bucket_keys(_to_padded_matrix(batch, hasher.dimension))
            return pa.array(list(keys), pa.list_(pa.int64()))

        entries = stage(valid_vectors.withColumn("keys", compute_bucket_keys("vector")))
        return cls(entries, stats["size"], hasher, settings)

    def search(self, queries: DataFrame, k: int = 20) -> DataFrame:
        """Find the approximate ``k`` nearest entries for ``queries`` (``vec_id``, ``embedding``).

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision
        inner product of the original vectors. Ties go to the lower id, and a query never matches
        its own id. Queries with too few candidates fall back to brute-force search.
        """
        valid_queries, stats = stage_with(_get_valid_vectors(queries), size=count("*"))
        neighbours = stage(self._nearest(valid_queries, stats["size"], k, probing=True))
        complete_ids = neighbours.where(col("rank") == k).select("query_id")
        fallback_queries, stats = stage_with(
            valid_queries.join(
                complete_ids, col("vec_id") == col("query_id"), "left_anti"
            ),
            size=count("*"),
        )
        if not stats["size"]:
            return neighbours
        fallback_neighbours = self._nearest(
            fallback_queries, stats["size"], k, probing=False
        )
        return neighbours.join(complete_ids, "query_id", "left_semi").union(
            fallback_neighbours
        )

    def recall(self, queries: DataFrame, k: int = 20) -> float:
        """Return the recall at ``k`` of :meth:`search` against brute-force ground truth."""
        valid_queries, stats = stage_with(_get_valid_vectors(queries), size=count("*"))
        ground_truth = self._nearest(
            valid_queries, stats["size"], k, probing=False
        ).select("query_id", "vec_id")
        joined = ground_truth.join(
            self.search(queries, k), ["query_id", "vec_id"], "left"
        )
        hits, total = joined.agg(count("rank"), count("*")).first()
        return hits / total if total else 1.0

    def _nearest(
        self, queries: DataFrame, num_queries: int, k: int, probing: bool
    ) -> DataFrame:
        hasher, settings = self.hasher, self.settings
        num_blocks = num_queries // settings.block_queries + 1
        # Entries are replicated to every block, so use idle cores by adding shards, not blocks.
        cores_per_block = (
            queries.sparkSession.sparkContext.defaultParallelism // num_blocks
        )
        num_shards = max(
            self.size * (hasher.dimension + hasher.tables) // settings.shard_values + 1,
            min(cores_per_block, self.size // _MIN_SHARD_ROWS),
        )

        def replicate_and_group(
            df: DataFrame,
            hash_col: str,
            partitions: int,
            replica_col: str,
            replicas: int,
        ):
            partitioned = df.withColumn(
                hash_col, pmod(F.hash("vec_id"), lit(partitions))
            )
            replicated = partitioned.withColumn(
                replica_col, explode(sequence(lit(0), lit(replicas - 1)))
            )
            return replicated.groupBy("shard", "block")

        def rerank(entries: pa.Table, query_block: pa.Table) -> pa.Table:
            return _top_k_in_shard(hasher, entries, query_block, k, probing)

        shard_results = (
            replicate_and_group(self.entries, "shard", num_shards, "block", num_blocks)
            .cogroup(
                replicate_and_group(queries, "block", num_blocks, "shard", num_shards)
            )
            .applyInArrow(rerank, _NEIGHBOURS_SCHEMA)
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window)
        ranked = shard_results.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.where(col("rank") <= k)


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (
        vectors.where(
            col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
        )
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max(vector).alias("vector"))
    )


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``dimension`` components."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimension]


def _tune_bucket_width(
    hasher: StableHasher, sample: np.ndarray, k: int, settings: IndexSettings
) -> StableHasher:
    """Binary search for the smallest bucket width that meets the target recall on the sample."""
    queries = sample[: settings.sample_queries]
    scores = queries @ sample.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = np.argsort(-scores, axis=1)[:, :k]
    low, high = 0, len(_BUCKET_WIDTHS) - 1
    while low < high:
        middle = (low + high) // 2
        trial_hasher = replace(hasher, width=_BUCKET_WIDTHS[middle])
        candidates = trial_hasher.candidates(trial_hasher.bucket_keys(sample), queries)
        recall = np.mean(
            [
                np.isin(expected, rows)
                for expected, rows in zip(ground_truth, candidates)
            ]
        )
        low, high = (
            (low, middle) if recall >= settings.target_recall else (middle + 1, high)
        )
    return replace(hasher, width=_BUCKET_WIDTHS[low])


def _top_k_in_shard(
    hasher: StableHasher,
    entries: pa.Table,
    query_block: pa.Table,
    k: int,
    probing: bool,
) -> pa.Table:
    ids = entries["vec_id"].to_numpy()
    vectors = _to_padded_matrix(entries["vector"], hasher.dimension)
    queries = _to_padded_matrix(query_block["vector"], hasher.dimension)
    candidates: Iterator[np.ndarray] = repeat(np.arange(len(ids)))
    if probing and len(ids):
        keys = pc.list_flatten(entries["keys"]).to_numpy().reshape(len(ids), -1)
        candidates = hasher.candidates(keys, queries)
    results = [(ids[:0], ids[:0], np.zeros(0))]
    for query_id, query, rows in zip(
        query_block["vec_id"].to_numpy(), queries, candidates
    ):
        rows = rows[ids[rows] != query_id]
        # Unlike matmul, einsum sums every row in the same order, so duplicate vectors tie exactly.
        scores = np.einsum("ij,j->i", vectors.take(rows, axis=0), query)
        if len(rows) > k:
            top_k_mask = scores >= np.partition(scores, -k)[-k]
            rows = rows[top_k_mask]
            scores = scores[top_k_mask]
        top_k = np.lexsort((ids[rows], -scores))[:k]
        results.append((np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k]))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )

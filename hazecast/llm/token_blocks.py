"""A tokenized corpus stored in blocks, with sharded lookups of corpus-wide statistics.

Words are identified by a 64-bit hash. Queries and results are integer matrices with one column
per query, and are shuffled in compressed form, as one row per block and shard. Neither the
vocabulary nor its counts are ever broadcast or collected.
"""

import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id
from xxhash import xxh3_64_intdigest

from hazecast.llm.texts import text_or_empty
from hazecast.session import SHUFFLE_PARTITIONS, configured, stage, stage_with

# End-of-document token. It cannot collide with a lowercased word.
END = "END"
END_KEY = np.uint64(xxh3_64_intdigest(END)).view(np.int64)

_TOKENS_PER_SHARD = 1_000_000
_HEADER_FORMAT = "<BI"
_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, training array<boolean>, lengths array<bigint>, vocabulary binary, "
    "codes binary, tokens bigint, training_tokens bigint"
)
_REQUEST_SCHEMA = "block bigint, shard bigint, size bigint, questions binary"
REPLY_SCHEMA = "block bigint, shard bigint, answers binary"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class TokenBlock:
    """A batch of whole documents. ``codes`` indexes the hashed ``vocabulary`` for each token."""

    number: int
    doc_ids: pa.Array
    training: np.ndarray
    lengths: np.ndarray
    vocabulary: np.ndarray | None
    codes: np.ndarray

    def training_tokens(self) -> np.ndarray:
        return np.repeat(self.training, self.lengths)

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token ``values`` by document."""
        return np.add.reduceat(values, np.cumsum(self.lengths) - self.lengths)


def read_blocks(batch: pa.RecordBatch | pa.Table) -> Iterator[TokenBlock]:
    has_vocab = "vocabulary" in batch.column_names
    for i in range(batch.num_rows):
        yield TokenBlock(
            batch["block"][i].as_py(),
            batch["doc_ids"][i].values,
            batch["training"][i].values.to_numpy(zero_copy_only=False),
            batch["lengths"][i].values.to_numpy(),
            (
                np.frombuffer(batch["vocabulary"][i].as_py(), np.int64)
                if has_vocab
                else None
            ),
            _unpack(batch["codes"][i].as_py())[0],
        )


@dataclass(frozen=True)
class TokenizedCorpus:
    blocks: DataFrame
    tokens: int
    training_tokens: int

    @classmethod
    def of(
        cls, documents: DataFrame, training: Column, block_bytes: int
    ) -> "TokenizedCorpus":
        """Lowercase A-Z, split on ASCII whitespace, and stage blocks of about ``block_bytes``."""

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ends = np.cumsum(
                    pc.binary_length(batch["text"]).to_numpy() + 1, dtype=np.int64
                )
                n_blocks = -(-ends[-1] // block_bytes)
                _, starts, sizes = np.unique(
                    (ends - 1) * n_blocks // ends[-1],
                    return_index=True,
                    return_counts=True,
                )
                for start, size in zip(starts, sizes):
                    yield _encode_block(batch.slice(start, size))

        input_df = documents.select(
            col("doc_id").cast("bigint"),
            coalesce(training, lit(False)).alias("training"),
            text_or_empty().alias("text"),
        )
        encoded_df = input_df.mapInArrow(encode_batches, _BLOCK_SCHEMA)
        blocks_df, metrics = stage_with(
            encoded_df.withColumn("block", monotonically_increasing_id()),
            tokens=F.sum("tokens"),
            training_tokens=F.sum("training_tokens"),
        )
        return cls(blocks_df, metrics["tokens"] or 0, metrics["training_tokens"] or 0)

    def shards(self) -> int:
        """Return the number of lookup shards, which scales with corpus size."""
        n_partitions = int(self.blocks.sparkSession.conf.get(SHUFFLE_PARTITIONS))
        return max(n_partitions, self.tokens // _TOKENS_PER_SHARD)

    def visit(
        self,
        func: Callable[[TokenBlock, list[np.ndarray]], pa.Table],
        replies: Sequence[DataFrame],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and its results from each of ``replies``, in query order.

        The hashed vocabulary is nearly half of a block's size, and is dropped if there are replies.
        """
        n_steps = len(replies)

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in read_blocks(batch):
                    yield from func(block, []).to_batches()

        def map_cogroup(block_rows: pa.Table, reply_rows: pa.Table) -> pa.Table:
            results = [
                _unpack_replies(reply_rows.filter(pc.field("step") == step))
                for step in range(n_steps)
            ]
            return func(next(read_blocks(block_rows)), results)

        if not replies:
            return self.blocks.mapInArrow(map_batches, schema)
        tagged_replies = (
            reply_df.select("block", "shard", "answers", lit(step).alias("step"))
            for step, reply_df in enumerate(replies)
        )
        grouped_replies = reduce(DataFrame.union, tagged_replies).groupBy("block")
        grouped_blocks = self.blocks.drop("vocabulary").groupBy("block")
        return grouped_blocks.cogroup(grouped_replies).applyInArrow(map_cogroup, schema)

    def requests(
        self,
        build_queries: Callable[
            [TokenBlock, list[np.ndarray]], tuple[np.ndarray, np.ndarray]
        ],
        replies: Sequence[DataFrame],
    ) -> DataFrame:
        """Build one request row per ``block`` and ``shard``, given the earlier ``replies``.

        ``build_queries`` returns a block's queries, sorted by shard, and the shard of each.
        """

        def build_block_requests(
            block: TokenBlock, results: list[np.ndarray]
        ) -> pa.Table:
            return _build_requests(block.number, *build_queries(block, results))

        return self.visit(build_block_requests, replies, _REQUEST_SCHEMA)


def unpack_requests(requests: pa.Table) -> np.ndarray:
    """Decompress and concatenate the queries in a shard's ``requests``."""
    return _unpack_all(requests["questions"])


def build_replies(requests: pa.Table, results: np.ndarray) -> pa.Table:
    """Build the replies to a shard's ``requests`` from one integer result column per query."""
    chunks = np.split(results, np.cumsum(requests["size"].to_numpy()), axis=1)[:-1]
    packed = pa.array(map(_pack, chunks), pa.binary())
    return pa.table(
        {"block": requests["block"], "shard": requests["shard"], "answers": packed}
    )


def stage_pass(df: DataFrame) -> DataFrame:
    """Stage ``df`` with shuffle cleanup enabled, so shuffle files don't accumulate over passes."""
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return stage(df)


def _encode_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = pc.ascii_lower(batch["text"].cast(pa.string()))
    terminated_texts = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(texts, END, " ")
    )
    words = pc.ascii_split_whitespace(terminated_texts)
    lengths = pc.list_value_length(words).to_numpy().astype(np.int64)
    encoded = words.flatten().dictionary_encode()
    unique_words = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    vocabulary = np.fromiter(map(xxh3_64_intdigest, unique_words), np.uint64)

    # Frequent words get low codes, which compress well when split into byte planes.
    indices = encoded.indices.to_numpy()
    by_frequency = np.argsort(-np.bincount(indices), kind="stable")
    codes = np.argsort(by_frequency).astype(np.int32)[indices]
    training = batch["training"].to_numpy(zero_copy_only=False)
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(lengths)], batch["doc_id"]),
            "training": [training],
            "lengths": [lengths],
            "vocabulary": [vocabulary[by_frequency].tobytes()],
            "codes": [_pack(codes[None])],
            "tokens": [lengths.sum()],
            "training_tokens": [lengths[training].sum()],
        }
    )


def _pack(matrix: np.ndarray) -> bytes:
    """Compress an integer matrix by byte plane, with a header of byte width and row count."""
    dtype = np.dtype(np.int64) if matrix.min() < 0 else np.min_scalar_type(matrix.max())
    planes = (
        matrix.astype(dtype, order="C").view(np.uint8).reshape(-1, dtype.itemsize).T
    )
    stream = zstandard.ZstdCompressor(1).compressobj(planes.size)
    chunks = [struct.pack(_HEADER_FORMAT, dtype.itemsize, len(matrix))]
    for plane in planes:
        chunks += stream.compress(plane.copy()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*chunks, stream.flush()])


def _unpack(packed: bytes) -> np.ndarray:
    width, n_rows = struct.unpack_from(_HEADER_FORMAT, packed)
    planes = np.frombuffer(
        zstandard.decompress(packed[struct.calcsize(_HEADER_FORMAT) :]), np.uint8
    )
    dtype = np.int64 if width == 8 else f"u{width}"
    return np.column_stack(planes.reshape(width, -1)).view(dtype).reshape(n_rows, -1)


def _unpack_all(column: pa.ChunkedArray) -> np.ndarray:
    return np.hstack(
        [_unpack(packed.as_py()) for packed in column] or [np.zeros((1, 0), int)]
    )


def _build_requests(block_id: int, queries: np.ndarray, shards: np.ndarray) -> pa.Table:
    target_shards, sizes = np.unique(shards, return_counts=True)
    packed = map(_pack, np.split(queries, np.cumsum(sizes), axis=1)[:-1])
    return pa.table(
        {
            "block": np.full(len(target_shards), block_id),
            "shard": target_shards.astype(np.int64),
            "size": sizes,
            "questions": pa.array(packed, pa.binary()),
        }
    )


def _unpack_replies(replies: pa.Table) -> np.ndarray:
    return _unpack_all(replies.sort_by("shard")["answers"])

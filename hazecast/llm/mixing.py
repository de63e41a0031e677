"""Mix sources to target weights by Sainte-Laguë apportionment, using only built-in functions.

1. The token budget is allocated by weight. Each source's target is capped at ``max_epochs`` times
   its size, and the excess is redistributed among the other sources.
2. Each target is rounded to whole tokens (at least one) and split into fixed-size blocks, the last
   of which may be partial. Block ``k`` of a source has the quotient ``target / (2k + 1)``. Blocks
   are assigned to shards in descending quotient order, so each shard has integer quotas and every
   prefix of the shards is itself a proportional mix.
3. A source's documents form a circular token sequence (a ring) in seeded order. Blocks are read
   consecutively from a seeded start offset, so no token repeats until all have been used, and at
   most two document copies per source are partial.

Tokens are words. No window or join collects a whole source, or all sources, in a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    nullifzero,
    pmod,
    posexplode,
    sequence,
    shiftright,
    signum,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from hazecast.llm.texts import word_count
from hazecast.operators.ordering import number_rows
from hazecast.session import stage

# Ring offsets use a two-level prefix sum over the leading bits of the seeded hash: 256 coarse
# buckets ("arc"), each with 256 fine buckets ("stretch").
_RANGE_BUCKET_BITS = 16
_QUOTIENTS_PER_ROW = 10_000


@dataclass(frozen=True)
class MixSettings:
    """Mixing configuration. ``budget_share`` is the mix size as a fraction of all input tokens.

    Unless ``block_tokens`` is set, blocks are sized so that the smallest target gets
    ``blocks_per_source`` blocks, which keeps shard granularity the same at any scale. If that would
    exceed ``many_blocks``, only the mean target needs to get that many. A block's documents are
    processed in one task, so block size is capped at ``max_block_tokens`` for very large mixes.
    """

    budget_share: float = 1.0
    max_epochs: int = 3
    shards: int = 16
    block_tokens: int | None = None
    blocks_per_source: int = 500
    many_blocks: int = 2_000_000
    max_block_tokens: int = 4_000_000
    seed: int = 42

    def tokens_per_block(self, budget: float, sources: int, least_target: float) -> int:
        max_blocks = max(self.many_blocks, self.blocks_per_source * sources)
        block_size = max(least_target / self.blocks_per_source, budget / max_blocks, 1)
        return self.block_tokens or min(int(block_size), self.max_block_tokens)


@dataclass(frozen=True)
class MixPlan:
    """The document copies and shard assignments that define a mix.

    ``documents`` has one row per input row: a ``document`` struct of pass-through columns, its
    ``size``, its source's ``source_size`` and ``target``, the words ``taken`` from it, and its
    ``copies`` (``block``, ``first_word``, ``words``). ``blocks`` has the ``source``, ``block``
    number and ``shard`` of every block of ``block_tokens`` tokens; a source's last may be smaller.
    """

    documents: DataFrame
    blocks: DataFrame
    block_tokens: int

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per ``shard`` and ``source``."""
        return self.blocks.groupBy("shard", "source").agg(count("*").alias("blocks"))

    def copies(self) -> DataFrame:
        """Return the mixed corpus, with one row of pass-through columns per document ``copy``.

        A copy belongs to the ``shard`` of the block it starts in and covers ``words`` words
        starting at ``first_word``. Pass-through columns with these four names are overwritten.
        """
        exploded = self.documents.select(
            "*", posexplode("copies").alias("copy", "part")
        )
        sharded = exploded.withColumn("block", col("part.block")).join(
            self.blocks, ["key", "block"]
        )
        document = col("document")
        for field in ("copy", "shard", "part.first_word", "part.words"):
            document = document.withField(field.removeprefix("part."), col(field))
        return sharded.select(document.alias("document")).select("document.*")


def assign_cyclic_weights(documents: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin by code point, nulls last."""
    sources = documents.select("source", isnull("source").alias("unnamed")).distinct()
    cycle_index = ((col("position") - 1) % len(cycle)).cast("int")
    weight = lit([float(weight) for weight in cycle])[cycle_index]
    return number_rows(sources, ["unnamed", "source"]).select(
        "source", weight.alias("weight")
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    carry: tuple[str, ...] = ("*",),
) -> MixPlan:
    """Mix ``documents`` (``doc_id``, ``source``, ``text``) by ``weights`` (``source``, ``weight``).

    ``carry`` lists the columns to pass through. The result is deterministic for a given input and
    seed, regardless of partitioning; quotient ties are broken by source name.

    Null is treated as a separate source. Sources without a positive weight get no tokens, and
    duplicate weights are summed. Null and blank texts have size 0 and are never sampled; long texts
    span several blocks. Duplicate rows and rows with a null ``doc_id`` each count. Other columns
    may have any name, and empty input produces an empty mix.
    """
    source_key = coalesce(concat(lit("+"), "source"), lit("-")).alias("key")
    sort_hash = xxhash64(lit(settings.seed), "doc_id", "text")
    projected = documents.select(
        struct(*carry).alias("document"),
        source_key,
        word_count().alias("size"),
        sort_hash.alias("draw"),
        shiftright(sort_hash, 64 - _RANGE_BUCKET_BITS).alias("stretch"),
    )
    sized_docs = stage(projected)
    buckets = stage(
        sized_docs.groupBy("key", "stretch").agg(F.sum("size").alias("stretch_size"))
    )
    grouped_weights = weights.where("weight > 0 AND NOT isnan(weight)").groupBy(
        source_key
    )
    sources = stage(
        buckets.groupBy("key")
        .agg(F.sum("stretch_size").alias("source_size"))
        .join(
            grouped_weights.agg(F.sum("weight").cast("double").alias("weight")),
            "key",
            "left",
        )
        .fillna({"weight": 0.0})
        .withColumn("ceiling", col("source_size") * settings.max_epochs)
    )
    tokens_per_weight, totals = _solve_tokens_per_weight(sources, settings.budget_share)
    sources = sources.withColumn("target", _target_tokens(tokens_per_weight))
    budget = totals["budget"]
    block_tokens = settings.tokens_per_block(
        budget, totals["sources"], totals["least_target"]
    )
    rounded_target = greatest(F.round("target"), signum("target")).cast("bigint")
    sources = sources.withColumn("quota", rounded_target)
    blocks = _allocate_blocks(sources, block_tokens, settings.shards)

    start = pmod(xxhash64(lit(settings.seed), "key"), greatest("source_size", lit(1)))
    rings = sources.withColumn("start", start)
    copies = _document_copies(settings, block_tokens)
    planned_docs = _add_ring_offsets(sized_docs, buckets, rings).withColumn(
        "copies", copies
    )
    taken = aggregate(
        "copies", lit(0).cast("bigint"), lambda acc, copy: acc + copy["words"]
    )
    columns = [
        "document",
        "key",
        "size",
        "source_size",
        "target",
        taken.alias("taken"),
        "copies",
    ]
    return MixPlan(planned_docs.select(*columns), blocks, block_tokens)


def _target_tokens(tokens_per_weight: float) -> Column:
    return least(col("weight") * tokens_per_weight, "ceiling")


def _solve_tokens_per_weight(
    sources: DataFrame, budget_share: float
) -> tuple[float, dict[str, float]]:
    """Return the tokens per unit weight at which targets sum to the budget, plus summary totals.

    Uses water-filling: the value is raised until no additional source reaches its ceiling.
    """
    has_weight = col("weight") > 0
    ceiling = col("ceiling")
    budget = least(
        F.sum("source_size") * budget_share, F.sum(ceiling * has_weight.cast("int"))
    )
    tokens_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = has_weight & (_target_tokens(tokens_per_weight) == ceiling)
        totals_row = sources.agg(
            budget.alias("budget"),
            count("*").alias("sources"),
            F.min(nullifzero(_target_tokens(tokens_per_weight))).alias("least_target"),
            count_if(is_capped).alias("full"),
            F.sum(when(is_capped, ceiling)).alias("full_tokens"),
            F.sum(when(~is_capped, col("weight"))).alias("open_weight"),
        ).first()
        totals = {name: total or 0 for name, total in totals_row.asDict().items()}
        if totals["full"] == prev_capped_count or not totals["open_weight"]:
            return tokens_per_weight, totals
        prev_capped_count = totals["full"]
        tokens_per_weight = max(
            tokens_per_weight,
            (totals["budget"] - totals["full_tokens"]) / totals["open_weight"],
        )


def _allocate_blocks(
    sources: DataFrame, block_tokens: int, num_shards: int
) -> DataFrame:
    """Split each source's ``quota`` into blocks and assign them to shards by descending quotient."""
    num_blocks = expr(f"(quota + {block_tokens - 1}) div {block_tokens}")
    block_ranges = (
        sources.select("key", "target", (num_blocks - 1).alias("last"))
        .where("last >= 0")
        .withColumn("first", explode(sequence(lit(0), "last", lit(_QUOTIENTS_PER_ROW))))
        .repartition("key", "first")
    )
    block_ids = sequence("first", least(col("first") + _QUOTIENTS_PER_ROW - 1, "last"))
    quotients = block_ranges.withColumn("block", explode(block_ids)).select(
        "key", "block", (-col("target") / (2 * col("block") + 1)).alias("highest_first")
    )
    ranked = number_rows(
        quotients, ["highest_first", "key"], position="seat", total="seats"
    )
    return ranked.select(
        "key",
        when(col("key") != "-", substr("key", lit(2))).alias("source"),
        "block",
        expr(f"int((seat - 1) * {num_shards} div seats)").alias("shard"),
    )


def _add_ring_offsets(
    sized_docs: DataFrame, buckets: DataFrame, rings: DataFrame
) -> DataFrame:
    """Add each document's token ``offset`` in its source's ring, plus the columns of ``rings``."""
    buckets = buckets.withColumn("arc", shiftright("stretch", _RANGE_BUCKET_BITS // 2))
    coarse_buckets = (
        buckets.groupBy("key", "arc")
        .agg(F.sum("stretch_size").alias("arc_size"))
        .join(rings, "key")
        .withColumn("offset", _exclusive_cumsum("arc_size", ["key"], ["arc"]))
    )
    local_offset = _exclusive_cumsum("stretch_size", ["key", "arc"], ["stretch"])
    bucket_offsets = buckets.join(coarse_buckets, ["key", "arc"]).withColumn(
        "offset", col("offset") + local_offset
    )
    offset = col("offset") + _exclusive_cumsum(
        "size", ["key", "stretch"], ["draw", "size"]
    )
    return sized_docs.join(bucket_offsets, ["key", "stretch"]).withColumn(
        "offset", offset
    )


def _exclusive_cumsum(
    value_col: str, partition_by: list[str], order_by: list[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - col(value_col)


def _document_copies(settings: MixSettings, block_tokens: int) -> Column:
    """Return a document's overlap, per epoch, with the ``quota`` tokens read from ``start``."""

    def get_overlap(epoch: Column) -> Column:
        doc_start = col("offset") + epoch * col("source_size") - col("start")
        overlap_start = greatest(doc_start, lit(0))
        return struct(
            call_function("div", overlap_start, lit(block_tokens)).alias("block"),
            (overlap_start - doc_start).alias("first_word"),
            (least(doc_start + col("size"), "quota") - overlap_start).alias("words"),
        )

    epochs = sequence(lit(0), lit(settings.max_epochs))
    return F.filter(transform(epochs, get_overlap), lambda copy: copy["words"] > 0)

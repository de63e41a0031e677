"""Language-model scoring with a probabilistic suffix tree over words.

Every n-gram that occurs at least ``min_count`` times in training is a candidate context, regardless
of corpus size.
A candidate is retained if its next-token distribution diverges from that of its suffix, the same
context without its oldest word. The suffixes of retained contexts are also retained.

Every token is predicted from the longest retained context before it. That context's distribution
is interpolated with its suffix's by absolute discounting, down to the root, which adds a
pseudo-count to every known token and to one unknown token. Each context keeps the counts of all
observed next tokens. The contexts and these counts grow with the corpus and stay on the executors.

To handle skew, the few contexts that are too frequent for one task form the trunk. Their next-token
counts are pre-aggregated per block and distributed over all shards. Every other context belongs to
a branch, a subtree of contexts that end in the same words, attached to the trunk. Each token is
shuffled once, to the shard of its branch, which counts, tests and prunes that branch at all depths.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, inline

from hazecast.llm.token_blocks import (
    END_KEY,
    REPLY_SCHEMA,
    TokenBlock,
    TokenizedCorpus,
    unpack_requests,
    build_replies,
    stage_pass,
)

# Odd hash multiplier (2**64 over the golden ratio) that distributes adjacent keys across shards.
_SPREAD = np.uint64(0x9E3779B97F4A7C15).view(np.int64)
# A packed key stores the word ID in this many low bits and the context ID in the high bits.
_WORD_BITS = 36
# A context that would fill about a quarter of a shard is assigned to the trunk.
_PROBES_PER_SHARD = 128
_TRUNK_PROBES = 32
# Branches of a large corpus are processed in passes, so only one pass's tokens are on disk at once.
_TOKENS_PER_TURN = 8_000_000
_MOST_TURNS = 4
_SUMS = (
    "count",
    "variety",
    "outcomes",
    "outcome_count",
    "listed",
    "log_ratio",
    "chance_ratio",
)
_SUMMARY = np.dtype([(name, float) for name in _SUMS])
_SUMMARIES = (
    f"array<struct<context: bigint, {', '.join(f'{name}: double' for name in _SUMS)}>>"
)


@dataclass(frozen=True)
class TreeSettings:
    """Suffix tree hyperparameters. A context needs ``min_count`` occurrences to be tested.

    It passes if its Kullback-Leibler divergence from its suffix is at least ``min_divergence``
    nats, and the G statistic is ``significance`` standard deviations above the value expected by
    chance for a context with that count. For this test only, tokens that follow the suffix fewer
    than ``min_count`` times are pooled into one outcome.
    ``block_bytes`` bounds a task's memory and doesn't affect the result.
    """

    max_depth: int = 4
    min_count: int = 5
    min_divergence: float = 0.05
    significance: float = 3.0
    discount: float = 0.85
    pseudo_count: float = 0.1
    block_bytes: int = 8 * 2**20

    def admits(self, word_ids: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Return the candidate mask. The end token (ID 0) is excluded so none spans documents."""
        return (count >= max(self.min_count, 1)) & (word_ids != 0)


@dataclass(frozen=True)
class TreeLayout:
    """Partitioning scheme shared by blocks and shards: trunk contexts and shard assignment.

    ``trunk`` holds the sorted keys of its contexts, each packing the suffix's index in ``trunk``
    and the oldest word. The root comes first. One-word contexts are tested against word
    frequencies relative to all ``tokens`` of the corpus. ``turns`` is the number of branch passes.
    """

    settings: TreeSettings
    tokens: int
    shards: int
    turns: int
    trunk: np.ndarray

    @property
    def trunk_suffixes(self) -> np.ndarray:
        return self.trunk >> _WORD_BITS

    def shard(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _SPREAD >> 40) % self.shards).astype(
            np.min_scalar_type(self.shards)
        )


class ContextLevel(NamedTuple):
    """Token positions with their retained context's n-gram, total and distinct-token counts."""

    tokens: np.ndarray
    seen: np.ndarray
    count: np.ndarray
    variety: np.ndarray


class TokenPaths:
    """The context path of each token in a block, through the trunk and into the branches.

    ``history[k]`` is the word ``k + 1`` positions before each token, or 0 if outside any candidate.
    """

    def __init__(self, block: TokenBlock, vocabulary: np.ndarray, layout: TreeLayout):
        self.growth = layout
        self.training = block.training_tokens()
        by_code = vocabulary[1:].take(_ranks(vocabulary[0]), axis=1)
        self.word, self.word_count = by_code.take(block.codes, axis=1)
        is_candidate = layout.settings.admits(self.word, self.word_count)
        self.history = np.zeros(
            (layout.settings.max_depth, len(is_candidate)), self.word.dtype
        )
        for newer, older in zip([self.word, *self.history], self.history):
            older[1:] = newer[:-1] * is_candidate[:-1]

    @cached_property
    def on_trunk(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each depth from 1, the positions of tokens with a trunk context, and its ID."""
        trunk, levels = self.growth.trunk, []
        positions = np.arange(len(self.word))
        context = np.zeros(len(self.word), int)
        for lagged_words in self.history:
            keys = _pack_key(context, lagged_words[positions])
            context = np.searchsorted(trunk, keys)
            matched = np.flatnonzero(trunk.take(context, mode="clip") == keys)
            matched = matched[context[matched] > 0]
            positions = positions[matched]
            context = context[matched]
            levels.append((positions, context))
        return levels

    def trunk_questions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return distinct trunk n-gram queries in shard order, their shards and inverse indices."""
        positions, context = np.hstack([np.zeros((2, 0), int), *self.on_trunk])
        unique_idx, inverse = _factorize(_pack_key(context, self.word[positions]))
        count = np.bincount(
            inverse[self.training[positions]], minlength=len(unique_idx)
        )
        idx = positions[unique_idx]
        shards = self.growth.shard(
            self.history[:1, idx].ravel() * _SPREAD + self.word[idx]
        )
        order = np.argsort(shards, kind="stable")
        queries = np.stack(
            [context[unique_idx], self.word[idx], self.word_count[idx], count]
        )
        return queries[:, order], shards[order], _ranks(order)[inverse]

    def seen_on_trunk(self, totals: np.ndarray) -> list[np.ndarray]:
        """Look up the n-gram count of each token in :attr:`on_trunk` from the shard replies."""
        *_, inverse = self.trunk_questions()
        offsets = np.cumsum(
            [len(positions) for positions, _ in self.on_trunk], dtype=int
        )
        return np.split(totals[0][inverse], offsets)

    @cached_property
    def exits(self) -> tuple[np.ndarray, ...]:
        """Positions of tokens that enter a branch, their last trunk depth and context, and shard."""
        depth, suffix = np.zeros((2, len(self.word)), np.uint32)
        for positions, context in self.on_trunk:
            depth[positions] += 1
            suffix[positions] = context
        positions = np.flatnonzero(np.count_nonzero(self.history, axis=0) > depth)
        depth = depth[positions]
        suffix = suffix[positions]
        return (
            positions,
            depth,
            suffix,
            self.growth.shard(_pack_key(suffix, self.history[depth, positions])),
        )

    def leaving(self, pass_idx: int) -> tuple[np.ndarray, ...]:
        """Return one pass's :attr:`exits`, sorted by shard and then by branch to compress well."""
        positions, depth, suffix, shards = self.exits
        idx = np.flatnonzero(shards % self.growth.turns == pass_idx)
        branch_keys = _pack_key(suffix[idx], self.history[depth[idx], positions[idx]])
        idx = idx[
            np.lexsort([(branch_keys * _SPREAD >> 48).astype(np.uint16), shards[idx]])
        ]
        return tuple(column[idx] for column in self.exits)

    def branch_questions(
        self, totals: np.ndarray, pass_idx: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the :func:`_grow_branches` input and the shard for each token in one pass."""
        suffix_ngram_counts = self.word_count.copy()
        for (positions, _), ngram_counts in zip(
            self.on_trunk, self.seen_on_trunk(totals)
        ):
            suffix_ngram_counts[positions] = ngram_counts
        positions, depth, suffix, shards = self.leaving(pass_idx)
        max_lag = len(self.history) - 1
        history = [
            self.history[np.minimum(depth + lag, max_lag), positions]
            * (depth + lag <= max_lag)
            for lag in range(max_lag + 1)
        ]
        fields = [
            column[positions]
            for column in (self.word, self.training, suffix_ngram_counts)
        ]
        return np.stack([suffix, *fields, *history]), shards

    def steps(
        self,
        trunk: np.ndarray,
        totals: np.ndarray,
        branch_results: Sequence[np.ndarray],
    ) -> Iterator[ContextLevel]:
        """Yield each token's retained contexts, shortest first. Pruned ones have ``variety`` 0."""
        for (positions, context), ngram_counts in zip(
            self.on_trunk, self.seen_on_trunk(totals)
        ):
            idx = np.flatnonzero(trunk["variety"][context])
            stats = (trunk[name][context[idx]] for name in ("count", "variety"))
            yield ContextLevel(positions[idx], ngram_counts[idx], *stats)
        for pass_idx, results in enumerate(branch_results):
            positions, *_ = self.leaving(pass_idx)
            for ngram_counts, count, n_distinct in zip(
                results[::3], results[1::3], results[2::3]
            ):
                idx = np.flatnonzero(n_distinct)
                yield ContextLevel(
                    positions[idx], ngram_counts[idx], count[idx], n_distinct[idx]
                )


def score_documents(
    documents: DataFrame, training: Column, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Fit on the ``documents`` (``doc_id``, ``text``) where ``training`` is true; score all rows.

    Text is split on ASCII whitespace, with A-Z lowercased and one end token appended.
    Returns per row: ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens``, the log10 probability at the root (``base_score``) and under the tree
    (``score``), the ``perplexity`` and the ``mean_depth`` of the contexts used.

    A null or empty text has only the end token, and long texts are not truncated. A null
    ``training`` is treated as false. Duplicate rows are counted and scored separately, and
    ``doc_id`` may be null. Without training rows all scores are 0. Other columns are ignored;
    empty input gives an empty result.
    """
    corpus = TokenizedCorpus.of(documents, training, settings.block_bytes)
    n_train_tokens = corpus.training_tokens
    n_passes = min(1 + corpus.tokens // _TOKENS_PER_TURN, _MOST_TURNS)
    layout = TreeLayout(
        settings, corpus.tokens, corpus.shards(), n_passes, trunk=np.zeros(1, int)
    )
    vocab_df = _assign_word_ids(corpus, layout)
    layout = replace(layout, trunk=_choose_trunk(corpus, vocab_df, layout))
    counts = [vocab_df, _count_trunk(corpus, vocab_df, layout)]
    trunk = _trunk_sums(counts, layout)
    branch_dfs = [
        _run_branch_pass(corpus, counts, trunk, layout, i) for i in range(n_passes)
    ]

    root_mass = n_train_tokens + settings.pseudo_count * (trunk["variety"][0] + 1)
    trunk["variety"] *= _retained_trunk_mask(trunk, branch_dfs, layout)

    def score_block(block: TokenBlock, results: list[np.ndarray]) -> pa.Table:
        vocabulary, totals, *branch_results = results
        paths = TokenPaths(block, vocabulary, layout)
        word_counts = paths.word_count.astype(np.int64)
        probability = (word_counts + settings.pseudo_count) / root_mass
        base_score = block.per_document(np.log10(probability))

        depth = np.zeros(len(probability), np.int32)
        for positions, ngram_counts, count, n_distinct in paths.steps(
            trunk, totals, branch_results
        ):
            backoff_mass = (
                settings.discount * n_distinct.astype(float) * probability[positions]
            )
            discounted = np.maximum(ngram_counts.astype(float) - settings.discount, 0)
            probability[positions] = (discounted + backoff_mass) / count
            depth[positions] += 1
        scores = block.per_document(np.log10(probability))
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "training": block.training,
                "n_tokens": block.lengths,
                "n_known": block.per_document(np.sign(word_counts)),
                "train_tokens": np.full(len(scores), n_train_tokens),
                "base_score": base_score,
                "score": scores,
                "perplexity": 10 ** (-scores / block.lengths),
                "mean_depth": block.per_document(depth) / block.lengths,
            }
        )

    return corpus.visit(
        score_block,
        [*counts, *branch_dfs],
        "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, "
        "train_tokens bigint, base_score double, score double, perplexity double, "
        "mean_depth double",
    )


def _assign_word_ids(corpus: TokenizedCorpus, layout: TreeLayout) -> DataFrame:
    """Map each block's dictionary codes to global word IDs and training counts.

    Frequent words get low IDs, which compress well. The replies include the root's statistics.
    """

    def build_queries(
        block: TokenBlock, _: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        count = np.bincount(
            block.codes[block.training_tokens()], minlength=len(block.vocabulary)
        )
        shards = layout.shard(block.vocabulary)
        order = np.argsort(shards, kind="stable")
        return np.stack([block.vocabulary[order], count[order], order]), shards[order]

    def process_shard(requests: pa.Table) -> pa.Table:
        hashes, count, codes = unpack_requests(requests).astype(np.int64)
        unique_idx, inverse = _factorize(hashes)
        totals = np.bincount(inverse, count).astype(np.int64)
        rank = _ranks(np.argsort(-totals, kind="stable"))
        word_ids = rank * layout.shards + requests["shard"][0].as_py() + 1
        word_ids[hashes[unique_idx] == END_KEY] = 0
        root = np.zeros(len(word_ids), int)
        stats = _aggregate_by_context(
            root, word_ids, totals, root, np.ones(1), layout.settings
        )
        results = np.stack([codes, word_ids[inverse], totals[inverse]])
        return _attach_contexts(build_replies(requests, results), _as_structs(stats))

    by_shard = corpus.requests(build_queries, []).groupBy("shard")
    return stage_pass(
        by_shard.applyInArrow(process_shard, f"{REPLY_SCHEMA}, contexts {_SUMMARIES}")
    )


def _choose_trunk(
    corpus: TokenizedCorpus, vocab_df: DataFrame, layout: TreeLayout
) -> np.ndarray:
    """Sample tokens to find the keys of hot contexts that would overload a shard.

    Sampling only affects load balancing. All tokens are counted exactly, on or off the trunk.
    """
    sample_fraction = min(_PROBES_PER_SHARD * layout.shards / max(corpus.tokens, 1), 1)

    def sample_contexts(block: TokenBlock, results: list[np.ndarray]) -> pa.Table:
        is_sampled = (
            np.random.default_rng(block.number).random(len(block.codes))
            < sample_fraction
        )
        histories = (
            TokenPaths(block, results[0], layout).history[:, is_sampled].T.tolist()
        )
        ngrams = [
            ngram[: i + 1]
            for ngram in histories
            for i, word in enumerate(ngram)
            if word
        ]
        return pa.table({"run": pa.array(ngrams, pa.list_(pa.int64()))})

    counts_df = (
        corpus.visit(sample_contexts, [vocab_df], "run array<bigint>")
        .groupBy("run")
        .count()
    )
    hot_rows = stage_pass(counts_df.where(col("count") >= _TRUNK_PROBES)).collect()
    ngrams = sorted(
        (tuple(row["run"]) for row in hot_rows), key=lambda ngram: (len(ngram), ngram)
    )
    context_ids = {ngram: i for i, ngram in enumerate([(), *ngrams])}
    return np.array(
        [0, *(context_ids[ngram[:-1]] << _WORD_BITS | ngram[-1] for ngram in ngrams)]
    )


def _count_trunk(
    corpus: TokenizedCorpus, vocab_df: DataFrame, layout: TreeLayout
) -> DataFrame:
    """Compute global counts of each block's trunk n-grams. Replies include context statistics."""

    def count_contexts(block: TokenBlock, results: list[np.ndarray]) -> pa.Table:
        paths = TokenPaths(block, results[0], layout)
        count = np.zeros(len(layout.trunk), int)
        for positions, context in paths.on_trunk:
            count += np.bincount(
                context[paths.training[positions]], minlength=len(count)
            )
        return pa.table({"context": np.flatnonzero(count), "count": count[count > 0]})

    context_counts = np.zeros(len(layout.trunk))
    context_counts[0] = layout.tokens
    block_counts_df = corpus.visit(
        count_contexts, [vocab_df], "context bigint, count bigint"
    )
    for context, total in stage_pass(
        block_counts_df.groupBy("context").sum("count")
    ).collect():
        context_counts[context] = total
    count_ratios = context_counts / np.maximum(context_counts[layout.trunk_suffixes], 1)

    def build_queries(
        block: TokenBlock, results: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        return TokenPaths(block, results[0], layout).trunk_questions()[:2]

    def process_shard(requests: pa.Table) -> pa.Table:
        queries = unpack_requests(requests)
        unique_idx, inverse = _factorize(_pack_key(*queries[:2]))
        totals = np.bincount(inverse, queries[3]).astype(np.int64)
        context, word_ids, word_counts, _ = queries[:, unique_idx].astype(np.int64)
        # N-grams are sharded by their last two words, so each is co-located with its suffix n-gram.
        suffix = layout.trunk_suffixes[context]
        suffix_idx = np.searchsorted(
            _pack_key(context, word_ids), _pack_key(suffix, word_ids)
        )
        suffix_ngram_counts = np.where(suffix > 0, totals[suffix_idx], word_counts)
        stats = _aggregate_by_context(
            context,
            word_ids,
            totals,
            suffix_ngram_counts,
            count_ratios,
            layout.settings,
        )
        return _attach_contexts(
            build_replies(requests, totals[None, inverse]), _as_structs(stats)
        )

    by_shard = corpus.requests(build_queries, [vocab_df]).groupBy("shard")
    return stage_pass(
        by_shard.applyInArrow(process_shard, f"{REPLY_SCHEMA}, contexts {_SUMMARIES}")
    )


def _trunk_sums(counts: Sequence[DataFrame], layout: TreeLayout) -> np.ndarray:
    """Collect the statistics of the trunk contexts, of which there are only a few per shard."""
    partial_stats_df = reduce(DataFrame.union, counts).select(inline("contexts"))
    stats = np.zeros(len(layout.trunk), _SUMMARY)
    for context, *values in partial_stats_df.groupBy("context").sum(*_SUMS).collect():
        stats[context] = tuple(values)
    return stats


def _run_branch_pass(
    corpus: TokenizedCorpus,
    counts: list[DataFrame],
    trunk: np.ndarray,
    layout: TreeLayout,
    pass_idx: int,
) -> DataFrame:
    """Build one pass's branches. The replies list the trunk contexts to retain as suffixes."""

    def build_queries(
        block: TokenBlock, results: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        vocabulary, totals = results
        return TokenPaths(block, vocabulary, layout).branch_questions(totals, pass_idx)

    def process_shard(requests: pa.Table) -> pa.Table:
        results, required_suffixes = _grow_branches(
            unpack_requests(requests), trunk, layout
        )
        return _attach_contexts(
            build_replies(requests, results), pa.array(required_suffixes)
        )

    by_shard = corpus.requests(build_queries, counts).groupBy("shard")
    return stage_pass(
        by_shard.applyInArrow(process_shard, f"{REPLY_SCHEMA}, contexts array<bigint>")
    )


def _grow_branches(
    queries: np.ndarray, trunk: np.ndarray, layout: TreeLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Count, test and prune whole branches, given all of their tokens.

    Returns three rows per level with the counts of a :class:`ContextLevel`, which are 0 for a token
    whose context isn't retained, and the trunk contexts that are suffixes of retained ones.
    """
    context, word_ids, training, ngram_counts, *history = queries
    positions, stats, levels = np.arange(len(word_ids), dtype=np.int32), trunk, []
    settings = layout.settings
    parent_counts = np.append(layout.tokens, trunk["count"][1:])
    for lagged_words in history:
        keys, context = np.unique(
            _pack_key(context, lagged_words[positions]), return_inverse=True
        )
        count = np.bincount(context, training[positions])
        is_candidate = settings.admits(keys % 2**_WORD_BITS, count)
        idx = np.flatnonzero(is_candidate[context])
        positions, context = (
            positions[idx],
            (is_candidate.cumsum(dtype=np.int32) - 1)[context[idx]],
        )
        suffix = keys[is_candidate] >> _WORD_BITS
        suffix_stats = stats[suffix]
        count_ratios = count[is_candidate] / parent_counts[suffix]
        parent_counts = count[is_candidate]

        unique_idx, inverse = _factorize(_pack_key(context, word_ids[positions]))
        totals = np.bincount(inverse, training[positions]).astype(np.uint32)
        ngrams = (
            context[unique_idx],
            word_ids[positions[unique_idx]],
            totals,
            ngram_counts[idx[unique_idx]],
        )
        stats = _aggregate_by_context(*ngrams, count_ratios, settings)
        ngram_counts = totals[inverse]
        levels.append(
            (
                positions,
                context,
                ngram_counts,
                stats,
                suffix,
                _diverges(stats, suffix_stats, settings),
            )
        )

    results = np.zeros((len(levels), 3, len(word_ids)), np.uint32)
    required_suffixes = np.zeros(0, int)
    for level_result in results[::-1]:
        positions, context, ngram_counts, stats, suffix, is_retained = levels.pop()
        is_retained[required_suffixes] = True
        idx = np.flatnonzero(is_retained[context])
        context_stats = (stats[name][context[idx]] for name in ("count", "variety"))
        for row, values in zip(level_result, (ngram_counts[idx], *context_stats)):
            row[positions[idx]] = values
        required_suffixes = np.unique(suffix[is_retained])
    return results.reshape(-1, len(word_ids)), required_suffixes


def _retained_trunk_mask(
    trunk: np.ndarray, branch_dfs: list[DataFrame], layout: TreeLayout
) -> np.ndarray:
    """Return whether each trunk context diverges, or is a suffix of a context that does."""
    suffix = layout.trunk_suffixes
    is_candidate = layout.settings.admits(layout.trunk, trunk["count"])
    is_retained = is_candidate & _diverges(trunk, trunk[suffix], layout.settings)
    required_df = (
        reduce(DataFrame.union, branch_dfs).select(explode("contexts")).distinct()
    )
    is_retained[[context for (context,) in required_df.collect()]] = True
    for _ in range(layout.settings.max_depth):
        is_retained[suffix[is_retained]] = True
    return is_retained


def _aggregate_by_context(
    context: np.ndarray,
    word_ids: np.ndarray,
    totals: np.ndarray,
    suffix_ngram_counts: np.ndarray,
    count_ratios: np.ndarray,
    settings: TreeSettings,
) -> np.ndarray:
    """Aggregate distinct n-grams by context. ``count_ratios`` is context count / suffix count."""
    is_outcome = settings.admits(word_ids, totals)
    unpooled_idx = np.flatnonzero(
        settings.admits(word_ids, suffix_ngram_counts) & (totals > 0)
    )
    observed = totals[unpooled_idx]
    unpooled_context = context[unpooled_idx]
    expected = suffix_ngram_counts[unpooled_idx] * count_ratios[unpooled_context]
    terms = {
        "count": (context, totals),
        "variety": (context, totals > 0),
        "outcomes": (context, is_outcome),
        "outcome_count": (context, totals * is_outcome),
        "listed": (unpooled_context, observed),
        "log_ratio": (unpooled_context, observed * np.log(observed / expected)),
        "chance_ratio": (unpooled_context, observed * np.log1p(1 / expected)),
    }
    stats = np.zeros(len(count_ratios), _SUMMARY)
    for name, term in terms.items():
        stats[name] = np.bincount(*term, len(count_ratios))
    return stats


def _diverges(
    stats: np.ndarray, suffix_stats: np.ndarray, settings: TreeSettings
) -> np.ndarray:
    """Test whether each context diverges from its suffix, given the statistics of both.

    Under the null hypothesis, G is about the number of outcomes only if the context is frequent
    enough to observe them all. With that threshold, no rare context could pass in a large
    vocabulary. A token whose outcome has expected count ``e`` adds at most ``2 ln(1 + 1/e)`` on
    average, so the test uses the smaller of the two estimates.
    """
    count = stats["count"]
    pooled = count - stats["listed"]

    def add_pooled_term(name: str, per_token: np.ndarray) -> np.ndarray:
        return 2 * (stats[name] + np.where(pooled > 0, pooled * per_token, 0))

    with np.errstate(divide="ignore", invalid="ignore"):
        expected = count * (
            (suffix_stats["count"] - suffix_stats["outcome_count"])
            / suffix_stats["count"]
        )
        g_statistic = add_pooled_term("log_ratio", np.log(pooled / expected))
        sparse_bound = add_pooled_term("chance_ratio", np.log1p(1 / expected))
    dof = np.minimum(suffix_stats["outcomes"], sparse_bound)
    critical_value = dof + settings.significance * np.sqrt(2 * dof)
    return (g_statistic >= 2 * count * settings.min_divergence) & (
        g_statistic > critical_value
    )


def _attach_contexts(replies: pa.Table, contexts: pa.Array) -> pa.Table:
    """Attach a shard's trunk ``contexts`` to its first reply; other rows get an empty list."""
    context_lists = pa.ListArray.from_arrays(
        [0] + [len(contexts)] * replies.num_rows, contexts
    )
    return replies.append_column("contexts", context_lists)


def _as_structs(stats: np.ndarray) -> pa.StructArray:
    nonzero_idx = np.flatnonzero(stats["count"])
    columns = {"context": nonzero_idx} | {
        name: stats[name][nonzero_idx] for name in _SUMS
    }
    return pa.record_batch(columns).to_struct_array()


def _pack_key(context: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    return context.astype(np.int64, copy=False) << _WORD_BITS | word_ids


def _ranks(order: np.ndarray) -> np.ndarray:
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return ranks


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct key, and the inverse indices."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    unique_idx = np.empty(len(unique_keys), np.int32)
    unique_idx[inverse] = np.arange(len(keys))
    return unique_idx, inverse

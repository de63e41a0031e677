import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hazecast.llm import queries, suffix_tree
from hazecast.llm.suffix_tree import TreeSettings, score_documents
from hazecast.llm.token_blocks import TokenizedCorpus
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    read_input_rows,
    table,
    with_conflicting_columns,
)


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), None]


class ReferenceSuffixTree:
    """Dictionary-based reference implementation that follows the suffix tree's definition."""

    def __init__(self, texts, settings: TreeSettings):
        self.settings = settings
        self.after = defaultdict(Counter)
        for words in map(tokens, texts):
            for i, word in enumerate(words):
                for depth in range(min(i, settings.max_depth) + 1):
                    self.after[tuple(words[i - depth : i])][word] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }
        self.least = settings.min_count
        frequent = [
            context for context, n in self.totals.items() if context and n >= self.least
        ]
        divergent = filter(self.diverges, frequent)
        self.retained = {
            context[start:] for context in divergent for start in range(len(context))
        }

    def diverges(self, context) -> bool:
        counts = self.after[context]
        suffix_counts = self.after[context[1:]]
        n, m = counts.total(), suffix_counts.total()
        cells = [
            (counts[w], count)
            for w, count in suffix_counts.items()
            if w and count >= self.least
        ]
        dof = len(cells)
        cells.append(
            (n - sum(cell[0] for cell in cells), m - sum(cell[1] for cell in cells))
        )
        divergence = sum(c / n * math.log(c / n * m / d) for c, d in cells if c)
        dof = min(dof, 2 * sum(c * math.log1p(m / (n * d)) for c, d in cells if c))
        critical_value = dof + self.settings.significance * math.sqrt(2 * dof)
        return (
            divergence >= self.settings.min_divergence
            and 2 * n * divergence > critical_value
        )

    def scores(self, text) -> tuple:
        words = tokens(text)
        root = self.after[()]
        discount = self.settings.discount
        base_score = score = 0
        for i, word in enumerate(words):
            prob = (root[word] + 0.1) / (self.totals[()] + 0.1 * (len(root) + 1))
            base_score += math.log10(prob)
            for depth in range(1, min(i, self.settings.max_depth) + 1):
                if (context := tuple(words[i - depth : i])) in self.retained:
                    counts = self.after[context]
                    prob = (
                        max(counts[word] - discount, 0) + discount * len(counts) * prob
                    )
                    prob /= self.totals[context]
            score += math.log10(prob)
        return (
            len(words),
            sum(word in root for word in words),
            self.totals[()],
            base_score,
            score,
        )


def get_score_fields(row) -> tuple:
    return row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score


def test_scores_match_reference_and_beat_unigram_baseline_on_holdout(spark, data_dir):
    texts = dict(read_input_rows(data_dir, "documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    tree = ReferenceSuffixTree(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids], TreeSettings()
    )
    rows = queries.suffix_tree_scores(spark, data_dir).collect()
    assert len(rows) == len(texts)
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    for row in rows:
        assert get_score_fields(row) == pytest.approx(
            tree.scores(texts[row.doc_id]), rel=1e-9
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_variable_length_contexts_match_reference_with_small_blocks_and_edge_cases(
    spark,
):
    rng = random.Random(1)
    phrases = ["red fox runs HOME", "old fox runs away", "a", "b", "c", "É"]
    rows = [(i, " ".join(rng.choices(phrases, k=40))) for i in range(60)]
    rows += [
        (60, None),
        (61, ""),
        (62, " \t\n"),
        (63, "END unseen é"),
        (None, "a b"),
        rows[1],
    ]
    rows.append((64, "\n".join(rng.choices(phrases, k=20_000))))
    settings = TreeSettings(max_depth=3, block_bytes=4000)
    tree = ReferenceSuffixTree(
        [text for doc_id, text in rows if doc_id and doc_id % 7], settings
    )
    assert (b"red", b"fox", b"runs") in tree.retained and (
        b"a",
        b"b",
    ) not in tree.retained

    documents_df = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    scored = score_documents(documents_df, col("doc_id") % 7 != 0, settings).collect()
    assert len(scored) == len(rows)
    for row in scored:
        assert get_score_fields(row) == pytest.approx(
            tree.scores(dict(rows)[row.doc_id]), rel=1e-9
        )


def test_retains_rare_predictive_context_and_prunes_noise_in_large_corpus(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    rows = [(i, " ".join(rng.choices(words, k=1000))) for i in range(400)]
    rows += [(-i, "hong kong") for i in range(1, 22)]
    scored = score_documents(
        table(spark, DOCUMENT_SCHEMA, rows), col("doc_id") != -1
    ).collect()
    held_out = next(row for row in scored if row.doc_id == -1)
    assert held_out.mean_depth > 0 and held_out.score > held_out.base_score + 4
    assert max(row.mean_depth for row in scored if row.doc_id >= 0) < 0.01


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_df = score_documents(
        table(spark, DOCUMENT_SCHEMA, [(1, "a b")]), lit(False)
    )
    assert get_score_fields(untrained_df.first()) == (3, 0, 0, 0, 0)
    assert score_documents(table(spark, DOCUMENT_SCHEMA, []), lit(True)).collect() == []


def test_deep_tree_batches_requests_and_sends_each_token_to_one_shard(
    spark, monkeypatch
):
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(300)}" for _ in range(200)) for _ in range(10)]
    rows = list(enumerate(texts * 6))
    settings = TreeSettings(max_depth=6, block_bytes=1000)
    original_requests = TokenizedCorpus.requests
    request_sizes = []

    def requests_spy(*args):
        requests_df = original_requests(*args)
        request_sizes.append(requests_df.agg(F.sum("size")).first()[0] or 0)
        return requests_df

    monkeypatch.setattr(TokenizedCorpus, "requests", requests_spy)
    monkeypatch.setattr(suffix_tree, "_TOKENS_PER_TURN", 1000)
    scored = score_documents(
        table(spark, DOCUMENT_SCHEMA, rows), lit(True), settings
    ).collect()
    n_tokens = sum(row.n_tokens for row in scored)
    _, *post_vocab_sizes = request_sizes
    assert sum(post_vocab_sizes) <= n_tokens == 60 * 201
    assert max(post_vocab_sizes) < n_tokens / 2
    tree = ReferenceSuffixTree(texts * 6, settings)
    for row in scored:
        assert get_score_fields(row) == pytest.approx(
            tree.scores(dict(rows)[row.doc_id]), rel=1e-9
        )

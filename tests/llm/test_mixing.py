from collections import Counter

import pytest

from hazecast.llm import queries
from hazecast.llm.mixing import MixSettings, assign_cyclic_weights, mix_sources
from tests.llm.corpus import (
    assert_no_python_udfs,
    collect_sorted,
    read_input_rows,
    table,
    with_conflicting_columns,
)

SOURCED_DOCUMENT_SCHEMA = "doc_id bigint, source string, text string"


def compute_target_sizes(sizes: dict, weights: dict) -> dict:
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped_weights.items()
            if weight * scale > 3 * sizes[s]
        }
        if not newly_capped:
            return capped_targets | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def compute_source_sizes(rows) -> Counter:
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len((text or "").encode().split())
    return sizes


def test_sampled_sizes_approximate_targets_including_tiny_source(
    spark, data_dir, tmp_path
):
    rows = [
        *read_input_rows(data_dir, "documents", "doc_id", "source", "text"),
        (-1, "tiny", "word"),
    ]
    table(spark, SOURCED_DOCUMENT_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    sizes = compute_source_sizes(rows)
    targets = compute_target_sizes(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sorted(sizes))}
    )
    result_df = queries.source_mix(spark, str(tmp_path))
    results_by_id = {row.doc_id: row for row in result_df.collect()}
    sampled_sizes = Counter()
    for doc_id, source, text in rows:
        row = results_by_id[doc_id]
        size = len(text.encode().split())
        assert row[1:4] == pytest.approx((size, sizes[source], targets[source]))
        assert 0 <= row.taken <= 3 * row.size
        sampled_sizes[source] += row.taken
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.01)
    assert_no_python_udfs(result_df)


def test_quotas_match_sainte_lague_reference_and_mix_is_deterministic_on_edge_cases(
    spark,
):
    rows = [
        (doc_id, "abé"[doc_id % 3], "w " * (5 + doc_id % 11)) for doc_id in range(150)
    ]
    rows += [
        (150, None, "w " * 40),
        (151, "b", None),
        (152, "void", ""),
        (None, "a", "w"),
        rows[0],
    ]
    rows += [(153, "Z", "w\n" * 20_000)]
    documents_df = with_conflicting_columns(table(spark, SOURCED_DOCUMENT_SCHEMA, rows))
    weights_df = assign_cyclic_weights(documents_df, (1, 2, 3))
    assert dict(weights_df.collect()) == {
        "Z": 1,
        "a": 2,
        "b": 3,
        "void": 1,
        "é": 2,
        None: 3,
    }
    settings = MixSettings(shards=4, block_tokens=25)
    mix = mix_sources(documents_df, weights_df, settings)

    sizes = compute_source_sizes(rows)
    targets = compute_target_sizes(sizes, dict(weights_df.collect()))
    expected_sizes = {
        source: round(target) for source, target in targets.items() if target
    }
    num_blocks = sum(-(-words // 25) for words in expected_sizes.values())
    allocated_blocks = Counter()
    quotas = Counter()
    for block in range(num_blocks):
        eligible_sources = [
            s
            for s in ("Z", "a", "b", "é", None)
            if 25 * allocated_blocks[s] < expected_sizes[s]
        ]
        next_source = max(
            eligible_sources,
            key=lambda source: targets[source] / (2 * allocated_blocks[source] + 1),
        )
        allocated_blocks[next_source] += 1
        quotas[block * 4 // num_blocks, next_source] += 1
    assert {row[:2]: row.blocks for row in mix.quotas().collect()} == quotas

    copies = mix.copies().collect()
    sampled_sizes = Counter()
    assert list(copies[0].asDict()) == [
        *documents_df.columns,
        "copy",
        "shard",
        "first_word",
        "words",
    ]
    for copy in copies:
        sampled_sizes[copy.source] += copy.words
    assert sampled_sizes == expected_sizes
    partial_copy_counts = Counter(
        copy.source for copy in copies if copy.words < len(copy.text.split())
    )
    assert max(partial_copy_counts.values()) <= 2

    repartitioned_mix = mix_sources(
        documents_df.repartition(5), weights_df, settings, carry=("doc_id",)
    )
    first_run, second_run = (
        m.documents.select("document.doc_id", "taken").collect()
        for m in (mix, repartitioned_mix)
    )
    assert len(first_run) == len(rows) and collect_sorted(first_run) == collect_sorted(
        second_run
    )


def test_sources_smaller_than_two_blocks_get_full_allocation(spark):
    rows = [(1, "large", "w " * 9950), (2, "small", "w " * 45), (3, "tiny", "w " * 5)]
    documents_df = table(spark, SOURCED_DOCUMENT_SCHEMA, rows)
    settings = MixSettings(blocks_per_source=10, many_blocks=100)
    mix = mix_sources(documents_df, assign_cyclic_weights(documents_df, (1,)), settings)
    sampled_sizes_df = mix.copies().groupBy("source").sum("words")
    assert mix.block_tokens == 100
    assert dict(sampled_sizes_df.collect()) == {"large": 9850, "small": 135, "tiny": 15}


def test_block_size_is_capped_for_large_mix_with_few_sources():
    settings = MixSettings()
    assert settings.tokens_per_block(budget=6e6, sources=3, least_target=1e6) == 2000
    assert settings.tokens_per_block(1.8e13, 3, 3e12) == settings.max_block_tokens


def test_empty_input(spark):
    documents_df = table(spark, SOURCED_DOCUMENT_SCHEMA, [])
    assert (
        mix_sources(documents_df, assign_cyclic_weights(documents_df, (1,)))
        .copies()
        .collect()
        == []
    )

import random
import re
from itertools import combinations

from xxhash import xxh64_intdigest

from hazecast.llm import queries
from hazecast.llm.components import connected_components
from hazecast.llm.joins import salted_join
from hazecast.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_sorted,
    prose,
    read_input_rows,
    table,
    with_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    lowercase_text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints: dict[int, int]):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]


def test_groups_match_brute_force_on_input_documents(spark, data_dir):
    texts = read_input_rows(data_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts}
    roots = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in fingerprints
    ]
    assert collect_sorted(
        queries.simhash_groups(spark, data_dir).collect()
    ) == collect_sorted(expected)
    assert len(set(roots.values())) < len(roots)


def test_splitting_skewed_signature_buckets_preserves_components(spark):
    rng = random.Random(1)

    def flip_random_bits(value: int, num_bits: int, positions=range(64)) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    base_values = [rng.getrandbits(64) for _ in range(300)]
    perturbed_values = [
        flip_random_bits(value, rng.randint(3, 5)) for value in base_values
    ]
    skewed_values = [
        flip_random_bits(
            flip_random_bits(base_values[0], 3, range(21, 64)), 1, range(3)
        )
        for _ in range(200)
    ]
    fingerprints = dict(enumerate({*base_values, *perturbed_values, *skewed_values}))
    signed_rows = [
        (value - (value >> 63 << 64), node) for node, value in fingerprints.items()
    ]
    edges_df = find_fingerprint_edges(
        table(spark, "fingerprint bigint, node bigint", signed_rows), 4, 16
    )
    assert reference_connected_components(
        fingerprints, edges_df.collect()
    ) == reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def test_components_of_shuffled_path_and_star_graph_with_max_id_hub(spark):
    path = random.Random(2).sample(range(12), 12)
    edges = [*zip(path, path[1:]), *((900, leaf) for leaf in range(100, 600))]
    degenerate_edges = [(950, 950), (None, 3), edges[0]]
    result_df = connected_components(
        table(spark, "a bigint, b bigint", edges + degenerate_edges)
    )
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert dict(result_df.collect()) == {
        node: root for node, root in roots.items() if node != root
    }


def test_salted_join_matches_regular_left_join(spark):
    rows = [(row_id, 7 if row_id % 3 else row_id) for row_id in range(1500)] + [
        (1, None)
    ]
    lookup_df = table(
        spark, "key int, salt string", [(7, "frequent"), (3, "rare"), (None, "none")]
    )
    joined_df = salted_join(
        table(spark, "id int, key int", rows), lookup_df, ["key"], ["id"]
    )
    expected = [
        (row_id, key, {7: "frequent", 3: "rare"}.get(key)) for row_id, key in rows
    ]
    assert collect_sorted(
        joined_df.select("id", "key", "salt").collect()
    ) == collect_sorted(expected)


def test_grouping_and_deduplication_handle_edge_cases(spark):
    long_text = prose(3, 40_000)
    rows = [
        (5, None),
        (4, ""),
        (6, " \n"),
        (7, "Two Words"),
        (7, "Two Words"),
        (8, "two\twords"),
    ]
    rows += [
        (None, "two words"),
        (9, long_text),
        (10, f"{long_text} more"),
        (11, "É"),
        (12, "é"),
    ]
    documents_df = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    groups = find_near_duplicate_groups(documents_df).collect()
    assert {row.fingerprint % 2**64 for row in groups} == {
        reference_simhash(t) for _, t in rows
    }
    roots = [4, 4, 4, 7, 7, 7, None, 9, 9, 11, 12]
    assert collect_sorted(row[::2] for row in groups) == collect_sorted(
        zip([row[0] for row in rows], roots)
    )

    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted(deduplicated_df.select("doc_id").collect()) == collect_sorted(
        zip([4, 7, None, 9, 11, 12])
    )


def test_duplicate_ids_resolve_deterministically_without_losing_groups(spark):
    rows = [(1, "second text", "a"), (1, "first text", "b"), (1, "first text", "c")]
    rows += [(2, "second text", "d"), (3, "first text", "e")]
    forward_result, reversed_result = (
        collect_sorted(
            drop_near_duplicates(
                table(spark, f"{DOCUMENT_SCHEMA}, row string", input_rows)
            ).collect()
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result
    assert [row[:2] for row in forward_result] == [
        (1, "first text"),
        (2, "second text"),
    ]


def test_empty_input(spark):
    assert find_near_duplicate_groups(table(spark, DOCUMENT_SCHEMA, [])).collect() == []

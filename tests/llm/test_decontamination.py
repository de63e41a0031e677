from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm import queries
from hazecast.llm.decontamination import (
    PieceIndex,
    myers_search,
    drop_contaminated,
    find_leaks,
)
from hazecast.llm.texts import plain_words
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_sorted,
    prose,
    read_input_rows,
    table,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


def edit_distances_by_end(pattern, text) -> list[int]:
    """Return the last row of the edit distance matrix, allowing a match to start at any offset."""
    row = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_char != text_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
@settings(deadline=None, database=None)
def test_myers_search_matches_reference_edit_distance(pattern, text):
    distances = edit_distances_by_end(pattern, text)
    assert myers_search(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@given(st.lists(st.text("abc", max_size=14), max_size=4), st.text("abc", max_size=60))
@settings(deadline=None, database=None, max_examples=300)
def test_index_finds_all_matches_within_max_edit_distance(items, text):
    index = PieceIndex.of(
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)], 0.3
    )
    min_distances = {
        item_id: min(edit_distances_by_end(item, text))
        for item_id, item in enumerate(items)
        if item
    }
    expected = {
        item_id: d
        for item_id, d in min_distances.items()
        if d <= int(0.3 * len(items[item_id]))
    }
    assert {leak[0]: leak[1] for leak in index.leaks(" ".join(text))} == expected


def test_index_requires_full_match_when_only_prefix_is_hashed():
    item = prose(4, 30)
    index = PieceIndex.of([(1, item), (2, f"{item} more")], error_rate=0)
    assert index.leaks(f"first {item} less") == [(1, 0, 30, 1, 31)]


def test_tokenization_ignores_case_and_punctuation_across_scripts():
    assert plain_words("“Straße,” ﬁn—it's 東京") == plain_words(
        "STRASSE fin it s 東 京"
    )


def test_flags_input_documents_containing_benchmark_items(spark, data_dir):
    def normalize_and_pad(text):
        return b" ".join([b"", *plain_words(text), b""])

    items = [
        normalize_and_pad(text)
        for (text,) in read_input_rows(data_dir, "benchmark", "text")
    ]
    rows = read_input_rows(data_dir, "documents", "doc_id", "text")
    texts = [(doc_id, normalize_and_pad(text)) for doc_id, text in rows]
    expected = {doc_id: any(item in text for item in items) for doc_id, text in texts}
    result_df = queries.benchmark_leaks(spark, data_dir).select(
        "doc_id", "contaminated"
    )
    assert dict(result_df.collect()) == expected and any(expected.values())


def test_handles_fuzzy_matches_and_edge_cases_with_sharded_benchmark(spark):
    words = prose(1, 20).split()
    other_item = prose(2, 10)
    near_match = [*words[:3], "x", *words[4:9], *words[10:15], "y", "z", *words[15:]]
    non_match = ["x" if i % 4 == 1 else word for i, word in enumerate(words)]
    rows = [
        (1, f"{prose(3, 50_000)} {'*, '.join(near_match).upper()}!"),
        (2, " ".join(non_match)),
    ]
    rows += [(3, None), (4, ""), (None, other_item), (5, other_item), (5, other_item)]
    items = [
        (7, " ".join(words)),
        (7, " ".join(words)),
        (None, other_item),
        (8, None),
        (9, "?!"),
    ]
    documents_df = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    benchmark_df = table(spark, ITEM_SCHEMA, items)

    actual = (
        find_leaks(documents_df, benchmark_df, index_bytes=1)
        .select("doc_id", "leaks")
        .collect()
    )
    exact_match = [(None, 0, 10, 0, 10)]
    expected = [
        [(7, 4, 20, 50_000, 50_021)],
        [],
        [],
        [],
        exact_match,
        exact_match,
        exact_match,
    ]
    assert collect_sorted(
        (doc_id, collect_sorted(leaks)) for doc_id, leaks in actual
    ) == collect_sorted(zip([row[0] for row in rows], expected))
    decontaminated_df = drop_contaminated(documents_df, benchmark_df)
    assert decontaminated_df.columns == documents_df.columns
    assert collect_sorted(decontaminated_df.select("doc_id", "leaks").collect()) == [
        (n, "extra") for n in (2, 3, 4)
    ]


def test_sharded_index_matches_single_index(spark):
    items = [
        (3, prose(1, 12)),
        (3, prose(1, 12).upper()),
        (1, prose(2, 12)),
        (2, prose(3, 12)),
    ]
    combined_text = " ".join(text for _, text in items)
    documents_df = table(
        spark,
        DOCUMENT_SCHEMA,
        [(1, combined_text), (2, combined_text), (3, prose(9, 40))],
    )
    unsharded, sharded = (
        sorted(
            find_leaks(
                documents_df, table(spark, ITEM_SCHEMA, items), index_bytes=size
            ).collect()
        )
        for size in (10_000, 350)
    )
    assert unsharded == sharded
    assert [leak.item_id for leak in unsharded[0].leaks] == [1, 2, 3, 3]


def test_oversized_benchmark_is_not_collected_or_broadcast(spark, monkeypatch):
    benchmark_df = table(
        spark, ITEM_SCHEMA, [(item_id, prose(item_id, 12)) for item_id in range(5)]
    )
    documents_df = table(
        spark, DOCUMENT_SCHEMA, [(1, f"first {prose(3, 12)}"), (2, prose(9, 40))]
    )
    for method_name in ("toLocalIterator", "toArrow"):
        monkeypatch.setattr(type(benchmark_df), method_name, None)
    monkeypatch.setattr(spark.sparkContext, "broadcast", None)
    result_df = find_leaks(documents_df, benchmark_df, index_bytes=100).select(
        "doc_id", "leaks"
    )
    assert dict(result_df.collect()) == {1: [(3, 0, 12, 1, 13)], 2: []}


def test_invalid_utf8_is_treated_as_punctuation(spark):
    # The text intentionally contains an invalid UTF-8 byte.
    documents_df = spark.sql(
        "SELECT string(concat(binary('one'), X'FF', binary('two'))) AS text"
    )
    assert (
        find_leaks(documents_df, table(spark, ITEM_SCHEMA, [(1, "one two")]))
        .first()
        .leaks
    )


def test_empty_inputs(spark):
    assert drop_contaminated(
        table(spark, DOCUMENT_SCHEMA, [(1, "a")]), table(spark, ITEM_SCHEMA, [])
    ).count()
    assert (
        find_leaks(
            table(spark, DOCUMENT_SCHEMA, []), table(spark, ITEM_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )

from itertools import groupby, pairwise

import pytest

from hazecast.llm import queries
from hazecast.llm.chunk_dedup import GEAR, Chunker, remove_repeated_chunks
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    prose,
    read_input_rows,
    table,
    with_conflicting_columns,
)

UNSPACED_TEXT = "".join(chr(0x4E00 + i * i % 5003) for i in range(2000))


def reference_chunk_boundaries(text: bytes) -> list[int]:
    """Compute the default chunker's boundaries with a byte-by-byte rolling Gear hash."""
    boundaries = [0]
    rolling_hash = 0
    last_whitespace = -99
    gear = GEAR.tolist()
    for end, byte in enumerate(text, 1):
        rolling_hash = ((rolling_hash << 1) + gear[byte]) & 0xFFFF
        last_whitespace = end if byte <= 0x20 else last_whitespace
        if end - boundaries[-1] > 256:
            boundaries.append(
                next(pos for pos in range(end - 1, 0, -1) if text[pos] & 0xC0 != 0x80)
            )
        is_candidate = (
            rolling_hash >> 14 == 0
            if byte <= 0x20
            else end - last_whitespace >= 16 and rolling_hash >> 12 == 0
        )
        if (
            end == len(text)
            or is_candidate
            and end - boundaries[-1] >= 24
            and text[end] & 0xC0 != 0x80
        ):
            boundaries.append(end)
    return boundaries


def split_into_chunks(text: str) -> list[bytes]:
    data = text.encode()
    return [
        data[start:end] for start, end in pairwise(reference_chunk_boundaries(data))
    ]


def reference_deduplicate(texts: list[str | None]) -> list[str | None]:
    seen, results = set(), []
    for text in texts:
        flagged_chunks = [
            (chunk in seen or bool(seen.add(chunk)), chunk)
            for chunk in split_into_chunks(text or "")
        ]
        runs = [
            (is_duplicate, b"".join(c for _, c in run))
            for is_duplicate, run in groupby(flagged_chunks, lambda x: x[0])
        ]
        deduplicated = b"".join(
            run
            for is_duplicate, run in runs
            if not is_duplicate or len(run) < 64 and len(runs) > 1
        )
        results.append(text and deduplicated.decode())
    return results


def assert_matches_reference(rows, texts: dict) -> None:
    sorted_ids = sorted(texts, key=lambda doc_id: (doc_id is None, doc_id))
    expected = dict(
        zip(sorted_ids, reference_deduplicate([texts[doc_id] for doc_id in sorted_ids]))
    )
    for row in rows:
        original = rebuilt = texts[row.doc_id]
        for start, end in reversed(row.removed_spans):
            rebuilt = rebuilt[:start] + rebuilt[end:]
        assert row.text == expected[row.doc_id] == rebuilt
        assert row.removed_chars == len(original or "") - len(row.text or "")


@pytest.mark.parametrize(
    "text",
    ["", "a", "€" * 999, " " * 700, UNSPACED_TEXT, prose(1, 50_000)],
    ids=lambda text: len(text),
)
def test_chunk_boundaries_match_rolling_hash_reference(text):
    assert Chunker().cuts(text.encode()) == reference_chunk_boundaries(text.encode())


@pytest.mark.parametrize(
    "text", [prose(2, 1000), UNSPACED_TEXT], ids=["prose", "unspaced"]
)
def test_insertion_changes_only_adjacent_chunks(text):
    assert (
        len(
            set(split_into_chunks(f"{text[:900]}new{text[900:]}"))
            - set(split_into_chunks(text))
        )
        <= 4
    )


def test_matches_sequential_reference_on_input_documents(spark, data_dir):
    texts = dict(read_input_rows(data_dir, "documents", "doc_id", "text"))
    rows = queries.chunk_dedup(spark, data_dir).collect()
    assert len(rows) == len(texts) and any(row.removed_chars for row in rows)
    assert_matches_reference(rows, texts)


def test_deduplicates_shifted_passage_and_handles_edge_cases(spark):
    passage = prose(3, 55)
    rows = [(n, f"{prose(n, n)} {passage} {prose(n * 99, 9)}") for n in (30, 20, 40)]
    rows += [
        (None, passage),
        (1, None),
        (2, ""),
        (50, f"{prose(4, 60)} " * 2000),
        rows[1],
        rows[0],
    ]
    actual = remove_repeated_chunks(
        with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    ).collect()
    assert len(actual) == len(rows)
    assert {row.doc_id for row in actual if row.removed_chars > 150} == {
        30,
        40,
        None,
        50,
    }
    assert_matches_reference(actual, dict(rows))


def test_later_duplicates_of_short_text_are_fully_removed(spark):
    rows = [(1, "só short"), (2, "só short"), (3, "só short too"), (None, "só short")]
    actual = remove_repeated_chunks(table(spark, DOCUMENT_SCHEMA, rows)).collect()
    assert {row.doc_id: row.removed_chars for row in actual} == {
        1: 0,
        2: 8,
        3: 0,
        None: 8,
    }
    assert_matches_reference(actual, dict(rows))


def test_row_hash_collision_does_not_mix_removed_spans(spark):
    texts = {1: prose(5, 60), 2: prose(5, 60), -4561665846037642837: None}
    documents_df = table(spark, DOCUMENT_SCHEMA, texts.items())
    assert documents_df.selectExpr("xxhash64(doc_id, text)").distinct().count() == 2
    assert_matches_reference(remove_repeated_chunks(documents_df).collect(), texts)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text(spark, rows):
    actual = remove_repeated_chunks(table(spark, DOCUMENT_SCHEMA, rows)).collect()
    assert actual == [(*row, [], 0) for row in rows]

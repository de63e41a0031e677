import hashlib
import random
import re

from hazecast.llm import queries
from hazecast.llm.pii import find_personal_data, redact_personal_data
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_no_python_udfs,
    collect_sorted,
    read_input_rows,
    table,
    with_conflicting_columns,
)

# Every address and number in this file is synthetic or a published test number.
CARD_NUMBER = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"


def digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(value)))
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


STRONG_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def test_report_matches_regex_reference(spark, data_dir, tmp_path):
    fragments = [
        "a",
        "@",
        "b.c",
        ".",
        "_",
        "+",
        "+1 ",
        "(2)",
        "-",
        " ",
        "😀",
        "é",
        "\n",
        CARD_NUMBER,
    ]
    fragments += ["1.2", ".0255", ".256", "555", "0", "x@y.example"]
    rng = random.Random(1)
    rows = [(-i, "".join(rng.choices(fragments, k=80))) for i in range(1, 300)]
    rows += [(-300, None), (-301, ""), (-302, "é a@b.example " * 3000)]
    rows += read_input_rows(data_dir, "documents", "doc_id", "text")
    table(spark, DOCUMENT_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = queries.personal_data(spark, str(tmp_path))
    results_by_id = {row.doc_id: row for row in report_df.collect()}

    for doc_id, text in rows:
        spans_by_kind = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text or "")
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in STRONG_PII_PATTERNS.items()
        ]
        serialized_spans = ",".join(span for spans in spans_by_kind for span in spans)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert results_by_id[doc_id][1:6] == (*map(len, spans_by_kind), digest)
        assert results_by_id[doc_id].spans.startswith(serialized_spans)
    assert all(
        any(row[column] for row in results_by_id.values()) for column in range(1, 5)
    )
    assert_no_python_udfs(report_df)


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        CARD_NUMBER: [("card", 0.8)],
        f"my VISA is {CARD_NUMBER}": [("card", 1.0)],
        f"{CARD_NUMBER} is the order": [("card", 0.6)],
        f"card {'far ' * 12}{CARD_NUMBER}": [("card", 0.8)],
        "card 4111 1111 1111 1112": [],
        f"{IBAN}, or DE89370400440532013000": [("iban", 0.8), ("iban", 0.8)],
        f"IBAN {IBAN[:-1]}3": [],
        "amex 3782 822463 10005": [("short_card", 0.7)],
        "3782 822463 10005": [],
        "SSN 123-45-6789, not 666-45-6789": [("ssn", 0.75)],
        "routing 123456780, not 123456789": [("routing_number", 0.6)],
        "call (202) 555-0100": [("local_phone", 0.7)],
        "version 1.2.3.4": [("ip", 0.5)],
    }
    actual = find_personal_data(table(spark, "text string", zip(cases))).collect()
    assert {
        text: [(span.kind, span.score) for span in spans] for text, spans in actual
    } == cases


def test_redaction_handles_long_repetitive_text_and_edge_cases(spark):
    repetitive_text = (
        f"{'1' * 200_000} {'1 ' * 100_000}@ {'a' * 200_000} +{'1(' * 50_000}"
    )
    cases = [
        (
            1,
            f"😀 me@1.2.3.4, +1 202 555 0100: {CARD_NUMBER}.",
            "😀 [EMAIL], [PHONE]: [CARD].",
        ),
        (
            2,
            f"{repetitive_text} x@{'a.' * 50_000}example!",
            f"{repetitive_text} [EMAIL]!",
        ),
        *[(None, "10.0.0.1", "[IP]"), (3, None, None), (4, "", ""), (4, "", "")],
    ]
    documents_df = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, [case[:2] for case in cases])
    )
    redacted_df = redact_personal_data(documents_df)
    assert redacted_df.columns == documents_df.columns
    assert collect_sorted(
        redacted_df.select("doc_id", "text").collect()
    ) == collect_sorted(c[::2] for c in cases)


def test_empty_input(spark):
    assert find_personal_data(table(spark, DOCUMENT_SCHEMA, [])).collect() == []

import hashlib
import random
import re

from hazecast.llm import queries
from hazecast.llm.secret_ledger import (
    GENERIC_RULES,
    BlobLedger,
    SecretRule,
    redact_secrets,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_no_python_udfs,
    collect_sorted,
    read_input_rows,
    table,
    with_conflicting_columns,
)

# All credentials in this file are synthetic test data.
ACCESS_KEY = "AKIA" + "MADEUP" * 3
SECRET_ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def find_generic_secret_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        ("assign", *m.span())
        for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_report_matches_regex_reference(spark, data_dir, tmp_path):
    fragments = [
        "token",
        "Api_Key",
        "PASSWD",
        "ſecret",
        "=",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "😀",
        "é",
    ]
    fragments += ["\n", "abc", "0123456789ab", "AKIA", "MADEUP42", "x", "-"]
    rng = random.Random(1)
    rows = [(-i, "".join(rng.choices(fragments, k=120))) for i in range(1, 300)]
    rows += [
        (-300, None),
        (-301, ""),
        (-302, f"é {'f' * 30} " * 3000),
        (-303, "a" * 200_000),
    ]
    rows += read_input_rows(data_dir, "documents", "doc_id", "text")
    table(spark, DOCUMENT_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    expected = []
    for doc_id, text in rows:
        spans = find_generic_secret_spans(text or "")
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    report_df = queries.secret_scan(spark, str(tmp_path))
    assert collect_sorted(report_df.collect()) == collect_sorted(expected)
    assert all(any(row[column] for row in expected) for column in (1, 2, 3))
    assert_no_python_udfs(report_df)


def test_incremental_scan_processes_only_new_blob_and_rule_version_pairs(
    spark, tmp_path
):
    secret_text = f"key {ACCESS_KEY} pin 1234"
    clean_text = "nothing here"
    history = [
        ("a.cfg", 1, secret_text),
        ("a.cfg", 2, clean_text),
        ("copy/a.cfg", 1, secret_text),
    ]
    access_key_rule = GENERIC_RULES[1]

    def scan(revisions, rules):
        ledger = BlobLedger(spark, str(tmp_path / "ledger"))
        revisions_df = table(spark, "path string, revision int, text string", revisions)
        rows = ledger.scan(revisions_df, rules, identity=["path", "revision"]).collect()
        pair_count = sum(
            len(entry.rule_versions) for entry in ledger.entries().collect()
        )
        return pair_count, {
            row[:2]: [finding[:3] for finding in row.findings] for row in rows
        }

    pair_count, findings = scan(
        history, [access_key_rule, SecretRule("pin", r"pin \d{3}")]
    )
    assert pair_count == 4 and findings["a.cfg", 2] == []
    assert (
        findings["a.cfg", 1]
        == findings["copy/a.cfg", 1]
        == [("access", 4, 26), ("pin", 27, 34)]
    )

    history += [("a.cfg", 3, secret_text), ("b.cfg", 1, "pin 9876")]
    pair_count, findings = scan(
        history, [access_key_rule, SecretRule("pin", r"pin \d{4}")]
    )
    assert pair_count == 4 + 2 + 2 and findings["b.cfg", 1] == [("pin", 0, 8)]
    assert (
        findings["a.cfg", 1]
        == findings["a.cfg", 3]
        == [("access", 4, 26), ("pin", 27, 35)]
    )

    pair_count, findings = scan(history, [access_key_rule])
    assert pair_count == 8 and findings["a.cfg", 3] == [("access", 4, 26)]


def test_redaction_handles_overlaps_known_formats_and_edge_cases(spark):
    cases = [
        (
            1,
            f'\ufeff😀 token = "{"ab12" * 8}", {ACCESS_KEY}.',
            '\ufeff😀 [ASSIGN]", [ACCESS].',
        ),
        (
            2,
            f"ghp_{'madeUp' * 6} ftp://me:madeup@host",
            "[GITHUB_TOKEN] ftp://[URL_LOGIN]@host",
        ),
        (
            3,
            "-----BEGIN PRIVATE KEY-----\nmadeup==\n-----END PRIVATE KEY-----!",
            "[PRIVATE_KEY]!",
        ),
        (None, "secret: madeup", "[ASSIGN]"),
        *[(4, None, None), (5, "", ""), (5, "", "")],
    ]
    documents_df = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, [case[:2] for case in cases])
    )
    redacted_df = redact_secrets(documents_df, BlobLedger(spark))
    assert redacted_df.columns == documents_df.columns
    actual = redacted_df.select("doc_id", "text", "blob").collect()
    assert collect_sorted(actual) == collect_sorted(
        (*case[::2], "extra") for case in cases
    )


def test_empty_input(spark):
    assert (
        BlobLedger(spark)
        .scan(table(spark, DOCUMENT_SCHEMA, []), GENERIC_RULES)
        .collect()
        == []
    )

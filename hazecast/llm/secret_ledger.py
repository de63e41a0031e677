"""Incremental secret scanning across all file versions, using only built-in Spark functions.

Each text is a blob, content-addressed by its SHA-256, and each rule has a version derived from its
definition. The ledger records which blobs were scanned with which rule versions, along with the
findings. A run scans only the (blob, rule version) pairs missing from the ledger, once regardless
of how many paths and versions share the blob, then joins old and new findings back to every row.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    from_json,
    lit,
    size,
    transform,
    when,
)

from hazecast.llm.joins import salted_join, unique_column_name
from hazecast.llm.spans import (
    select_by_search,
    contains_any,
    named_struct,
    redact,
    regex_spans,
)
from hazecast.llm.texts import text_digest, text_or_empty
from hazecast.session import new_scratch_path, stage_with
from hazecast.sources import storage
from hazecast.sources.versions import Version

# Maximum number of blob digests (32 MB) to broadcast when filtering for texts that need scanning.
_MAX_BROADCAST_BLOBS = 1_000_000
_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, rule_version: string>>"
)
_ENTRY_SCHEMA = f"blob binary, rule_versions array<string>, findings {_FINDINGS_SCHEMA}"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports the leftmost non-overlapping matches of a Java ``pattern``.

    A match is discarded unless the ``confirm`` regex is found within it. ``cues`` are optional
    literal substrings used as a prefilter; if given, every match must contain at least one.
    """

    kind: str
    pattern: str
    confirm: str = ""
    cues: tuple[str, ...] = ()

    @property
    def version(self) -> str:
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Values of 6+ characters assigned to credential-like names, access key IDs and long hex strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(?=[psta])(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?"""
        r"[A-Za-z0-9+/_.=-]+",
        confirm=r"""^[^:=]*[:=] *["']?[A-Za-z0-9+/_.=-]{6}""",
        cues=("=", ":"),
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", cues=("AKIA",)),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Published formats for private keys, well-known service tokens and HTTP credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]*KEY-----)?",
        cues=("-----BEGIN",),
    ),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}", cues=("_",)),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", cues=("xox",)),
    SecretRule(
        "jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", cues=(".eyJ",)
    ),
    SecretRule("url_login", r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", cues=("://",)),
    SecretRule("bearer", r"(?<=Bearer )[A-Za-z0-9._~+/-]{20,}=*", cues=("Bearer ",)),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


class BlobLedger:
    """A record of completed scans, stored at ``location`` or in a new shared scratch directory.

    A run's entries are committed only once they are all written, so a failed run is safe to retry.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = location or new_scratch_path(spark, "ledger")

    def entries(self) -> DataFrame:
        """Return ``blob``, ``rule_versions`` and ``findings``, one row per scanned blob per run."""
        runs = Version.latest(self.spark, self.location).record.get("runs")
        if not runs:
            empty_df = self.spark.range(0).select(
                from_json(lit("{}"), _ENTRY_SCHEMA).alias("entry")
            )
            return empty_df.select("entry.*").limit(0)
        run_paths = [
            storage.escape_glob(storage.join_path(self.location, run)) for run in runs
        ]
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(*run_paths)

    def scan(
        self,
        file_versions: DataFrame,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
        identity: Sequence[str] = ("doc_id",),
        output: str = "findings",
    ) -> DataFrame:
        """Update the ledger from ``file_versions`` and add their findings as column ``output``.

        Each row needs ``text`` and the ``identity`` columns, such as a path and a commit. Findings
        are structs of ``kind``, ``start``, ``end`` and ``rule_version``, sorted by start and then
        by position in ``rules``. Findings from changed or removed rules are not reported.

        Null text is treated as empty and has no findings; long texts are not truncated. Every row
        is returned, including duplicates and rows with a null identity. All columns are preserved,
        except that an existing ``output`` column is replaced. Empty input gives an empty result.
        """
        if not rules:
            raise ValueError("at least one rule is needed")
        rules_by_version = {rule.version: rule for rule in rules}
        counts_df = self._catch_up(file_versions, rules_by_version)

        blob_col = unique_column_name("blob", file_versions)
        findings_df = self._findings(list(rules_by_version)).toDF(blob_col, output)
        keyed_df = file_versions.drop(output).withColumn(blob_col, text_digest())
        joined_df = salted_join(
            keyed_df,
            findings_df,
            [blob_col],
            identity,
            counts_df.toDF(blob_col, "count"),
        )
        return joined_df.withColumn(output, coalesce(output, array())).drop(blob_col)

    def _catch_up(
        self, file_versions: DataFrame, rules: dict[str, SecretRule]
    ) -> DataFrame:
        """Scan missing (blob, rule version) pairs and return every ``blob`` with its ``count``."""
        scanned_df = (
            self.entries()
            .groupBy("blob")
            .agg(_merge_arrays("rule_versions").alias("seen"))
        )
        missing_versions = array_except(lit(list(rules)), coalesce("seen", array()))
        counts_df = (
            file_versions.groupBy(text_digest().alias("blob"))
            .count()
            .join(scanned_df, "blob", "left")
        )
        is_pending = size("rule_versions") > 0
        blobs_df, metrics = stage_with(
            counts_df.select("blob", "count", missing_versions.alias("rule_versions")),
            blobs=count("*"),
            pending=count_if(is_pending),
        )
        if metrics["pending"]:
            pending_df = blobs_df.where(is_pending).drop("count")
            texts_df = file_versions.select(
                text_digest().alias("blob"), text_or_empty().alias("text")
            )
            if metrics["pending"] < min(metrics["blobs"], _MAX_BROADCAST_BLOBS):
                texts_df = texts_df.join(
                    broadcast(pending_df.select("blob")), "blob", "left_semi"
                )
            # Duplicates are dropped map-side, so each task shuffles a given blob only once.
            to_scan_df = texts_df.dropDuplicates(["blob"]).join(pending_df, "blob")
            self._append(
                to_scan_df.select(
                    "blob", "rule_versions", _scan_text(rules).alias("findings")
                )
            )
        return blobs_df.select("blob", "count")

    def _append(self, entries: DataFrame) -> None:
        version = Version.latest(self.spark, self.location)
        run = version.next_folder_name()
        entries.write.parquet(storage.join_path(self.location, run))
        version.commit_next({"runs": [*version.record.get("runs", []), run]})

    def _findings(self, rule_versions: list[str]) -> DataFrame:
        """Return findings per blob for ``rule_versions``, sorted by start and then rule order."""

        def rule_rank(finding: Column) -> Column:
            return array_position(lit(rule_versions), finding["rule_version"]).cast(
                "int"
            )

        def compare(left: Column, right: Column) -> Column:
            start_diff = left["start"] - right["start"]
            return when(start_diff != 0, start_diff).otherwise(
                rule_rank(left) - rule_rank(right)
            )

        current_findings = F.filter(
            _merge_arrays("findings"), lambda finding: rule_rank(finding) > 0
        )
        findings_df = self.entries().where(size("findings") > 0)
        return findings_df.groupBy("blob").agg(array_sort(current_findings, compare))


def redact_secrets(
    documents: DataFrame,
    ledger: BlobLedger,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Replace each secret in ``text`` with its kind, preserving all rows and columns."""
    findings_col = unique_column_name("findings", documents)
    scanned_df = ledger.scan(documents, rules, output=findings_col)
    return scanned_df.withColumn("text", redact(col(findings_col))).drop(findings_col)


def _scan_text(rules: dict[str, SecretRule]) -> Column:
    """Return the findings in ``text`` for the rules listed in the ``rule_versions`` column."""
    text = col("text")
    searches = [
        (
            rule.pattern,
            array_contains("rule_versions", version) & contains_any(text, rule.cues),
        )
        for version, rule in rules.items()
    ]

    def is_confirmed(match: Column) -> Column:
        return select_by_search(
            match, (match["value"].rlike(rule.confirm) for rule in rules.values())
        )

    def to_finding(match: Column) -> Column:
        return named_struct(
            kind=lit([rule.kind for rule in rules.values()])[match["search"]],
            start=match["start"],
            end=match["end"],
            rule_version=lit(list(rules))[match["search"]],
        )

    return transform(F.filter(regex_spans(text, searches), is_confirmed), to_finding)


def _merge_arrays(column: str) -> Column:
    """Concatenate a blob's arrays across ledger entries (at most one entry per rule version)."""
    return flatten(collect_list(column))

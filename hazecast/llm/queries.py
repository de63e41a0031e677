"""Predefined queries that apply each corpus operator to the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from hazecast.llm.chat import render_perspectives
from hazecast.llm.chunk_dedup import remove_repeated_chunks
from hazecast.llm.decontamination import find_leaks
from hazecast.llm.mixing import assign_cyclic_weights, mix_sources
from hazecast.llm.neighbours import VectorIndex
from hazecast.llm.pii import STRONG_RECOGNIZERS, find_personal_data
from hazecast.llm.quality import CLEAN, GradeModel, grades_from_labels
from hazecast.llm.secret_ledger import GENERIC_RULES, BlobLedger
from hazecast.llm.simhash import find_near_duplicate_groups
from hazecast.llm.suffix_tree import score_documents
from hazecast.llm.tables import read_corpus_table

SOURCE_WEIGHTS = (1, 2, 3)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and near-duplicate group (within 4 bits)."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained on a 90% split."""
    held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    scores = score_documents(
        read_corpus_table(spark, data_dir, "documents"), training=~held_out
    )
    return scores.withColumnRenamed("training", "held_out").withColumn(
        "held_out", held_out
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items in each document, allowing 20% of an item's words to differ."""
    documents = read_corpus_table(spark, data_dir, "documents")
    annotated = find_leaks(documents, read_corpus_table(spark, data_dir, "benchmark"))
    leak_count = size("leaks").cast("bigint")
    contaminated = (leak_count > 0).alias("contaminated")
    return annotated.select(
        "doc_id", contaminated, leak_count.alias("n_items"), "leaks"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and keep flag."""
    documents = read_corpus_table(spark, data_dir, "documents")
    ratings = grades_from_labels(read_corpus_table(spark, data_dir, "labels"))
    return (
        GradeModel.fit(documents, ratings)
        .grade(documents, CLEAN)
        .select("doc_id", "grading.*")
    )


def chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen chunks from each document and report the removed spans."""
    return remove_repeated_chunks(read_corpus_table(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets, with counts and a digest of the generic rules' findings."""
    scanned = BlobLedger(spark).scan(read_corpus_table(spark, data_dir, "documents"))
    return _build_span_report(
        scanned, "findings", [rule.kind for rule in GENERIC_RULES]
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix.

    Sources are weighted 1, 2 and 3 round-robin, and each is capped at three epochs.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    mix = mix_sources(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS), carry=("doc_id",)
    )
    return mix.documents.select(
        "document.doc_id", "size", "source_size", "target", "taken"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with the loss on that speaker's turns."""
    return render_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII, with counts and a digest of the four high-confidence kinds."""
    annotated = find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    return _build_span_report(
        annotated, "personal_data", [rule.kind for rule in STRONG_RECOGNIZERS]
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.where(col("vec_id") % 20 == 0)
    )


def _build_span_report(
    documents: DataFrame, spans_col: str, kinds: Sequence[str]
) -> DataFrame:
    """Return counts and a SHA-256 digest for spans of the given ``kinds``, and list all spans."""

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column | str) -> Column:
        labels = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(labels, ",")

    return documents.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(spans_col).alias("spans"),
    )

"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.

Every stage processes long texts without truncation, passes extra columns through regardless of name,
and returns empty output for empty input. Null text is treated as empty but stays null. Duplicate rows
get the same grade and are deduplicated by the second stage, which keeps all rows without a ``doc_id``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from hazecast.llm.decontamination import drop_contaminated
from hazecast.llm.mixing import assign_cyclic_weights, mix_sources
from hazecast.llm.quality import CLEAN, GradeModel, grades_from_labels
from hazecast.llm.queries import SOURCE_WEIGHTS
from hazecast.llm.secret_ledger import BlobLedger, redact_secrets
from hazecast.llm.simhash import drop_near_duplicates
from hazecast.llm.tables import read_corpus_table
from hazecast.session import stage


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents more likely to be poor or toxic than clean. Keep all if there are no labels."""
    ratings = grades_from_labels(read_corpus_table(spark, sf_dir, "labels"))
    return GradeModel.fit(docs, ratings).select(docs, CLEAN)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate group. Texts with no words form one group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Texts and items with no words never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with its type and recompute ``n_chars``. No documents are dropped."""
    return redact_secrets(docs, BlobLedger(spark)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Return one row per copy, with its shard.

    Null counts as a separate source, and documents with no words are excluded. Existing columns named
    ``copy``, ``shard``, ``first_word`` or ``words`` are overwritten.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).copies()


STAGES = [
    ("quality_classifier", keep_clean),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", hide_secrets),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet and read back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs

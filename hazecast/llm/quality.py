"""Grade documents with an ordinal regression model trained on rated examples.

The model is fitted on a bounded sample and is a few kilobytes in size. Inference reads each text in
full, in a single pass and without a shuffle.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    size,
    struct,
    tanh,
    when,
    xxhash64,
)

from hazecast.llm.joins import unique_column_name
from hazecast.llm.ordinal import fit_ordinal
from hazecast.llm.text_features import HASH_SPACE, text_features
from hazecast.llm.texts import readable_text
from hazecast.session import stage

TOXIC, POOR, CLEAN = 0, 1, 2


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Map binary ``quality`` and ``toxic`` labels to grades: toxic, non-toxic but poor, or clean.

    Toxic is the lowest grade, so more abusive content can only lower a text's score. The grade is
    null if a label is missing and the other does not mark the text as toxic or poor.
    """
    quality, toxic = col("quality"), col("toxic")
    is_clean = (quality == 1) & (toxic == 0)
    grade = when(toxic == 1, TOXIC).when(quality == 0, POOR).when(is_clean, CLEAN)
    return labels.select("doc_id", grade.alias("grade"))


@dataclass(frozen=True)
class GradeModel:
    """Ordinal model with ``weights`` for hashed ``features`` and thresholds between ``grades``."""

    grades: list[float]
    thresholds: list[float]
    features: list[int]
    weights: list[float]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        ratings: DataFrame,
        max_examples: int = 20_000,
        max_entries: int = 8_000_000,
        max_features: int = 2_000,
        l1_penalty: float = 1.0,
        seed: int = 42,
    ) -> "GradeModel":
        """Fit ``grade`` in ``ratings`` against ``text`` in ``documents``, joined on ``doc_id``.

        The training sample takes the first ratings in a seeded order, up to ``max_examples``
        examples and ``max_entries`` features in total. At most ``max_features`` get a weight.

        Ratings with a null id or grade, or no matching document, are ignored. Duplicate rows count
        once, but conflicting grades for a document each count. With only one grade, the model
        predicts it for every text; with no ratings it has no grades and rejects nothing.
        """
        example_grades, feature_counts, feature_ids = _sample_training_examples(
            documents, ratings, max_examples, max_entries, seed
        )
        pa.default_memory_pool().release_unused()
        grades, labels = np.unique(example_grades, return_inverse=True)
        if len(grades) < 2:
            return cls(grades.tolist(), [], [], [])
        rows = np.repeat(np.arange(len(feature_counts), dtype=np.int32), feature_counts)
        features, weights, thresholds = fit_ordinal(
            rows, feature_ids, labels, l1_penalty, max_features
        )
        return cls(
            grades.tolist(), thresholds.tolist(), features.tolist(), weights.tolist()
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "GradeModel":
        return cls(**json.loads(text))

    def grade(
        self,
        documents: DataFrame,
        min_grade: float,
        min_probability: float = 0.5,
        output: str = "grading",
    ) -> DataFrame:
        """Add an ``output`` struct: ``score``, ``expected_grade``, ``tail_probability``, ``keep``.

        The tail probability is ``P(grade >= min_grade)``, and a document is kept if it is at least
        ``min_probability``. A model without grades predicts nulls and keeps every document.

        Each row is graded independently, so duplicates and null ids don't matter. Null text is
        treated as empty, and long texts are not truncated. Other columns are preserved, but an
        existing ``output`` column is overwritten. Empty input produces an empty result.
        """
        score = col(output)
        tail_probs = [
            lit(1.0),
            *((1 + tanh((score - threshold) / 2)) / 2 for threshold in self.thresholds),
        ]
        tails_by_grade = list(zip(self.grades, tail_probs))
        expected_grade = tail_prob = lit(None).cast("double")
        if tails_by_grade:
            grade_deltas = np.diff(self.grades, prepend=0).tolist()
            expected_grade = sum(
                delta * prob for delta, prob in zip(grade_deltas, tail_probs)
            )
            tail_prob = next(
                (prob for grade, prob in tails_by_grade if grade >= min_grade), lit(0.0)
            )
        grading = struct(
            score.alias("score"),
            expected_grade.alias("expected_grade"),
            tail_prob.alias("tail_probability"),
            coalesce(tail_prob >= min_probability, lit(True)).alias("keep"),
        )
        return documents.withColumn(output, self._score()).withColumn(output, grading)

    def select(
        self, documents: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter ``documents`` to the rows that :meth:`grade` keeps, preserving all columns."""
        grading_col = unique_column_name("grading", documents)
        graded = self.grade(documents, min_grade, min_probability, grading_col)
        return graded.where(col(grading_col)["keep"]).drop(grading_col)

    def _score(self) -> Column:
        features, weights = self.features, self.weights

        @arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            dense_weights = np.zeros(HASH_SPACE)
            dense_weights[features] = weights
            for texts in batches:
                scores = [
                    dense_weights[text_features(text.as_py())].sum() for text in texts
                ]
                yield pa.array(scores, pa.float64())

        return score(readable_text())


def _sample_training_examples(
    documents: DataFrame,
    ratings: DataFrame,
    max_examples: int,
    max_entries: int,
    seed: int,
) -> tuple[np.ndarray, list[int], np.ndarray]:
    """Return the sample's grades, feature counts and concatenated feature ids, in seeded order."""

    @arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text_features(text.as_py()) for text in texts], pa.list_(pa.int32())
        )

    valid_ratings = (
        ratings.select("doc_id", col("grade").cast("double")).dropna().distinct()
    )
    sampled_ratings = (
        valid_ratings.join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64(lit(seed), "doc_id", "grade"))
        .limit(max_examples)
    )
    examples = stage(
        documents.select("doc_id", "text")
        .join(broadcast(sampled_ratings), "doc_id")
        .select(
            xxhash64(lit(seed), "doc_id", "grade", "text").alias("draw"),
            "grade",
            extract_features(readable_text()).alias("features"),
        )
        .dropDuplicates(["draw"])
    )
    feature_counts = examples.select("draw", size("features"))
    candidates = feature_counts.orderBy("draw").limit(max_examples).toArrow()
    selected_hashes = candidates["draw"].to_numpy()[
        np.cumsum(candidates[1].to_numpy()) <= max_entries
    ]
    within_budget = (
        col("draw") <= int(selected_hashes[-1]) if len(selected_hashes) else lit(False)
    )
    sample = examples.where(within_budget).toArrow()
    order = np.argsort(sample["draw"].to_numpy())
    feature_arrays = [sample["features"][i].values.to_numpy() for i in order]
    feature_ids = np.concatenate([np.zeros(0, np.int32), *feature_arrays])
    return (
        sample["grade"].to_numpy()[order],
        list(map(len, feature_arrays)),
        feature_ids,
    )

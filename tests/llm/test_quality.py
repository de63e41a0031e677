from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from hazecast.llm import queries
from hazecast.llm.ordinal import fit_ordinal, tail_probabilities
from hazecast.llm.quality import CLEAN, POOR, TOXIC, GradeModel, grades_from_labels
from hazecast.llm.tables import read_corpus_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    prose,
    read_input_rows,
    table,
    with_conflicting_columns,
)

RATING_SCHEMA = "doc_id bigint, grade int"


def test_fit_recovers_known_cumulative_link_model():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, -1.5, 1.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.0])
    feature_matrix = rng.random((20_000, 4)) < 0.4
    ranks = np.searchsorted(
        thresholds, feature_matrix @ weights + rng.logistic(size=len(feature_matrix))
    )
    feature_ids, fitted_weights, fitted_thresholds = fit_ordinal(
        *np.nonzero(feature_matrix), ranks, 1.0, 10
    )
    assert np.bincount(feature_ids, fitted_weights, 4) == pytest.approx(
        weights, abs=0.12
    )
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.12)


def test_held_out_accuracy(spark, data_dir):
    large_data_dir = str(Path(data_dir).with_name("sf0.1"))
    documents_df = read_corpus_table(spark, large_data_dir, "documents")
    ratings_df = grades_from_labels(read_corpus_table(spark, large_data_dir, "labels"))
    is_held_out = col("doc_id") % 5 == 0
    model = GradeModel.fit(documents_df, ratings_df.where(~is_held_out))
    graded_df = model.grade(
        documents_df.where(is_held_out).join(ratings_df, "doc_id"), CLEAN
    )
    means_df = graded_df.groupBy("grade").agg(
        avg(col("grading.keep").cast("int")), avg("grading.expected_grade")
    )
    _, keep_rates, mean_predictions = zip(*sorted(means_df.collect()))
    assert (
        keep_rates[CLEAN] > 0.98
        and keep_rates[POOR] < 0.02
        and keep_rates[TOXIC] < 0.05
    )
    assert (
        mean_predictions[TOXIC] < 0.3
        and 0.7 < mean_predictions[POOR] < 1.4
        and mean_predictions[CLEAN] > 1.9
    )


def test_most_severe_known_label_determines_grade(spark):
    cases = {(1, 0): CLEAN, (0, 0): POOR, (1, 1): TOXIC, (0, 1): TOXIC}
    cases |= {(0, None): POOR, (None, 1): TOXIC, (1, None): None, (None, 0): None}
    rows = [(doc_id, *labels) for doc_id, labels in enumerate(cases)]
    ratings_df = grades_from_labels(
        table(spark, "doc_id bigint, quality int, toxic int", rows)
    )
    assert [row.grade for row in ratings_df.orderBy("doc_id").collect()] == list(
        cases.values()
    )


def test_model_generalizes_to_unseen_word_forms(spark):
    rows = [(n, prose(n, 40) + f" dreadful{n}" * (n % 2)) for n in range(120)]
    ratings_df = table(
        spark, RATING_SCHEMA, [(n, TOXIC if n % 2 else CLEAN) for n in range(100)]
    )
    documents_df = table(spark, DOCUMENT_SCHEMA, rows)
    filtered_df = GradeModel.fit(documents_df, ratings_df).select(documents_df, CLEAN)
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(0, 120, 2))


def test_query_grades_every_document(spark, data_dir):
    rows = queries.quality_grades(spark, data_dir).collect()
    assert sorted(row[:1] for row in rows) == sorted(
        read_input_rows(data_dir, "documents", "doc_id")
    )
    assert all(row.keep == (row.tail_probability >= 0.5) for row in rows)


def test_handles_edge_cases_and_json_round_trip(spark):
    grade_keywords = {1: "awful", 3: "fair", 5: "superb"}
    ratings = [(doc_id, 1 + doc_id % 3 * 2) for doc_id in range(90)]
    rows = [
        (doc_id, f"{prose(doc_id, 20)} {grade_keywords[grade]}")
        for doc_id, grade in ratings
    ]
    rows += [
        (90, None),
        (91, ""),
        (None, "superb"),
        rows[0],
        (92, f"{prose(1, 50_000)} superb"),
    ]
    ratings += [(90, None), (None, 5), (999, 1), ratings[0]]
    documents_df = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    model = GradeModel.fit(
        documents_df, table(spark, RATING_SCHEMA, ratings), max_examples=80
    )
    assert model.grades == [1, 3, 5] and GradeModel.from_json(model.to_json()) == model

    graded_pdf = (
        model.grade(documents_df, min_grade=4).select("doc_id", "grading.*").toPandas()
    )
    tail_probs = tail_probabilities(
        graded_pdf["score"].to_numpy(), np.array(model.thresholds)
    )
    assert len(graded_pdf) == len(rows)
    assert graded_pdf["tail_probability"].to_numpy() == pytest.approx(tail_probs[:, 2])
    assert graded_pdf["expected_grade"].to_numpy() == pytest.approx(
        -np.diff(tail_probs) @ [1, 3, 5]
    )
    assert graded_pdf[graded_pdf["doc_id"].isin([90, 91])]["score"].nunique() == 1

    filtered_df = model.select(documents_df, min_grade=4)
    assert filtered_df.columns == documents_df.columns
    assert {row.doc_id for row in filtered_df.collect()} == {*range(2, 93, 3), None}


@pytest.mark.parametrize(
    "ratings, kept", [([], 1), ([(1, CLEAN)], 1), ([(1, POOR)], 0)]
)
def test_fit_with_fewer_than_two_grades(spark, ratings, kept):
    documents_df = table(spark, DOCUMENT_SCHEMA, [(1, "a")])
    model = GradeModel.fit(documents_df, table(spark, RATING_SCHEMA, ratings))
    assert model.select(documents_df, CLEAN).count() == kept


def test_empty_input(spark):
    documents_df = table(spark, DOCUMENT_SCHEMA, [])
    model = GradeModel.fit(documents_df, table(spark, RATING_SCHEMA, [(1, CLEAN)]))
    assert model.grade(documents_df, CLEAN).collect() == []

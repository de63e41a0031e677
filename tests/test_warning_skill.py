"""Tests for the cost of computing a model's warning skill metrics."""

from pyspark.sql.functions import sqrt

from hazecast.models.skill import warning_skill
from tests.helpers import get_query_plan, collect_tuples


def test_predictions_are_not_recomputed_for_filters(spark, capsys):
    labels_df = spark.range(-1, 10).selectExpr("double(id) AS label")
    predictions_df = labels_df.withColumn("prediction", sqrt("label"))
    skill_df = warning_skill(predictions_df, {"root": "prediction"}, levels=[2])
    assert "SQRT" in get_query_plan(
        predictions_df, capsys
    ) and "SQRT" not in get_query_plan(skill_df, capsys)
    assert collect_tuples(skill_df, "n_rows", "hits", "misses", "false_alarms") == [
        (10, 5, 2, 0)
    ]

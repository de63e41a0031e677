"""Skill scores for exceedance warnings, since mean error says little about rare pollution peaks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, explode, expr, lit

from hazecast.functions.numbers import is_finite
from hazecast.operators.air_quality import HIGH_LEVEL, POOR_DAY_LEVEL, exceeds
from hazecast.schemas import require_columns
from hazecast.session import materialize

WARNING_LEVELS = (POOR_DAY_LEVEL, 25.0, HIGH_LEVEL)


def warning_skill(
    df: DataFrame,
    forecasts: Mapping[str, str],
    levels: Sequence[float] = WARNING_LEVELS,
) -> DataFrame:
    """Score how well each ``forecast`` predicts that ``label`` exceeds each ``level``.

    ``forecasts`` maps a name to its prediction column. Only rows with a finite label and finite
    predictions from every forecast are used, so the scores are comparable. ``hit_rate`` is the
    fraction of exceedances that were predicted, ``false_alarm_ratio`` the fraction of warnings that
    were wrong, and ``threat_score`` the fraction of hits among observed or predicted exceedances.
    """
    columns = ["label", *forecasts.values()]
    require_columns(df, columns)
    # Materialize first, or predicate pushdown would rerun the model for each filter comparison.
    df = materialize(df.select(*dict.fromkeys(columns)))
    for column in columns:
        df = df.where(is_finite(column))
    level = col("level")
    observed_high = exceeds("label", level)
    predicted_high = exceeds("predicted", level)
    return (
        df.select(
            "label", *[col(column).alias(name) for name, column in forecasts.items()]
        )
        .unpivot("label", list(forecasts), "forecast", "predicted")
        .withColumn("level", explode(lit([float(value) for value in levels])))
        .groupBy("forecast", "level")
        .agg(
            count("*").alias("n_rows"),
            count_if(observed_high & predicted_high).alias("hits"),
            count_if(observed_high & ~predicted_high).alias("misses"),
            count_if(~observed_high & predicted_high).alias("false_alarms"),
        )
        .withColumns(
            {
                "hit_rate": expr("try_divide(hits, hits + misses)"),
                "false_alarm_ratio": expr(
                    "try_divide(false_alarms, hits + false_alarms)"
                ),
                "threat_score": expr("try_divide(hits, hits + misses + false_alarms)"),
            }
        )
    )

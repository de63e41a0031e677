"""Aggregate expressions for forecast error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, var_pop, when

from hazecast.functions.numbers import NEGLIGIBLE_VARIANCE


def mse(error: Column) -> Column:
    return avg(error * error)


def rmse(error: Column) -> Column:
    return sqrt(mse(error))


def mae(error: Column) -> Column:
    return avg(F.abs(error))


def r2(error: Column, label: Column) -> Column:
    """Compute the coefficient of determination.

    Returns null for fewer than two rows. For a constant label, returns 1 for a perfect fit, else 0.
    """
    variance = var_pop(label)
    return (
        when(count(error) < 2, None)
        .when(variance >= NEGLIGIBLE_VARIANCE, 1 - mse(error) / variance)
        .otherwise((mse(error) < NEGLIGIBLE_VARIANCE).cast("double"))
    )


def error_metrics(label: str = "label", prediction: str = "prediction") -> list[Column]:
    """Return ``mse``, ``rmse``, ``mae`` and ``r2`` expressions for use in a single aggregation."""
    error = col(prediction) - col(label)
    return [
        mse(error).alias("mse"),
        rmse(error).alias("rmse"),
        mae(error).alias("mae"),
        r2(error, col(label)).alias("r2"),
    ]

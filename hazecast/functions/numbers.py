"""Column expressions for missing values, number parsing and angles."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    cos,
    expr,
    greatest,
    hypot,
    least,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
    when,
)

# Variances below this threshold are treated as floating-point noise in a constant column.
NEGLIGIBLE_VARIANCE = 1e-12

_DECIMAL = r"^\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*\z"


def double_sql(value: float) -> str:
    """Format ``value`` as an exact SQL double; a bare number would be parsed as a decimal."""
    return f"double('{float(value)!r}')"


def finite_sql(column: str) -> str:
    """Return :func:`finite` as SQL. Per-feature expressions are much faster to build as strings."""
    return f"if({_is_finite_sql(column)}, `{column}`, NULL)"


def _is_finite_sql(column: str) -> str:
    # Spark orders NaN above infinity, so two comparisons suffice, and both push down to Parquet.
    return f"`{column}` > double('-inf') AND `{column}` < double('inf')"


def is_finite(column: str) -> Column:
    """Check that the value is neither NaN nor infinite; null for null input."""
    return expr(_is_finite_sql(column))


def finite(column: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return expr(finite_sql(column))


def finite_columns(columns: Iterable[str]) -> dict[str, Column]:
    """Map each column name to its :func:`finite` expression, for use with ``withColumns``."""
    return {name: finite(name) for name in columns}


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number; return null for other text, such as ``NA``, ``NaN`` or ``1f``."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(number) < math.inf), number)


def round_mean(mean: Column | str) -> Column:
    """Round a mean to six decimal places so that comparisons don't depend on summation order."""
    return F.round(mean, 6)


def circle_angle(column: str, period: float) -> Column:
    """Convert a cyclical value to radians, where ``period`` is one full cycle."""
    return expr(f"double({finite_sql(column)}) / {double_sql(period)} * (2 * pi())")


def circular_mean(degrees: str) -> Column:
    """Average compass directions using their mean unit vector; null if they cancel out."""
    east = avg(sin(radians(degrees)))
    north = avg(cos(radians(degrees)))
    direction = round_mean(pmod(F.degrees(atan2(east, north)), 360.0)) % 360.0
    return when(hypot(east, north) >= 1e-9, direction)


def pearson(covariance: Column, variance_a: Column, variance_b: Column) -> Column:
    """Compute the Pearson correlation from the given moments; null if either variable is constant."""
    correlation = covariance / sqrt(variance_a * variance_b)
    has_variance = (variance_a >= NEGLIGIBLE_VARIANCE) & (
        variance_b >= NEGLIGIBLE_VARIANCE
    )
    return when(has_variance, greatest(lit(-1.0), least(lit(1.0), correlation)))

"""Ratios and aggregates that return null instead of raising on empty input or division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide

from milepost.functions.quoting import identifier


def percent(numerator: Column, denominator: Column) -> Column:
    """Compute 100 * numerator / denominator without rounding."""
    return try_divide(numerator * 100.0, denominator)


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Compute a percentage from two counts, rounded half up to two decimal places using decimal arithmetic."""
    return F.round(
        try_divide(numerator.cast("decimal(19,0)") * 100, denominator), 2
    ).cast("double")


def exact_mean(column: str) -> Column:
    """Compute the mean of an integer or monetary column. An exact decimal sum makes it independent of row order."""
    value = identifier(column)
    return expr(
        f"try_divide(CAST(sum(CAST({value} AS DECIMAL(28,2))) AS DOUBLE), count({value}))"
    )


def correlation(x_column: str, y_column: str) -> Column:
    """Compute the Pearson correlation, or null if either column is constant. Both must be null in the same rows."""
    x, y = identifier(x_column), identifier(y_column)
    pearson = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return expr(
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN {pearson} END"
    )

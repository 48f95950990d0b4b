"""Counts, ratios and means used across the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    lit,
    try_divide,
    when,
)


def count_kind(column: str, value: str) -> Column:
    """Count the rows whose action or status equals ``value``, aliased to that value.

    Rows with a null ``step_id`` carry no progress information and are not counted.
    """
    return count(when(col(column) == value, col("step_id"))).alias(value)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def correct_ratio() -> Column:
    """Return ``correct / (correct + wrong)``, or 0 if there are no attempts."""
    attempts = col("correct") + col("wrong")
    return safe_divide(col("correct"), attempts).alias("correct_ratio")


def encode_label(flag_col: str = "passed_course") -> Column:
    """Encode a boolean column as the 0/1 ``label`` used to train the classifiers."""
    return col(flag_col).cast("int").alias("label")


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide non-negative integers, staying exact beyond the precision of a double."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Like :func:`floor_div`, rounding up."""
    return floor_div(dividend + (divisor - 1), divisor)


def deterministic_mean(value: Column, weight: Column | int = 1) -> Column:
    """Compute the weighted mean of the non-null values, with bit-identical results across runs.

    Values are summed as decimals because a sum of doubles depends on task completion order.
    """
    weight = when(value.isNotNull(), weight)
    weighted_sum = F.sum((value * weight).cast("decimal(38, 18)")).cast("double")
    return try_divide(weighted_sum, F.sum(weight))

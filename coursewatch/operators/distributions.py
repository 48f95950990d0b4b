"""Histograms and quantiles of integer columns. Nulls are ignored.

``unit`` is a divisor applied to the output, for example to convert seconds to days. Bins and
ranks are computed on the original integers, so rounding never moves a value across a boundary.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from coursewatch.functions.measures import floor_div, total
from coursewatch.operators.ordering import SLICE_COLUMN, Ordering
from coursewatch.storage.scratch import materialize


def histogram(df: DataFrame, column: str, bins: int = 10, unit: int = 1) -> DataFrame:
    """Count rows in equal-width bins between the column's minimum and maximum.

    Returns ``bin``, ``bin_low``, ``bin_high`` and ``count`` for every bin, or no rows for empty
    input. Only the last bin includes its upper edge. A constant column uses a range of one unit
    centered on its value.
    """
    value_counts = materialize(df.dropna(subset=column).groupBy(column).count())
    min_value, max_value = value_counts.agg(F.min(column), F.max(column)).first()
    if min_value == max_value:
        low, span = (min_value or 0) / unit - 0.5, 1.0
        bin_index = lit(bins // 2)
    else:
        low = min_value / unit
        span = max_value / unit - min_value / unit
        bin_index = floor_div((col(column) - min_value) * bins, max_value - min_value)
    bin_index = least(bin_index, lit(bins - 1))
    bin_counts = array(
        *(total(when(bin_index == i, col("count"))) for i in range(bins))
    )
    return (
        value_counts.agg(bin_counts.alias("per_bin"))
        .filter(lit(min_value is not None))
        .select(posexplode("per_bin").alias("bin", "count"))
        .select(
            "bin",
            (low + col("bin") * span / bins).alias("bin_low"),
            (low + (col("bin") + 1) * span / bins).alias("bin_high"),
            "count",
        )
    )


def compute_value_ranks(
    df: DataFrame, column: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return cumulative row counts for each distinct value in each group.

    ``below`` counts rows with a smaller value, ``through`` counts rows with a smaller or equal
    value, and ``rows`` is the group total. ``weight`` names an optional frequency weight column.
    """
    ordering = Ordering([column], by)
    row_count = (F.sum(weight) if weight else count("*")).alias("count")
    value_counts = ordering.slice(
        df.dropna(subset=column).groupBy(*by, column).agg(row_count)
    )
    return (
        ordering.running_sums(value_counts, through=col("count"))
        .withColumn("below", col("through") - col("count"))
        .withColumnRenamed("through_total", "rows")
        .drop(SLICE_COLUMN, "count")
    )


def exact_quantiles(
    df: DataFrame,
    column: str,
    percents: Sequence[int],
    by: Sequence[str] = (),
    unit: int = 1,
) -> DataFrame:
    """Compute linearly interpolated quantiles without collecting a group's values in one task.

    Returns ``pct``, ``count`` and ``quantile`` per group. Without grouping columns, empty input
    still produces one row per percentile, with a null quantile.
    """
    quantiles = []
    for percent in percents:
        scaled_rank = (col("rows") - 1) * percent
        lower, upper = (
            F.max(when((col("below") <= rank) & (rank < col("through")), col(column)))
            for rank in (floor_div(scaled_rank, 100), floor_div(scaled_rank + 99, 100))
        )
        quantile = (lower + (upper - lower) * F.max(scaled_rank % 100) / 100) / unit
        quantiles.append(
            struct(
                lit(percent).alias("pct"),
                coalesce(F.max("rows"), lit(0)).alias("count"),
                quantile.alias("quantile"),
            )
        )
    return (
        compute_value_ranks(df, column, by)
        .groupBy(*by)
        .agg(array(*quantiles).alias("quantiles"))
        .select(*by, inline("quantiles"))
    )


def approx_quantiles(
    df: DataFrame,
    column: str,
    percents: Sequence[int],
    unit: int = 1,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate :func:`exact_quantiles` from one sketch, with rank error <= ``1 / accuracy``."""
    estimates = percentile_approx(
        column, [percent / 100 for percent in percents], accuracy
    )
    return (
        df.agg(count(column).alias("count"), estimates.alias("estimates"))
        .select("*", posexplode(lit(list(percents))).alias("index", "pct"))
        .select("pct", "count", (get("estimates", "index") / unit).alias("quantile"))
    )

"""Statistics on the gaps between user visits, used to choose an inactivity threshold.

A visit is a user's earliest event on a UTC date, and a gap is the time between consecutive
visits. Two visits on either side of midnight can therefore be far less than a day apart.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    floor,
    inline,
    lag,
    lit,
    size,
    sort_array,
    struct,
    zip_with,
)

from coursewatch.functions.measures import count_kind
from coursewatch.functions.time import epoch_to_date, elapsed_time
from coursewatch.operators.attendance import daily_first_visits
from coursewatch.operators.distributions import (
    approx_quantiles,
    exact_quantiles,
    histogram,
)
from coursewatch.operators.users import flag_completed, is_inactive
from coursewatch.rules import SECONDS_PER_DAY, DEFAULT_RULES, CourseRules
from coursewatch.sources.logs import filter_valid_rows

_QUANTILE_COLUMN_RENAMES = {"count": "gaps", "quantile": "gap_days"}


def _lag_by_user(column: str) -> Column:
    return lag(column).over(Window.partitionBy("user_id").orderBy(column))


def visit_gaps(events: DataFrame) -> DataFrame:
    """Return ``gap_seconds`` and ``gap_days`` since the previous visit, for each repeat visit."""
    return (
        daily_first_visits(events)
        .withColumn("previous", _lag_by_user("timestamp"))
        .filter(col("previous").isNotNull())
        .select(
            "user_id",
            "day",
            (col("timestamp") - col("previous")).alias("gap_seconds"),
            elapsed_time(col("previous"), col("timestamp")).alias("gap_days"),
        )
    )


def collect_gap_arrays(events: DataFrame) -> DataFrame:
    """Collect each user's ascending ``visit_times`` and the ``gap_seconds`` between them."""
    num_gaps = size("visit_times") - 1
    gap_seconds = zip_with(
        F.slice("visit_times", 1, num_gaps),
        F.slice("visit_times", 2, num_gaps),
        lambda earlier, later: later - earlier,
    )
    return (
        daily_first_visits(events)
        .groupBy("user_id")
        .agg(sort_array(collect_list("timestamp")).alias("visit_times"))
        .withColumn("gap_seconds", gap_seconds)
    )


def filter_gaps_below(gaps: DataFrame, max_days: float = 200) -> DataFrame:
    """Return the gaps strictly shorter than ``max_days``."""
    return gaps.filter(col("gap_seconds") < max_days * SECONDS_PER_DAY)


def gap_histogram(gaps: DataFrame, max_days: float = 200, bins: int = 10) -> DataFrame:
    """Compute a histogram of gaps under ``max_days``; longer outliers would stretch the bins."""
    bin_counts = histogram(
        filter_gaps_below(gaps, max_days), "gap_seconds", bins, SECONDS_PER_DAY
    )
    return bin_counts.withColumnRenamed("count", "gaps")


def gap_quantiles(gaps: DataFrame, percents: Sequence[int] = (90, 95)) -> DataFrame:
    """Compute exact gap quantiles in days. The distribution is over gaps, not users."""
    quantiles = exact_quantiles(gaps, "gap_seconds", percents, unit=SECONDS_PER_DAY)
    return quantiles.withColumnsRenamed(_QUANTILE_COLUMN_RENAMES)


def approx_gap_quantiles(
    gaps: DataFrame, percents: Sequence[int] = range(1, 100)
) -> DataFrame:
    """Compute approximate gap quantiles in days, with a rank error of at most 0.01%."""
    quantiles = approx_quantiles(gaps, "gap_seconds", percents, SECONDS_PER_DAY)
    return quantiles.withColumnsRenamed(_QUANTILE_COLUMN_RENAMES)


def longest_gap_quantiles(
    events: DataFrame,
    rules: CourseRules = DEFAULT_RULES,
    percents: Sequence[int] = (90, 95),
) -> DataFrame:
    """Compute quantiles of each returning user's longest gap, grouped by course completion."""
    users = (
        filter_valid_rows(events)
        .groupBy("user_id", epoch_to_date())
        .agg(F.min("timestamp").alias("visit"), count_kind("action", "passed"))
        .withColumn("gap", col("visit") - _lag_by_user("visit"))
        .groupBy("user_id")
        .agg(F.max("gap").alias("longest_gap"), F.sum("passed").alias("passed"))
        .filter(col("longest_gap").isNotNull())
    )
    return exact_quantiles(
        flag_completed(users, rules),
        "longest_gap",
        percents,
        ["passed_course"],
        SECONDS_PER_DAY,
    ).withColumnsRenamed({"count": "users", "quantile": "longest_gap_days"})


def compute_period_bounds(
    events: DataFrame, period_seconds: int, *agg_exprs: Column
) -> DataFrame:
    """Return each user's ``first`` and ``last`` event time per period of ``period_seconds``.

    An inactivity gap of at least one period must cross a period boundary, so the result preserves
    all such gaps exactly while bounding the number of rows per user.
    """
    return (
        filter_valid_rows(events)
        .groupBy("user_id", floor(col("timestamp") / period_seconds).alias("period"))
        .agg(
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
            *agg_exprs
        )
    )


def sweep_idle_thresholds(
    events: DataFrame,
    rules: CourseRules = DEFAULT_RULES,
    idle_days: Sequence[int] = (18, 30, 60),
) -> DataFrame:
    """Count inactive, dropped, undecided and returned users for each candidate idle threshold.

    ``returned_users`` counts the threshold's false positives: users who came back after a longer
    gap between any two consecutive events.
    """
    users = (
        compute_period_bounds(
            events, min(idle_days) * SECONDS_PER_DAY, count_kind("action", "passed")
        )
        .withColumn("silence", col("first") - _lag_by_user("last"))
        .groupBy("user_id")
        .agg(
            F.max("last").alias("last_timestamp"),
            F.max("silence").alias("longest_silence"),
            F.sum("passed").alias("passed"),
        )
    )

    def build_threshold_counts(days: int) -> Column:
        inactive = is_inactive(replace(rules, idle_seconds=days * SECONDS_PER_DAY))
        return struct(
            lit(days).alias("idle_days"),
            count_if(inactive).alias("gone_users"),
            count_if(inactive & ~col("passed_course")).alias("dropped_users"),
            count_if(~inactive & ~col("passed_course")).alias("undecided_users"),
            count_if(col("longest_silence") > days * SECONDS_PER_DAY).alias(
                "returned_users"
            ),
        )

    threshold_counts = array(*map(build_threshold_counts, idle_days)).alias("sweep")
    return flag_completed(users, rules).agg(threshold_counts).select(inline("sweep"))

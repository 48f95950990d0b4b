"""User activity and retention metrics. Events of any action or step count, and dates are UTC."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    least,
    lit,
    sequence,
    trunc,
    when,
)

from coursewatch.functions.measures import total
from coursewatch.functions.time import epoch_to_date, epoch_to_timestamp
from coursewatch.sources.logs import filter_valid_rows
from coursewatch.storage.scratch import materialize


def add_date_columns(log: DataFrame) -> DataFrame:
    """Add each row's UTC timestamp as ``date`` and its UTC date as ``day``."""
    return log.withColumns({"date": epoch_to_timestamp(), "day": epoch_to_date()})


def compute_event_time_range(events: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest UTC event times, null for an empty log."""
    return (
        filter_valid_rows(events)
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
        .select(
            epoch_to_timestamp("first").alias("first_date"),
            epoch_to_timestamp("last").alias("last_date"),
        )
    )


def daily_first_visits(events: DataFrame) -> DataFrame:
    """Return each user's earliest ``timestamp`` for each ``day`` on which they were active.

    The result has at most one row per user and calendar day, so per-user window functions and
    list aggregations are safe to run on it even when the input is skewed.
    """
    return (
        filter_valid_rows(events)
        .groupBy("user_id", epoch_to_date().alias("day"))
        .agg(F.min("timestamp").alias("timestamp"))
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    """Return the exact distinct user count for each day that has an event."""
    return (
        daily_first_visits(events).groupBy("day").agg(count("*").alias("active_users"))
    )


def daily_retained_users(events: DataFrame, days: int = 30) -> DataFrame:
    """Count the users active in a trailing window of ``days`` days, up to the log's last day.

    Each visit starts a retention interval that ends at the next visit or after ``days`` days,
    whichever comes first. A user's intervals never overlap, so they can be summed without a
    distinct count. Identical intervals are aggregated before being exploded into days.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_to_next_visit = datediff(lead("day").over(user_window), "day")
    intervals = materialize(
        daily_first_visits(events)
        .select(
            "day",
            least(days_to_next_visit, lit(days)).alias("length"),
            lag("day").over(user_window).isNull().alias("is_new"),
        )
        .groupBy("day", "length")
        .agg(count("*").alias("users"), count_if("is_new").alias("new_users"))
    )
    last_day = intervals.agg(F.max("day")).scalar()
    is_visit_day = col("offset") == 0
    return (
        intervals.withColumn("offset", explode(sequence(lit(0), col("length") - 1)))
        .groupBy(date_add("day", "offset").alias("day"))
        .agg(
            F.sum("users").alias("retained_users"),
            total(when(is_visit_day, col("users"))).alias("active_users"),
            total(when(is_visit_day, col("new_users"))).alias("new_users"),
        )
        .filter(col("day") <= last_day)
    )


def approx_active_users(events: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the distinct user count per day, week (starting on Monday) and month.

    The log is scanned once to build a HyperLogLog sketch per day, and only sketches are shuffled
    and merged. The standard error is about ``1.04 / sqrt(2 ** precision)``, 0.8% by default.
    """
    period_starts = create_map(
        lit("day"),
        col("day"),
        lit("week"),
        trunc("day", "week"),
        lit("month"),
        trunc("day", "month"),
    )
    return (
        filter_valid_rows(events)
        .groupBy(epoch_to_date().alias("day"))
        .agg(hll_sketch_agg("user_id", precision).alias("sketch"))
        .select(explode(period_starts).alias("grain", "period_start"), "sketch")
        .groupBy("grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("active_users"))
    )

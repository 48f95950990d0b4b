"""Cohort analysis, with users grouped by the UTC month of their first event."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode

from coursewatch.functions.measures import floor_div
from coursewatch.functions.time import epoch_to_month
from coursewatch.operators.gaps import compute_period_bounds
from coursewatch.operators.users import (
    has_dropped_out,
    is_undecided,
    compute_user_outcomes,
)
from coursewatch.rules import DEFAULT_RULES, SECONDS_PER_WEEK, CourseRules


def cohort_outcomes(events: DataFrame, rules: CourseRules = DEFAULT_RULES) -> DataFrame:
    """Count the users in each cohort who completed, dropped out or are still undecided."""
    return (
        compute_user_outcomes(events, rules)
        .groupBy(epoch_to_month("min_timestamp").alias("cohort_month"))
        .agg(
            count("*").alias("users"),
            count_if("passed_course").alias("completed"),
            count_if(has_dropped_out()).alias("dropped"),
            count_if(is_undecided()).alias("undecided"),
        )
        .withColumn("completion_rate", col("completed") / col("users"))
    )


def cohort_weekly_activity(events: DataFrame) -> DataFrame:
    """Compute the share of each cohort active in each week, relative to each user's first event.

    A fixed seven-day period overlaps at most two user-relative weeks, and its first and last
    events determine which of them were active. This needs only one scan of the log and no join.
    """
    week_numbers = (
        floor_div(col(bound) - col("start"), SECONDS_PER_WEEK)
        for bound in ("first", "last")
    )
    # Every user is active in week 0, so the maximum weekly count equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return (
        compute_period_bounds(events, SECONDS_PER_WEEK)
        .withColumn("start", F.min("first").over(Window.partitionBy("user_id")))
        .select(
            "user_id",
            epoch_to_month("start").alias("cohort_month"),
            explode(array(*week_numbers).cast("array<int>")).alias("week_number"),
        )
        .distinct()
        .groupBy("cohort_month", "week_number")
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_size)
        .withColumn("share", col("active_users") / col("cohort_users"))
    )

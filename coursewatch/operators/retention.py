"""Survival analysis of user retention, treating users with no outcome yet as right-censored."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, exp, log, when

from coursewatch.functions.measures import floor_div
from coursewatch.operators.ordering import Ordering
from coursewatch.operators.users import (
    has_dropped_out,
    is_undecided,
    compute_user_outcomes,
)
from coursewatch.rules import SECONDS_PER_DAY, DEFAULT_RULES, CourseRules
from coursewatch.sources.logs import filter_valid_rows
from coursewatch.storage.scratch import materialize


def completion_times(
    events: DataFrame, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``completed_at``, the time of the pass event that completed each user's course.

    Spark applies the window group limit before the shuffle, so heavy users do not cause skew.
    """
    pass_events = filter_valid_rows(events).filter(
        (col("action") == "passed") & col("step_id").isNotNull()
    )
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("timestamp"))
    ranked = pass_events.select(
        "user_id", col("timestamp").alias("completed_at"), row_number.alias("n")
    )
    return ranked.filter(col("n") == rules.pass_threshold + 1).drop("n")


def retention_curve(events: DataFrame, rules: CourseRules = DEFAULT_RULES) -> DataFrame:
    """Estimate the shares of users retained, dropped out and completed by days since their start.

    Uses the Aalen-Johansen estimator for two competing risks. A user exits the risk set on
    completion, or otherwise at their latest event. Returns one row per day with at least one exit.
    """
    duration = coalesce("completed_at", "last_timestamp") - col("min_timestamp")
    daily_exits = (
        compute_user_outcomes(events, rules)
        .join(completion_times(events, rules), "user_id", "left")
        .groupBy(floor_div(duration, SECONDS_PER_DAY).alias("day_number"))
        .agg(
            count("*").alias("users"),
            count_if("passed_course").alias("completed"),
            count_if(has_dropped_out()).alias("dropped"),
            count_if(is_undecided()).alias("undecided"),
        )
    )
    day_order = Ordering(["day_number"])
    at_risk = col("remaining")
    risk_table = day_order.running_sums(
        day_order.slice(daily_exits), ended=col("users")
    )
    risk_table = risk_table.withColumn(
        "remaining", col("ended_total") - col("ended") + col("users")
    )

    # Compute the cumulative product as a sum of logs. Survival can be zero only on the last day.
    daily_survival = (at_risk - col("completed") - col("dropped")) / at_risk
    log_daily_survival = when(daily_survival > 0, log(daily_survival)).otherwise(0.0)
    survival_table = day_order.running_sums(
        materialize(risk_table), log_retained=log_daily_survival
    )
    prior_survival = exp(col("log_retained") - log_daily_survival)
    shares = {
        f"{outcome}_share": prior_survival * col(outcome) / at_risk
        for outcome in ("dropped", "completed")
    }
    return day_order.running_sums(materialize(survival_table), **shares).select(
        "day_number",
        "remaining",
        "completed",
        "dropped",
        "undecided",
        (prior_survival * daily_survival).alias("retained_share"),
        *shares,
    )

"""Univariate screening of action types as candidate features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    posexplode,
    try_divide,
    when,
)

from coursewatch.evaluation.roc import roc_auc
from coursewatch.functions.measures import encode_label, total
from coursewatch.operators.early import get_event_key_sizes, is_in_early_window
from coursewatch.operators.joins import attach
from coursewatch.operators.users import is_undecided, compute_user_outcomes
from coursewatch.rules import DEFAULT_RULES, CourseRules
from coursewatch.sources.logs import filter_valid_rows
from coursewatch.storage.scratch import materialize

_LABELS = (0, 1)


def action_screening(
    events: DataFrame, rules: CourseRules = DEFAULT_RULES
) -> DataFrame:
    """Report each action's usage and how well its early-window count predicts completion.

    Users who never performed an action count as 0 without generating a row per user, which keeps
    rare actions cheap to evaluate.
    """
    label = when(~is_undecided(), encode_label())
    users = materialize(compute_user_outcomes(events, rules).withColumn("label", label))
    class_sizes = users.agg(
        *(count_if(col("label") == value) for value in _LABELS)
    ).first()
    valid_events = filter_valid_rows(events).dropna(subset=["step_id", "action"])
    user_start_times = users.select("user_id", "min_timestamp", "label")
    histogram = materialize(
        attach(
            valid_events,
            user_start_times,
            ["user_id"],
            key_sizes=get_event_key_sizes(users),
        )
        .groupBy("action", "user_id", "label")
        .agg(
            count("*").alias("events"),
            count_if(is_in_early_window(rules)).alias("score"),
        )
        .groupBy("action", "label", "score")
        .agg(F.sum("events").alias("events"), count("*").alias("users"))
    )

    def sum_for_label(value: int, amount: Column) -> Column:
        return total(when(col("label") == value, amount))

    def mean_for_label(value: int) -> Column:
        return try_divide(
            sum_for_label(value, col("score") * col("users")), lit(class_sizes[value])
        )

    action_stats = histogram.groupBy("action").agg(
        F.sum("events").alias("events"),
        F.sum("users").alias("users"),
        mean_for_label(1).alias("mean_completed"),
        mean_for_label(0).alias("mean_dropped"),
        array(
            *(
                class_sizes[value] - sum_for_label(value, col("users"))
                for value in _LABELS
            )
        ).alias("absent"),
    )
    zero_buckets = action_stats.select(
        "action", posexplode("absent").alias("label", "users")
    )
    scored = (
        histogram.dropna()
        .drop("events")
        .unionByName(zero_buckets.withColumn("score", lit(0)))
    )
    auc_df = roc_auc(scored, ["action"], "users").select("action", "roc_auc")
    return action_stats.drop("absent").join(auc_df, "action")

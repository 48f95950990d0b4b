"""Metrics for choosing a model, a decision threshold, a campaign size and a feature window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from coursewatch.evaluation.classification import accuracy
from coursewatch.evaluation.roc import roc_auc
from coursewatch.evaluation.scores import (
    DEFAULT_CUTOFF,
    MODEL_GROUP_KEYS,
    count_labels_by_score,
)
from coursewatch.functions.measures import ceil_div, floor_div, deterministic_mean
from coursewatch.operators.features import (
    FEATURES,
    unpivot_features,
    build_training_set_by_window,
)
from coursewatch.operators.ordering import Ordering
from coursewatch.rules import DEFAULT_RULES, CourseRules
from coursewatch.storage.scratch import materialize


def build_model_leaderboard(scored: DataFrame) -> DataFrame:
    """Return each model's accuracy, AUC and accuracy rank (``place``). Ties share a rank."""
    auc_df = roc_auc(scored).select("model", "roc_auc")
    metrics = materialize(accuracy(scored).join(auc_df, "model"))
    accuracy_desc = Ordering([desc("accuracy")])
    accuracy_counts = accuracy_desc.slice(metrics.groupBy("accuracy").count())
    ranks = accuracy_desc.running_sums(accuracy_counts, as_good=col("count")).select(
        "accuracy", (col("as_good") - col("count") + 1).cast("int").alias("place")
    )
    return metrics.join(ranks, "accuracy").select(*metrics.columns, "place")


def find_best_cutoff(
    scored: DataFrame, by: Sequence[str] = MODEL_GROUP_KEYS
) -> DataFrame:
    """Find the cutoff that maximizes accuracy, and report the accuracy at 0.5 for comparison.

    Scores above the cutoff predict 1. The candidates are every distinct score plus 0.5; ties go
    to the lowest cutoff.
    """
    # Add a zero-weight entry per row at the default cutoff so that it is always a candidate.
    weighted_scores = array(
        struct("score", lit(1).alias("weight")),
        struct(lit(DEFAULT_CUTOFF).alias("score"), lit(0).alias("weight")),
    )
    counts = count_labels_by_score(
        scored.select(*by, "label", inline(weighted_scores)), by, "weight"
    )
    score_asc = Ordering(["score"], by)
    candidates = score_asc.running_sums(
        score_asc.slice(counts), missed=col("positives"), rejected=col("negatives")
    )
    num_rows = col("missed_total") + col("rejected_total")
    num_correct = col("rejected") + col("missed_total") - col("missed")
    candidate = struct(
        (num_rows - num_correct).alias("mistakes"),
        col("score").alias("cutoff"),
        (num_correct / num_rows).alias("accuracy"),
        (num_rows - col("missed") - col("rejected")).alias("predicted_completers"),
    )
    default_accuracy = when(col("score") == DEFAULT_CUTOFF, num_correct / num_rows)
    return (
        candidates.groupBy(*by)
        .agg(
            F.min(candidate).alias("best"),
            F.max(default_accuracy).alias("default_accuracy"),
        )
        .select(*by, "best.*", "default_accuracy")
        .drop("mistakes")
    )


def compute_targeting_lift(
    scored: DataFrame, by: Sequence[str] = MODEL_GROUP_KEYS
) -> DataFrame:
    """Compute cumulative gain and lift by decile, targeting the highest-risk rows first.

    Rows are ordered by score, user and label, all ascending. ``hit_rate`` is the fraction of
    targeted rows that are failures (label 0), ``captured`` is the fraction of all failures that
    are targeted, and ``lift`` is the hit rate relative to random targeting.
    """
    risk_ordering = Ordering(["score", "user_id", "label"], by)
    tie_groups = risk_ordering.slice(scored.groupBy(*by, *risk_ordering.order).count())
    failure_flag = 1 - col("label")
    tie_groups = risk_ordering.running_sums(
        tie_groups, rows=col("count"), failed=col("count") * failure_flag
    )

    # A group of tied rows produces output only if it contains at least one decile boundary.
    first_decile = floor_div(10 * (col("rows") - col("count")), col("rows_total")) + 1
    last_decile = floor_div(10 * col("rows"), col("rows_total"))
    hit_rate = col("failures") / col("targeted")
    return (
        tie_groups.filter(first_decile <= last_decile)
        .withColumn(
            "tenths", explode(sequence(first_decile, last_decile).cast("array<int>"))
        )
        .withColumn("targeted", ceil_div(col("rows_total") * col("tenths"), 10))
        .withColumn(
            "failures", col("failed") - (col("rows") - col("targeted")) * failure_flag
        )
        .select(
            *by,
            "tenths",
            "targeted",
            "failures",
            hit_rate.alias("hit_rate"),
            try_divide("failures", "failed_total").alias("captured"),
            try_divide(hit_rate, col("failed_total") / col("rows_total")).alias("lift"),
        )
    )


def evaluate_features_by_window(
    events: DataFrame,
    submissions: DataFrame,
    rules: CourseRules = DEFAULT_RULES,
    window_days: Sequence[int] = (1, 2, 3, 7),
) -> DataFrame:
    """Evaluate each feature as a univariate predictor of completion, per early window length.

    Returns the feature's mean for each outcome and its AUC. An AUC below 0.5 means the feature
    tends to be lower among completers.
    """
    keys = ["window_days", "feature"]
    training_set = build_training_set_by_window(events, submissions, window_days, rules)
    value_counts = materialize(
        unpivot_features(training_set, keep=["window_days", "label"])
        .groupBy(*keys, col("value").alias("score"), "label")
        .agg(count("*").alias("users"))
    )

    def mean_for_label(label: int) -> Column:
        return deterministic_mean(
            when(col("label") == label, col("score")), col("users")
        )

    means = value_counts.groupBy(*keys).agg(
        mean_for_label(1).alias("mean_completed"),
        mean_for_label(0).alias("mean_dropped"),
    )
    return (
        events.sparkSession.range(1)
        .select(explode(lit(sorted(set(window_days)))).alias("window_days"))
        .withColumn("feature", explode(lit(list(FEATURES))))
        .join(means, keys, "left")
        .join(
            roc_auc(value_counts, keys, "users").select(*keys, "roc_auc"), keys, "left"
        )
    )

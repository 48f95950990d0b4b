"""Helpers for scored rows: validation, predicted labels and class counts per score."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from coursewatch.operators.ordering import Ordering

MODEL_GROUP_KEYS = ("model",)
DEFAULT_CUTOFF = 0.5


def filter_valid_scores(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null model, a label of 0 or 1 and a score in [0, 1]."""
    return df.filter(
        col("model").isNotNull()
        & col("label").isin(0, 1)
        & col("score").between(0.0, 1.0)
    )


def prediction() -> Column:
    """Return the predicted class: 1 for a score above 0.5, so exactly 0.5 predicts 0."""
    return (col("score") > DEFAULT_CUTOFF).cast("int").alias("prediction")


def count_labels_by_score(
    scored: DataFrame, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count the ``positives`` and ``negatives`` at each distinct score.

    This aggregates tied scores into a single row before any sorting. ``weight`` names a column
    with the number of users that each row represents.
    """
    row_weight = col(weight) if weight else lit(1)
    return scored.groupBy(*by, "score").agg(
        F.sum(row_weight * col("label")).alias("positives"),
        F.sum(row_weight * (1 - col("label"))).alias("negatives"),
    )


def order_by_score_desc(by: Sequence[str]) -> Ordering:
    return Ordering([desc("score")], by)


def add_cumulative_counts(
    partitioned_counts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add cumulative ``true_positives`` and ``false_positives`` at or above each row's score."""
    return order_by_score_desc(by).running_sums(
        partitioned_counts,
        true_positives=col("positives"),
        false_positives=col("negatives"),
    )

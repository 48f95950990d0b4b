"""ROC curves and area under the curve (AUC)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from coursewatch.evaluation.scores import (
    MODEL_GROUP_KEYS,
    add_cumulative_counts,
    order_by_score_desc,
    count_labels_by_score,
)
from coursewatch.functions.measures import total
from coursewatch.storage.scratch import materialize


def roc_auc(
    scored: DataFrame, by: Sequence[str] = MODEL_GROUP_KEYS, weight: str | None = None
) -> DataFrame:
    """Compute the exact AUC by two methods that must agree; null if either class is absent.

    ``roc_auc`` is the fraction of positive-negative pairs in which the positive scores higher,
    with ties counted as half, and ``curve_area`` is the trapezoidal area under the ROC curve. Both
    use cumulative counts, which avoids a pairwise join. Scores may be any numbers, since only
    their order matters.
    """
    counts = order_by_score_desc(by).slice(count_labels_by_score(scored, by, weight))
    negatives_below = col("false_positives_total") - col("false_positives")
    twice_concordant = _multiply_counts(
        col("positives"), 2 * negatives_below + col("negatives")
    )
    twice_area = _multiply_counts(
        col("negatives"), 2 * col("true_positives") - col("positives")
    )
    twice_pairs = _multiply_counts(F.sum("positives"), 2 * F.sum("negatives")).cast(
        "double"
    )
    return (
        add_cumulative_counts(counts, by)
        .groupBy(*by)
        .agg(
            total("positives").alias("positives"),
            total("negatives").alias("negatives"),
            try_divide(F.sum(twice_concordant).cast("double"), twice_pairs).alias(
                "roc_auc"
            ),
            try_divide(F.sum(twice_area).cast("double"), twice_pairs).alias(
                "curve_area"
            ),
        )
    )


def roc_curve(
    scored: DataFrame,
    by: Sequence[str] = MODEL_GROUP_KEYS,
    drop_intermediate: bool = True,
) -> DataFrame:
    """Compute the ROC curve: the origin as ``point`` 0, then each distinct score, descending.

    With ``drop_intermediate``, an interior point is dropped if its incoming and outgoing steps
    are equal. This does not change the shape of the curve.
    """
    ordering = order_by_score_desc(by)
    counts = ordering.slice(count_labels_by_score(scored, by))
    step = struct("positives", "negatives")
    is_first = (col("true_positives") == col("positives")) & (
        col("false_positives") == col("negatives")
    )
    points = materialize(add_cumulative_counts(counts, by))
    if drop_intermediate:
        points = ordering.next_value(points, step, "next_step")
        points = materialize(
            points.filter(is_first | ~step.eqNullSafe(col("next_step")))
        )

    curve_point = struct(
        "point", col("score").alias("threshold"), "false_positives", "true_positives"
    )
    origin = struct(
        lit(0).alias("point"),
        lit(None).alias("threshold"),
        lit(0).alias("false_positives"),
        lit(0).alias("true_positives"),
    )
    return (
        ordering.numbered(points, "point")
        .select(
            *by,
            inline(
                when(is_first, array(origin, curve_point)).otherwise(array(curve_point))
            ),
            "false_positives_total",
            "true_positives_total",
        )
        .withColumn("fpr", try_divide("false_positives", "false_positives_total"))
        .withColumn("tpr", try_divide("true_positives", "true_positives_total"))
        .drop("false_positives_total", "true_positives_total")
    )


def curve_area(
    points: DataFrame,
    x: str = "fpr",
    y: str = "tpr",
    by: Sequence[str] = MODEL_GROUP_KEYS,
) -> DataFrame:
    """Compute the trapezoidal area under a curve whose rows have consecutive ``point`` numbers."""
    width = max_by(x, "point") - min_by(x, "point")
    return (
        points.withColumn("segment", explode(array("point", col("point") + 1)))
        .groupBy(*by, "segment")
        .agg((width * avg(y)).alias("area"))
        .groupBy(*by)
        .agg(F.sum("area").alias("curve_area"))
    )


def approx_roc_auc(
    scored: DataFrame, by: Sequence[str] = MODEL_GROUP_KEYS, resolution: int = 1000
) -> DataFrame:
    """Estimate the AUC in a single pass that shuffles only two quantile sketches per group.

    Each label's scores are summarized by ``resolution`` evenly spaced quantiles, and the AUC is
    computed between the two summaries. The error is at most ``1.4 / resolution``, regardless of
    ties or skew in the scores.
    """
    midpoints = ", ".join(f"{(rank + 0.5) / resolution}D" for rank in range(resolution))
    probabilities = expr(f"array({midpoints})")
    is_positive = col("label") == 1
    cumulative_window = Window.partitionBy(*by).orderBy("score")
    return (
        scored.groupBy(*by, "label")
        .agg(
            count("*").alias("rows"),
            percentile_approx("score", probabilities, 5 * resolution).alias(
                "quantiles"
            ),
        )
        .withColumn("score", explode("quantiles"))
        .groupBy(*by, "score")
        .agg(
            count_if(is_positive).alias("positive_marks"),
            count_if(~is_positive).alias("negative_marks"),
            F.max(when(is_positive, col("rows")).otherwise(0)).alias("positives"),
            F.max(when(~is_positive, col("rows")).otherwise(0)).alias("negatives"),
        )
        .withColumn(
            "beaten",
            F.sum("negative_marks").over(cumulative_window) - col("negative_marks") / 2,
        )
        .groupBy(*by)
        .agg(
            F.max("positives").alias("positives"),
            F.max("negatives").alias("negatives"),
            try_divide(
                F.sum(col("positive_marks") * col("beaten")),
                F.sum("positive_marks") * F.sum("negative_marks"),
            ).alias("roc_auc"),
        )
    )


def _multiply_counts(left: Column, right: Column) -> Column:
    """Multiply counts exactly as decimals; a few billion rows per label would overflow a bigint."""
    return left.cast("decimal(18, 0)") * right.cast("decimal(18, 0)")

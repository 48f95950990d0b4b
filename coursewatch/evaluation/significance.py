"""Statistical significance of performance differences between models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from coursewatch.evaluation.scores import (
    DEFAULT_CUTOFF,
    add_cumulative_counts,
    order_by_score_desc,
    count_labels_by_score,
)
from coursewatch.functions.measures import deterministic_mean
from coursewatch.operators.joins import attach
from coursewatch.storage.scratch import materialize, materialize_to_parquet

_MODEL_PAIR_KEYS = ["model_a", "model_b"]


def compute_pairwise_significance(scored: DataFrame) -> DataFrame:
    """Compare each pair of models on the users that both scored with the same label.

    ``only_a_right`` and ``only_b_right`` are the discordant counts for McNemar's test, and
    ``auc_diff_error`` is the standard error of the difference in AUC (DeLong et al., 1988). Rows
    are deduplicated per model and user, keeping the highest score and then the highest label.
    """
    paired_scores = materialize_to_parquet(_pair_scores_by_user(scored))
    placements = materialize(_compute_placement_values(paired_scores))
    for side in "ab":
        side_placements = placements.filter(
            col("side") == f"score_{side}"
        ).withColumnsRenamed(
            {"score": f"score_{side}", "placement": f"placement_{side}"}
        )
        join_keys = [*_MODEL_PAIR_KEYS, f"score_{side}", "label"]
        paired_scores = attach(
            paired_scores,
            side_placements.select(*join_keys, f"placement_{side}"),
            join_keys,
            key_sizes=side_placements,
        )

    def is_correct(side: str) -> Column:
        return (col(f"score_{side}") > DEFAULT_CUTOFF).cast("int") == col("label")

    def variance_of_mean(label: int) -> Column:
        placement_diff = when(
            col("label") == label, col("placement_a") - col("placement_b")
        )
        return try_divide(var_samp(placement_diff), F.count(placement_diff))

    return paired_scores.groupBy(*_MODEL_PAIR_KEYS).agg(
        F.count("*").alias("users"),
        count_if(is_correct("a") & ~is_correct("b")).alias("only_a_right"),
        count_if(is_correct("b") & ~is_correct("a")).alias("only_b_right"),
        *(
            deterministic_mean(col(f"placement_{side}")).alias(f"auc_{side}")
            for side in "ab"
        ),
        sqrt(variance_of_mean(1) + variance_of_mean(0)).alias("auc_diff_error"),
    )


def _pair_scores_by_user(scored: DataFrame) -> DataFrame:
    """Self-join the scores on user and label to produce one row per user and model pair.

    Deduplicating first bounds the join's fan-out per user by the number of models.
    """
    best = F.max(struct("score", "label")).alias("best")
    deduplicated = materialize(
        scored.groupBy("user_id", "model").agg(best).select("*", "best.*")
    )
    scores_a, scores_b = (
        deduplicated.selectExpr(
            "user_id", "label", f"model AS model_{side}", f"score AS score_{side}"
        )
        for side in "ab"
    )
    return (
        scores_a.join(scores_b, ["user_id", "label"])
        .filter("model_a < model_b")
        .drop("user_id")
    )


def _compute_placement_values(paired_scores: DataFrame) -> DataFrame:
    """Compute DeLong placement values per model pair, ``side``, score and label.

    A placement value is the fraction of the opposite class that is ranked correctly relative to
    the score, with ties counted as half.
    """
    by = [*_MODEL_PAIR_KEYS, "side"]
    scores = paired_scores.unpivot(
        [*_MODEL_PAIR_KEYS, "label"], ["score_a", "score_b"], "side", "score"
    )
    ranked = add_cumulative_counts(
        order_by_score_desc(by).slice(count_labels_by_score(scores, by)), by
    )

    def fraction_above(cumulative_col: str, count_col: str) -> Column:
        return try_divide(
            col(cumulative_col) - col(count_col) / 2, f"{cumulative_col}_total"
        )

    def build_entry(label: int, count_col: str, placement: Column) -> Column:
        count = col(count_col).alias("count")
        return struct(lit(label).alias("label"), count, placement.alias("placement"))

    entries = array(
        build_entry(0, "negatives", fraction_above("true_positives", "positives")),
        build_entry(1, "positives", 1 - fraction_above("false_positives", "negatives")),
    )
    return ranked.select(*by, "score", inline(entries)).filter(col("count") > 0)

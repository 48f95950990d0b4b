"""Measure how sensitive the selected k is to the validation settings."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, max_by, struct

from coursewatch.functions.measures import ceil_div
from coursewatch.models.knn import KnnSearch, compute_knn_scores_by_k
from coursewatch.models.search import (
    ACCURACY,
    ROC_AUC,
    candidate_grid,
    comparable,
    measure,
)
from coursewatch.operators.sampling import (
    Split,
    add_shuffle_rank,
    assign_stratified_folds,
)
from coursewatch.storage.scratch import materialize, materialize_to_parquet


def evaluate_search_stability(
    users: DataFrame,
    search: KnnSearch = KnnSearch(),
    seeds: Sequence[int] = (42, 43),
    holdout_pcts: Sequence[int] = (20, 30),
    fold_counts: Sequence[int] = (7, 10),
    metrics: Sequence[str] = (ACCURACY, ROC_AUC),
) -> DataFrame:
    """Return the best k and its holdout metrics for every combination of the four settings.

    All combinations share two neighbour searches: one for cross-validation, one for the holdouts.
    """
    split_keys = ["seed", "holdout_pct"]
    search_keys = ["seed", "holdout_pct", "folds"]
    ranked_df = add_shuffle_rank(
        _expand_settings_grid(users, seed=seeds), ["seed"], col("seed")
    )
    is_test = col("turn") <= ceil_div(col("turn_total") * col("holdout_pct"), 100)
    flagged_df = _expand_settings_grid(ranked_df, holdout_pct=holdout_pcts).withColumn(
        "is_test", is_test
    )
    split = Split.from_sides(
        materialize(flagged_df.select(*split_keys, *users.columns, "is_test"))
    )

    train_df = _expand_settings_grid(split.train, folds=fold_counts)
    folded_df = materialize(
        assign_stratified_folds(train_df, col("folds"), col("seed"), search_keys)
    )
    cv_scores = materialize_to_parquet(
        compute_knn_scores_by_k(
            folded_df, folded_df, search.k, search_keys, other_folds=True
        )
    )
    rank_key = struct(comparable("mean_score"), -col("k"))
    best_k_dfs = (
        search.mean_scores(cv_scores, search_keys, metric)
        .dropna(subset="mean_score")
        .groupBy(*search_keys, lit(metric).alias("metric"))
        .agg(
            max_by("k", rank_key).alias("k"),
            max_by("mean_score", rank_key).alias("mean_score"),
        )
        for metric in metrics
    )
    holdout_scores = materialize_to_parquet(
        compute_knn_scores_by_k(split.holdout, split.train, search.k, split_keys)
    )

    grid = candidate_grid(
        users.sparkSession, seed=seeds, holdout_pct=holdout_pcts, folds=fold_counts
    )
    results = (
        _expand_settings_grid(grid, metric=metrics)
        .join(split.holdout.groupBy(*split_keys).count(), split_keys, "left")
        .join(
            reduce(DataFrame.unionByName, best_k_dfs), [*search_keys, "metric"], "left"
        )
    )
    for metric in (ACCURACY, ROC_AUC):
        results = results.join(
            measure(holdout_scores, [*split_keys, "k"], metric),
            [*split_keys, "k"],
            "left",
        )
    return results.select(
        *search_keys,
        "metric",
        coalesce("count", lit(0)).alias("holdout_users"),
        col("k").alias("best_k"),
        "mean_score",
        col(ACCURACY).alias("holdout_accuracy"),
        col(ROC_AUC).alias("holdout_auc"),
    )


def _expand_settings_grid(df: DataFrame, **settings: Sequence) -> DataFrame:
    for name, values in settings.items():
        df = df.withColumn(name, explode(lit(list(values))))
    return df

"""Feature drift between new users and a model's training population."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, try_divide, when

from coursewatch.functions.measures import deterministic_mean, total
from coursewatch.operators.distributions import compute_value_ranks
from coursewatch.operators.features import unpivot_features
from coursewatch.storage.scratch import materialize


def compute_feature_drift(
    baseline: DataFrame, users: DataFrame, cohort_col: str
) -> DataFrame:
    """Compare each feature's distribution in each cohort of ``users`` with the baseline.

    ``distance`` is the exact Kolmogorov-Smirnov statistic, and ``out_of_range`` counts the users
    outside the baseline's range. If the baseline is empty, the metrics that depend on it are null.
    """
    cohort_ranks = materialize(
        compute_value_ranks(
            unpivot_features(users, [cohort_col]), "value", [cohort_col, "feature"]
        )
    )
    # The largest CDF difference occurs at or just below a cohort value, so add those values to the
    # baseline with zero weight to rank it at the same points.
    eval_points = cohort_ranks.select("feature", "value", lit(0).alias("weight"))
    weighted_values = (
        unpivot_features(baseline).withColumn("weight", lit(1)).unionByName(eval_points)
    )
    baseline_ranks = materialize(
        compute_value_ranks(weighted_values, "value", ["feature"], "weight")
    )

    def cdf_diff(rank_col: str) -> Column:
        return F.abs(
            col(rank_col) / col("rows") - try_divide(f"known.{rank_col}", "known.rows")
        )

    value_count = col("through") - col("below")
    mean = deterministic_mean(col("value"), value_count)
    is_out_of_range = (col("known.through") == 0) | (
        col("known.below") == col("known.rows")
    )
    baseline_lookup = baseline_ranks.select(
        "feature", "value", struct("below", "through", "rows").alias("known")
    )
    return (
        cohort_ranks.join(baseline_lookup, ["feature", "value"])
        .groupBy(cohort_col, "feature")
        .agg(
            F.max("rows").alias("users"),
            mean.alias("cohort_mean"),
            F.max(greatest(cdf_diff("below"), cdf_diff("through"))).alias("distance"),
            when(
                F.max("known.rows") > 0, total(when(is_out_of_range, value_count))
            ).alias("out_of_range"),
        )
        .join(
            baseline_ranks.groupBy("feature").agg(mean.alias("baseline_mean")),
            "feature",
        )
        .select(
            cohort_col,
            "feature",
            "users",
            "cohort_mean",
            "baseline_mean",
            "distance",
            "out_of_range",
        )
    )

"""Explain risk scores with exact Shapley values, using the median completer as the baseline."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    col,
    collect_list,
    explode,
    getbit,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from coursewatch.functions.measures import ceil_div
from coursewatch.models.base import Classifier, predict_risk
from coursewatch.operators.distributions import compute_value_ranks
from coursewatch.operators.features import FEATURES, unpivot_features
from coursewatch.operators.joins import attach
from coursewatch.storage.scratch import materialize

# Each coalition is a feature bitmask: set bits use the user's value, unset bits the baseline.
_COALITIONS = range(2 ** len(FEATURES))


def compute_completer_medians(train_df: DataFrame) -> dict[str, float]:
    """Return the lower median of each feature among completers, or 0 if there are none."""
    median_rank = ceil_div(col("rows"), 2)
    ranked = compute_value_ranks(
        unpivot_features(train_df.filter("label = 1")), "value", by=["feature"]
    )
    medians = ranked.filter(
        (col("below") < median_rank) & (median_rank <= col("through"))
    )
    return dict.fromkeys(FEATURES, 0.0) | dict(
        medians.select("feature", "value").collect()
    )


def explain_risks(
    model: Classifier, users: DataFrame, baseline: dict[str, float]
) -> DataFrame:
    """Return the Shapley ``contribution`` for each user and ``feature``.

    A user's contributions sum to ``risk - typical_risk``. The method is model-agnostic, since it
    only scores the 64 coalitions of each distinct feature vector.
    """
    masked_features = {
        name: when(getbit("blend", lit(bit)) == 1, col("point")[name]).otherwise(
            baseline[name]
        )
        for bit, name in enumerate(FEATURES)
    }
    points = users.select(struct(*FEATURES).alias("point")).distinct()
    coalitions = points.withColumn(
        "blend", explode(lit(list(_COALITIONS)))
    ).withColumns(masked_features)
    contributions = (
        struct(
            lit(name).alias("feature"),
            col("point")[name].cast("double").alias("value"),
            lit(baseline[name]).alias("typical_value"),
            _shapley_value(col("risks"), 1 << bit).alias("contribution"),
        )
        for bit, name in enumerate(FEATURES)
    )
    explanations = (
        predict_risk(model, coalitions)
        .groupBy("point")
        .agg(sort_array(collect_list(struct("blend", "risk")))["risk"].alias("risks"))
        .select(
            "point.*",
            array(*contributions).alias("parts"),
            col("risks")[_COALITIONS[-1]].alias("risk"),
            col("risks")[0].alias("typical_risk"),
        )
    )
    joined = attach(users, materialize(explanations), FEATURES)
    return joined.select("user_id", inline("parts"), "risk", "typical_risk")


def _shapley_value(risks: Column, feature_mask: int) -> Column:
    """Return a feature's marginal contribution to risk, averaged over all feature orderings."""
    num_features = len(FEATURES)
    weights = lit(
        [
            1 / (num_features * math.comb(num_features - 1, size))
            for size in range(num_features)
        ]
    )
    return aggregate(
        lit([coalition for coalition in _COALITIONS if not coalition & feature_mask]),
        lit(0.0),
        lambda acc, coalition: acc
        + weights[bit_count(coalition)]
        * (risks[coalition + feature_mask] - risks[coalition]),
    )

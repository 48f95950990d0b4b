"""Grid search for boosted trees, using one pass per tree of the largest candidate."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import ClassVar

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, posexplode

from coursewatch.models.boosting import Booster, BoostingLearner
from coursewatch.models.search import (
    ROC_AUC,
    candidate_grid,
    fold_numbers,
    rank_candidates,
)

_GRID_PARAMS = ("learning_rate", "max_depth", "num_trees")


@dataclass(frozen=True)
class BoostingSearch:
    """Grid search that ranks boosted-tree candidates by their mean ``metric`` across folds.

    Each candidate gets exactly the same scores as if it were trained separately. ``template``
    supplies the hyperparameters that are not searched.
    """

    name: ClassVar[str] = "boosted_trees"

    learning_rate: Sequence[float] = (0.1, 0.01, 0.05)
    max_depth: Sequence[int] = (2, 3, 4, 5, 6, 7, 8, 9)
    num_trees: Sequence[int] = (60, 100, 140, 180)
    metric: str = ROC_AUC
    template: BoostingLearner = BoostingLearner()

    def learner(self, candidate: Row) -> BoostingLearner:
        return replace(
            self.template, **{param: candidate[param] for param in _GRID_PARAMS}
        )

    def cross_validate(self, folded_df: DataFrame) -> DataFrame:
        grid = candidate_grid(
            folded_df.sparkSession,
            **{param: getattr(self, param) for param in _GRID_PARAMS}
        )
        return rank_candidates(grid, self._held_out_scores(folded_df), self.metric)

    def _held_out_scores(self, folded_df: DataFrame) -> DataFrame:
        param_pairs = list(itertools.product(self.learning_rate, self.max_depth))
        learners = [
            replace(self.template, learning_rate=r, max_depth=d) for r, d in param_pairs
        ]
        booster = Booster(folded_df, fold_numbers(folded_df), learners)
        staged_scores = []
        for tree_count in range(1, max(self.num_trees) + 1):
            booster.grow()
            if tree_count in self.num_trees:
                staged_scores.append(
                    booster.margins.held_out_scores().withColumn(
                        "num_trees", lit(tree_count)
                    )
                )
        rate_col, depth_col = (
            lit(list(values))[col("fit")] for values in zip(*param_pairs)
        )
        return (
            reduce(DataFrame.unionByName, staged_scores)
            .select("*", posexplode("scores").alias("fit", "score"))
            .withColumns({"learning_rate": rate_col, "max_depth": depth_col})
        )

"""Distributed boosting passes: users stay partitioned, and all models share one pass per tree.

Each task holds a block of feature vectors (points) with their current margins. A pass updates the
margins and sums the gradients and Hessians per box. The sums are fixed-point integers, so they are
independent of row order and partitioning, and the result size is bounded by the number of boxes.

The blocks are stored in an RDD because training makes hundreds of consecutive passes over the same
arrays, and planning a query for each would take longer than the pass itself.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row

from coursewatch.models.boxes import BoxGrid
from coursewatch.operators.features import FEATURES
from coursewatch.storage.scratch import materialize
from coursewatch.storage.shipping import ship_package

MARGINS_PER_TASK = 400_000
_FEWEST_TASKS = 2
_STEPS_PER_CHECKPOINT = 12
_FIXED_POINT = 1 << 24

# Per fold: the sorted box ids, and their sums in the layout that BoxGrid.grow expects.
BoxSums = dict[int, tuple[np.ndarray, np.ndarray]]
# Per fold: a grid, its sorted non-empty box ids, and the margin update per box and model.
BoostingStep = Mapping[int, tuple[BoxGrid, np.ndarray, np.ndarray]]


def probability(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class _Block:
    """One partition's points and margins for a fold. The count arrays have a column per label."""

    fold: int
    points: np.ndarray
    trained: np.ndarray
    held_out: np.ndarray
    margins: np.ndarray

    def after(self, steps: Sequence[Broadcast]) -> "_Block":
        margins = self.margins.copy()
        for grid, boxes, outputs in (step.value[self.fold] for step in steps):
            margins += outputs[boxes.searchsorted(grid.boxes(self.points))]
        return replace(self, margins=margins)

    def box_sums(self, grids: Mapping[int, BoxGrid]) -> BoxSums:
        user_counts = self.trained.sum(axis=1, keepdims=True)
        probs = probability(self.margins)
        gradient = (
            user_counts * _to_fixed_point(probs) - self.trained[:, 1:] * _FIXED_POINT
        )
        sums = np.broadcast_arrays(
            user_counts * _FIXED_POINT,
            gradient,
            user_counts * _to_fixed_point(probs - probs**2),
        )
        return {
            self.fold: _sum_by_box(grids[self.fold].boxes(self.points), np.array(sums))
        }

    def held_out_scores(self) -> Iterator[tuple[int, int, int, list[float]]]:
        for row, label in np.argwhere(self.held_out).tolist():
            scores = probability(self.margins[row]).tolist()
            yield self.fold, label, int(self.held_out[row, label]), scores


class Margins:
    """Tracks the margins (log-odds) of ``fits`` models per fold at every point.

    Args:
        points: Materialized rows of ``fold``, the features, and the user counts by label:
            ``trained_0``, ``trained_1``, ``held_out_0`` and ``held_out_1``.
        start: Each fold's initial margin, before the first tree.
    """

    def __init__(
        self, points: DataFrame, start: Mapping[int, float], fits: int
    ) -> None:
        self._spark = points.sparkSession
        ship_package(self._spark)
        num_partitions = max(
            _FEWEST_TASKS, math.ceil(points.count() * fits / MARGINS_PER_TASK)
        )
        rows = points.select(
            "fold", *FEATURES, "trained_0", "trained_1", "held_out_0", "held_out_1"
        )
        partitioned_df = materialize(rows.repartition(num_partitions, *FEATURES))
        self._blocks = partitioned_df.rdd.mapPartitions(
            partial(_build_blocks, start, fits)
        )
        self._blocks.checkpoint()
        self._steps: tuple[Broadcast, ...] = ()

    def box_sums(self, grids: Mapping[int, BoxGrid]) -> BoxSums:
        """Aggregate the per-box sums in one pass. Folds without points are omitted."""
        steps = self._steps
        partial_sums = self._blocks.map(
            lambda block: block.after(steps).box_sums(grids)
        )
        merged = partial_sums.treeAggregate(
            {}, _merge_box_sums, _merge_box_sums, depth=3
        )
        return {
            fold: (boxes, sums / _FIXED_POINT) for fold, (boxes, sums) in merged.items()
        }

    def add(self, step: BoostingStep) -> None:
        """Record a boosting step. Passes replay pending steps until the next checkpoint."""
        steps = self._steps = (*self._steps, self._spark.sparkContext.broadcast(step))
        if len(steps) == _STEPS_PER_CHECKPOINT:
            self._blocks, self._steps = (
                self._blocks.map(lambda block: block.after(steps)),
                (),
            )
            self._blocks.checkpoint()

    def held_out_scores(self) -> DataFrame:
        """Return held-out ``users`` counts and model ``scores`` by fold, point and label."""
        steps = self._steps
        rows = self._blocks.flatMap(lambda block: block.after(steps).held_out_scores())
        schema = "fold int, label int, users bigint, scores array<double>"
        return self._spark.createDataFrame(rows, schema, verifySchema=False)


def _build_blocks(
    start: Mapping[int, float], fits: int, rows: Iterable[Row]
) -> Iterator[_Block]:
    table = np.array([tuple(row) for row in rows], float).reshape(-1, len(FEATURES) + 5)
    for fold in np.unique(table[:, 0]).astype(int).tolist():
        points, counts = np.hsplit(table[table[:, 0] == fold, 1:], [len(FEATURES)])
        margins = np.full((len(points), fits), start[fold])
        yield _Block(fold, points, *np.hsplit(counts.astype(np.int64), 2), margins)


def _to_fixed_point(values: np.ndarray) -> np.ndarray:
    return np.rint(values * _FIXED_POINT).astype(np.int64)


def _sum_by_box(boxes: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(boxes)
    unique_boxes, offsets = np.unique(boxes[order], return_index=True)
    return unique_boxes, np.add.reduceat(sums.take(order, axis=1), offsets, axis=1)


def _merge_box_sums(one: BoxSums, other: BoxSums) -> BoxSums:
    common_folds = one.keys() & other.keys()
    return (
        one
        | other
        | {f: _sum_by_box(*map(np.hstack, zip(one[f], other[f]))) for f in common_folds}
    )

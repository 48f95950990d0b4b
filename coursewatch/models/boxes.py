"""Grow boosted trees from per-box aggregates, without rescanning the training data.

A few thresholds per feature partition the feature space into grid cells, or *boxes*. Each node of a
tree that splits on those thresholds is a union of boxes, so the gradient and Hessian sums per box
are enough to build a tree of any depth.
"""

from dataclasses import dataclass

import numpy as np

from coursewatch.models.trees import Trees

_MIN_SPLIT_GAIN = 1e-9


@dataclass(frozen=True)
class BoxGrid:
    """A grid whose ``cuts`` hold a row of ascending, inclusive upper bin edges per feature."""

    cuts: np.ndarray

    @classmethod
    def draw(
        cls, edges: list[np.ndarray], num_cuts: int, rng: np.random.Generator
    ) -> "BoxGrid":
        """Sample one bin edge per feature from each of ``num_cuts`` equal-sized strata."""
        quantiles = (
            np.arange(num_cuts) + rng.random((len(edges), num_cuts))
        ) / num_cuts
        return cls(
            np.array(
                [
                    values[(q * len(values)).astype(int)]
                    for values, q in zip(edges, quantiles)
                ]
            )
        )

    def boxes(self, points: np.ndarray) -> np.ndarray:
        bins = [cuts.searchsorted(values) for cuts, values in zip(self.cuts, points.T)]
        return np.ravel_multi_index(bins, self._shape())

    def grow(
        self,
        boxes: np.ndarray,
        sums: np.ndarray,
        max_depths: np.ndarray,
        learning_rates: np.ndarray,
        min_leaf: int,
        l2: float,
    ) -> tuple[Trees, np.ndarray]:
        """Grow one tree per model and return the trees with their output per box.

        Splits maximise second-order gain (Chen and Guestrin, 2016). ``sums`` holds the user counts,
        gradients and Hessians, each indexed by box and model.
        """
        bins = np.array(np.unravel_index(boxes, self._shape()))
        num_models = len(learning_rates)
        sums = sums.reshape(3, -1)
        outputs = np.zeros(len(boxes) * num_models)
        # Flat indices of the (box, model) pairs not yet in a leaf. Nodes are numbered per level.
        active = np.arange(len(outputs))
        nodes = active % num_models
        model_ids = np.arange(num_models)
        levels = []
        while num_nodes := len(model_ids):
            active_bins = bins.take(active // num_models, axis=1)
            active_sums = sums.take(active, axis=1)
            left_sums = self._sums_below(nodes, num_nodes, active_bins, active_sums)
            node_sums = left_sums[..., -1:]
            right_sums = node_sums - left_sums
            scores = [
                stats[1] ** 2 / (stats[2] + l2)
                for stats in (left_sums, right_sums, node_sums)
            ]
            meets_min_leaf = np.minimum(left_sums[0], right_sums[0]) >= min_leaf
            gains = ((scores[0] + scores[1] - scores[2]) * meets_min_leaf).reshape(
                num_nodes, -1
            )
            feature, cut = np.divmod(gains.argmax(axis=1), left_sums.shape[-1])
            is_split = (gains.max(axis=1) > _MIN_SPLIT_GAIN) & (
                len(levels) < max_depths[model_ids]
            )

            user_counts, gradient, hessian = node_sums[:, :, 0, 0]
            output = -learning_rates[model_ids] * gradient / (hessian + l2)
            first_child = 2 * (is_split.cumsum() - 1)
            left = (num_nodes - np.arange(num_nodes) + first_child) * is_split
            depth = np.full(num_nodes, len(levels))
            threshold = self.cuts[feature, cut * is_split]
            levels.append(
                Trees(
                    depth,
                    left,
                    left + is_split,
                    feature,
                    threshold,
                    user_counts,
                    output,
                )
            )

            outputs[active] = output[nodes]
            goes_right = active_bins[feature[nodes], np.arange(len(nodes))] > cut[nodes]
            still_active = is_split[nodes]
            active = active[still_active]
            nodes = (first_child[nodes] + goes_right)[still_active]
            model_ids = model_ids[is_split].repeat(2)
        return Trees.joined(levels), outputs.reshape(len(boxes), num_models)

    def _sums_below(
        self, nodes: np.ndarray, num_nodes: int, bins: np.ndarray, sums: np.ndarray
    ) -> np.ndarray:
        """Return cumulative sums by node, feature and bin. The last bin holds the node total."""
        num_bins = self._shape()[0]
        histograms = np.empty((len(sums), num_nodes, len(bins), num_bins))
        for feature, indices in enumerate(bins + nodes * num_bins):
            for hist, weights in zip(histograms, sums):
                hist[:, feature] = np.bincount(
                    indices, weights, num_nodes * num_bins
                ).reshape(num_nodes, num_bins)
        return histograms.cumsum(axis=-1)

    def _shape(self) -> list[int]:
        return [len(cuts) + 1 for cuts in self.cuts]

"""A k-d tree that partitions the feature space into *tiles* with roughly equal point counts.

The split thresholds come from a sample, as in range partitioning. They only determine which rows
are processed in the same task, and never affect the search results.
"""

import itertools
from collections.abc import Iterator

import numpy as np

# Either a leaf (the tile id) or an internal node: (axis, threshold, left subtree, right subtree).
Tiling = int | tuple

# A split is rejected if it leaves less than this fraction of the points on one side.
_MIN_SHARE = 1 / 16


def build_tiling(sample: np.ndarray, points_per_tile: int) -> Tiling:
    """Bisect the sample on its highest-variance axis until tiles hold about ``points_per_tile``."""
    tile_ids = itertools.count()

    def build_node(points: np.ndarray) -> Tiling:
        if len(points) > 1.5 * points_per_tile:
            for axis in np.argsort(-points.std(axis=0)):
                values, counts = np.unique(points[:, axis], return_counts=True)
                min_child_size = np.minimum(
                    counts.cumsum(), len(points) - counts.cumsum()
                )
                best_idx = min_child_size.argmax()
                if min_child_size[best_idx] >= max(
                    points_per_tile / 3, len(points) * _MIN_SHARE
                ):
                    threshold = (values[best_idx] + values[best_idx + 1]) / 2
                    is_left = points[:, axis] <= threshold
                    return (
                        int(axis),
                        float(threshold),
                        build_node(points[is_left]),
                        build_node(points[~is_left]),
                    )
        return next(tile_ids)

    return build_node(sample)


def find_tiles_within_radius(
    tiling: Tiling, points: np.ndarray, squared_radius: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return point indices and tile ids for the tiles containing or within radius of each point."""

    def traverse(
        node: Tiling, indices: np.ndarray, sq_dists: np.ndarray, in_node: np.ndarray
    ) -> Iterator:
        if isinstance(node, int):
            yield indices, np.full(len(indices), node)
            return
        axis, threshold, left, right = node
        offset = points[indices, axis] - threshold
        for child, crosses_split in ((left, offset > 0), (right, offset <= 0)):
            child_sq_dists = sq_dists.copy()
            child_sq_dists[crosses_split, axis] = offset[crosses_split] ** 2
            in_child = in_node & ~crosses_split
            in_range = in_child | (child_sq_dists.sum(axis=1) < squared_radius[indices])
            if in_range.any():
                yield from traverse(
                    child,
                    indices[in_range],
                    child_sq_dists[in_range],
                    in_child[in_range],
                )

    all_indices = np.arange(len(points))
    indices, tiles = zip(
        *traverse(tiling, all_indices, np.zeros(points.shape), all_indices >= 0)
    )
    return np.concatenate(indices), np.concatenate(tiles)


def assign_tiles(tiling: Tiling, points: np.ndarray) -> np.ndarray:
    """Return the id of the tile that contains each point."""
    indices, tiles = find_tiles_within_radius(tiling, points, np.zeros(len(points)))
    return tiles[np.argsort(indices)]

"""Distributed window functions, such as running sums and lead, for groups too large for one task.

A window over a whole group sorts that group in a single task. This module range-partitions the
rows into slices instead. Window functions run within each slice, and a summary with one row per
slice propagates values across slice boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from coursewatch.storage.scratch import materialize

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Ordering:
    """A sort order within groups, used to evaluate window functions across slices.

    Call :meth:`slice` once. The other methods take its result, or any DataFrame derived from it,
    and preserve ``SLICE_COLUMN`` so that they can be chained.

    Attributes:
        order: Sort columns. They must be unique within a group, so aggregate any ties first.
        by: Non-null grouping columns. If empty, all rows form one group.
    """

    order: Sequence[Column | str]
    by: Sequence[str] = ()

    def slice(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows into evenly sized slices, one per shuffle partition.

        Range boundaries are sampled, so the result is checkpointed to keep them stable across reads.
        """
        partitioned = df.repartitionByRange(*self.by, *self.order)
        sliced = materialize(partitioned.withColumn(SLICE_COLUMN, spark_partition_id()))
        return sliced.withMetadata(
            SLICE_COLUMN, {"count": sliced.rdd.getNumPartitions()}
        )

    def running_sums(self, sliced: DataFrame, **exprs: Column) -> DataFrame:
        """Add each expression's inclusive running sum, and its group total as ``<name>_total``."""
        preceding_slices = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        all_slices = self._across_slices().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        boundary_values = (
            sliced.groupBy(*self._keys())
            .agg(*(F.sum(expr).alias(name) for name, expr in exprs.items()))
            .select(
                *self._keys(),
                (count("*").over(all_slices) > 1).alias("_is_cut"),
                struct(
                    *(F.sum(n).over(preceding_slices).alias(n) for n in exprs)
                ).alias("_before"),
                struct(*(F.sum(n).over(all_slices).alias(n) for n in exprs)).alias(
                    "_group"
                ),
            )
            .filter("_is_cut")
        )
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        slice_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sums = {}
        for name, expr in exprs.items():
            sums[name] = F.sum(expr).over(running_window) + coalesce(
                f"_before.{name}", lit(0)
            )
            sums[f"{name}_total"] = coalesce(
                f"_group.{name}", F.sum(expr).over(slice_window)
            )
        return (
            self._carry(sliced, boundary_values)
            .withColumns(sums)
            .drop("_is_cut", "_before", "_group")
        )

    def numbered(self, sliced: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each group, and the group size as ``<name>_total``."""
        return self.running_sums(sliced, **{name: lit(1)})

    def previous_max(self, sliced: DataFrame, value: str, name: str) -> DataFrame:
        """Add the maximum of ``value`` over the group's strictly preceding rows, null if none."""
        preceding_slices = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        preceding_rows = self._within_slice().rowsBetween(Window.unboundedPreceding, -1)
        boundary_values = (
            sliced.groupBy(*self._keys())
            .agg(F.max(value).alias(value))
            .select(*self._keys(), F.max(value).over(preceding_slices).alias(name))
            .filter(col(name).isNotNull())
        )
        preceding_max = greatest(F.max(value).over(preceding_rows), col(name))
        return self._carry(sliced, boundary_values).withColumn(name, preceding_max)

    def next_value(self, sliced: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the next row's ``value``, which must be non-null; null on a group's last row."""
        boundary_values = (
            sliced.withColumn("_place", row_number().over(self._within_slice()))
            .filter(col("_place") == 1)
            .select(*self._keys(), lead(value).over(self._across_slices()).alias(name))
            .filter(col(name).isNotNull())
        )
        lead_value = coalesce(lead(value).over(self._within_slice()), col(name))
        return self._carry(sliced, boundary_values).withColumn(name, lead_value)

    def _carry(self, sliced: DataFrame, boundary_values: DataFrame) -> DataFrame:
        """Repartition to one task per slice and broadcast join the values from other slices.

        Only groups that span a slice boundary have such values. The broadcast therefore has at
        most two rows per slice regardless of row and group counts, and is empty for a single slice.
        """
        num_slices = sliced.schema[SLICE_COLUMN].metadata["count"]
        if num_slices > 1:
            sliced = sliced.repartitionById(num_slices, SLICE_COLUMN)
        else:
            boundary_values = boundary_values.limit(0)
        return sliced.join(broadcast(boundary_values), self._keys(), "left")

    def _keys(self) -> list[str]:
        return [*self.by, SLICE_COLUMN]

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self._keys()).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.by).orderBy(SLICE_COLUMN)

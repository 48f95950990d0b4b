"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from coursewatch.storage.scratch import materialize, materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the (``a``, ``b``) edges to ``root``, its component's smallest node.

    Root nodes are omitted. The edge count never grows, and the number of iterations is logarithmic
    in the longest path. High-degree nodes are handled by partial aggregation of the minimum, and
    both join inputs are materialized so that adaptive query execution can split skewed partitions.
    """
    node = col("node")
    neighbour = col("other")
    min_node = col("lowest")
    desc_edges = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("other")
    )
    for is_large_star in cycle([True, False]):
        desc_edges = materialize_to_parquet(
            desc_edges.filter(node != neighbour).distinct()
        )
        asc_edges = desc_edges.select(neighbour.alias("node"), node.alias("other"))
        node_stats = materialize(
            desc_edges.unionByName(asc_edges)
            .groupBy("node")
            .agg(
                F.min(least(node, neighbour)).alias("lowest"),
                count("*").alias("degree"),
            )
        )
        if node_stats.filter((min_node < node) & (col("degree") > 1)).isEmpty():
            return desc_edges.withColumnRenamed("other", "root")
        joined = (asc_edges if is_large_star else desc_edges).join(node_stats, "node")
        desc_edges = joined.select(
            when(neighbour == min_node, node).otherwise(neighbour).alias("node"),
            min_node.alias("other"),
        )

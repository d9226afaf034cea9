"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and even a chain of n nodes converges in roughly log n iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbcast.llm.skew import SaltedGroups
from ebbcast.sources.workspace import materialise


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    by_node = SaltedGroups(edges, "node", spread_by="other")
    source_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        by_node.with_totals(F.min("other").alias("least"))
        .select(source_node.alias("node"), F.col("least").alias("other"))
        .distinct()
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Compute the connected components of a two-column edge list, as (node, root) rows.

    The root is the smallest node in a component. Roots and isolated nodes get no row of their own.
    """
    node_cols = pairs.columns
    edges = pairs.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("other")
    )
    edges = materialise(edges.filter("node != other").distinct())
    while True:
        symmetric_edges = edges.union(edges.select("other", "node"))
        by_node = SaltedGroups(symmetric_edges, "node", spread_by="other")
        node_stats = by_node.agg(
            F.min("other").alias("least"), F.count("*").alias("degree")
        )
        if not node_stats.filter("least < node AND degree > 1").count():
            return edges.withColumnRenamed("other", "root")
        large_star = (
            by_node.join(node_stats)
            .filter("other > node")
            .select(
                F.col("other").alias("node"), F.least("node", "least").alias("other")
            )
        )
        edges = materialise(_small_star(large_star))

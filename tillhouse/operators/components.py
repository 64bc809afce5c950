"""Connected components by star contraction.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and each iteration roughly halves the length of long paths.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import Workspace, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    src, dst = edges.columns
    parent_edges = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    with Workspace(edges.sparkSession) as workspace:
        parent_edges = workspace.keep(parent_edges.where("node != root").distinct())
        while True:
            parent_edges = workspace.keep(_merge_roots(_compress_paths(parent_edges)))
            if parent_edges.where("moved").isEmpty():
                return materialize(parent_edges.drop("moved"))


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    joined = lookup(
        edges, _min_root_per_node(edges).withColumnRenamed("node", "root"), "root"
    )
    return joined.select(
        "node",
        F.coalesce("lowest", "root").alias("root"),
        F.isnotnull("lowest").alias("moved"),
    )


def _merge_roots(edges: DataFrame) -> DataFrame:
    """Keep each node's minimum root and reparent its other roots to that minimum."""
    is_extra_root = F.col("root") != F.col("lowest")
    node = F.when(is_extra_root, F.col("root")).otherwise(F.col("node"))
    return (
        lookup(edges, _min_root_per_node(edges), "node", "inner")
        .select(
            node.alias("node"),
            F.col("lowest").alias("root"),
            (F.col("moved") | is_extra_root).alias("moved"),
        )
        .groupBy("node", "root")
        .agg(F.bool_or("moved").alias("moved"))
    )

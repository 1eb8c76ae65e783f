"""Join-based connected components for graphs and components of any size."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from flatscope.operators.joins import lookup_join
from flatscope.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Edges point from the larger node to the smaller. Each iteration redirects a node's edge to its parent
    (its smallest neighbour) to its grandparent and moves its other edges to the parent. This pointer jumping
    halves chains and never increases the edge count. High-degree nodes appear only as hot keys in lookup
    joins, which split them to handle the skew.
    """
    edges = _orient_edges(edges, *edges.columns)
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("least")))
        grandparents = parents.select(
            F.col("node").alias("root"), F.col("least").alias("beyond")
        )
        joined_df = lookup_join(
            lookup_join(edges, parents, ["node"], "inner"), grandparents, ["root"]
        )
        is_parent_edge = F.col("root") == F.col("least")
        changes = Observation()
        joined_df = joined_df.observe(
            changes,
            F.count_if(~is_parent_edge | F.col("beyond").isNotNull()).alias("links"),
        )
        src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("least"))
        edges = _orient_edges(
            joined_df.select(src.alias("a"), F.coalesce("beyond", "root").alias("b")),
            "a",
            "b",
        )
        if edges.isEmpty() or not changes.get["links"]:
            return edges


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    oriented_edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    return materialize(oriented_edges.where(F.col("node") != F.col("root")).distinct())

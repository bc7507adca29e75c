"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.llm.documents import spread_join, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum, given edges from a ``node`` to a smaller ``root``.

    The minimum node of a component has no row. Edges are rewired by the two star operations of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so even a long chain
    converges in few iterations. A node's neighbours are only aggregated, never collected, and each
    iteration is materialized, so losing an executor recomputes at most one iteration.
    """
    while True:
        edges = stored(edges.select("node", "root").distinct(), "component-edges")
        if _is_star_forest(edges):
            return edges
        min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
        # Small-star: link each node and its other smaller neighbours to its minimum neighbour.
        small_star_edges = spread_join(edges, min_neighbours, "node").select(
            F.when(F.col("root") == F.col("smallest"), F.col("node"))
            .otherwise(F.col("root"))
            .alias("node"),
            F.col("smallest").alias("root"),
        )
        # Large-star: redirect each edge to the minimum neighbour of its root.
        edges = spread_join(
            small_star_edges,
            min_neighbours.withColumnRenamed("node", "root"),
            "root",
            "left",
        ).select("node", F.coalesce("smallest", "root").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("edges"), F.min("side").alias("side")
    )
    return degrees.filter("side = 0 AND edges > 1").count() == 0

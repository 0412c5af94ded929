"""Connected components by randomised contraction.

Each iteration ranks the nodes randomly, assigns every node to a nearby low-ranked node, and
rewrites the edges between the resulting groups. The graph shrinks by a constant fraction each time,
so even a long chain takes O(log n) iterations (see Bögeholz et al., "In-database connected
component analysis", 2020). Neighbours of high-degree nodes are only aggregated, never collected.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfdrift.operators.joins import null_safe_join
from shelfdrift.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` linked to another by an edge (``a``, ``b``)."""
    assignments = []
    edges = _normalize_edges(edges)
    while not assignments or not edges.isEmpty():
        groups = materialize(_assign_local_groups(edges, seed=len(assignments)))
        assignments.append(groups)
        for endpoint in "ab":
            edges = null_safe_join(
                edges.withColumnRenamed(endpoint, "node"), groups, ["node"]
            )
            edges = edges.drop("node").withColumnRenamed("component", endpoint)
        edges = _normalize_edges(edges)
    return reduce(_propagate_components, reversed(assignments))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.filter(F.col("a") != F.col("b")).distinct())


def _assign_local_groups(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node to the lower ranked of its min-rank neighbour and that node's own.

    The second hop collapses a star graph, the usual shape here, in a single iteration.
    """
    ranked_neighbour = F.struct(
        F.xxhash64("neighbour", F.lit(seed)).alias("rank"), "neighbour"
    )
    min_neighbours = (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(F.min(ranked_neighbour).alias("first_hop"))
    )
    hops = min_neighbours.withColumn("via", F.col("first_hop.neighbour"))
    return null_safe_join(
        hops, min_neighbours.toDF("via", "second_hop"), ["via"]
    ).select("node", F.least("first_hop", "second_hop")["neighbour"].alias("component"))


def _propagate_components(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Map the groups of an earlier iteration to their final components."""
    final_components = later.toDF("component", "final")
    return null_safe_join(earlier, final_components, ["component"], "left").select(
        "node", F.coalesce("final", "component").alias("component")
    )

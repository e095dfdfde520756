"""Connected components by alternating star contraction (Kiveris, Lattanzi, Mirrokni, Rastogi, Vassilvitskii, 2014).

Passing labels along edges needs as many passes as the longest chain has links; contraction needs about its
logarithm, and never has more edges than it began with. Neighbours are reduced with ``min`` and never gathered.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import checkpoint


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """One row per ``node`` that has an edge to another, with the least node of its ``component``."""
    downward = edges.selectExpr(
        f"greatest({left}, {right}) AS node", f"least({left}, {right}) AS component"
    )
    stars = checkpoint(downward.filter("node <> component"))
    while not _is_star_forest(stars):
        stars = checkpoint(_small_star(_large_star(stars)))
    return stars.union(stars.select("component", "component").distinct())


def _with_min_neighbour(edges: DataFrame, end: str) -> DataFrame:
    """Add the ``least`` node that one end of each edge points to.

    The join is on a struct, so that both sides get a shuffle of their own and a hub's partition can be split.
    """
    least = (
        edges.groupBy("node")
        .agg(F.min("component").alias("least"))
        .selectExpr("struct(node) AS end", "least")
    )
    return edges.withColumn("end", F.struct(F.col(end).alias("node"))).join(
        least, "end", "left"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    return _with_min_neighbour(edges, "component").selectExpr(
        "node", "coalesce(least, component) AS component"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    return (
        _with_min_neighbour(edges, "node")
        .selectExpr(
            "if(component = least, node, component) AS node", "least AS component"
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node that points to another has no further edge."""
    ends = edges.selectExpr("stack(2, node, true, component, false) AS (node, points)")
    return (
        ends.groupBy("node")
        .agg(F.expr("bool_or(points) AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )

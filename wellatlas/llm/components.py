"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of steps grows logarithmically with component size. Each step uses only min
aggregations with map-side combine and skew-safe joins, so a node's neighbours are never collected
in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellatlas.frames import stage
from wellatlas.operators.joins import lookup_join


def component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Edges are given as columns ``a`` and ``b``. Root nodes have no output row of their own.
    """
    edges = stage(
        input_edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").filter(
            "a != b"
        )
    )
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("edges")
    )
    return degrees.filter("is_leaf = 1 AND edges > 1").count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = lookup_join(
        edges,
        _min_neighbours(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined.selectExpr("node", "nvl(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()

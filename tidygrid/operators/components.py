"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
never increases the edge count, and converges in few iterations even for long chains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidygrid.operators.skew import skew_aware_join
from tidygrid.sources.scratch import Scratch


def connected_components(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (node, root) for undirected edges (a, b), where root is the component's smallest node.

    Roots and nodes that have only self-loops are omitted.
    """
    edges = scratch.keep(
        input_edges.where("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = scratch.keep(_small_star(_large_star(edges, scratch)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node has exactly one edge, to a root with no outgoing edges."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (end, points)")
    node_flags = endpoints.groupBy("end").agg(
        F.expr("any(points) AND count(*) > 1 AS tangled")
    )
    return node_flags.where("tangled").isEmpty()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Redirect every edge from its smaller endpoint to that endpoint's smallest neighbour."""
    # The root of a large component is a hot key.
    min_neighbours = scratch.keep(
        _get_min_neighbours(edges).withColumnRenamed("node", "root")
    )
    joined = skew_aware_join(edges, min_neighbours, ["root"], "left")
    return joined.selectExpr("node", "coalesce(smallest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    return (
        edges.join(_get_min_neighbours(edges), "node")
        .selectExpr("if(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )

"""Connected components of a graph given as a DataFrame of edges.

Uses randomized contraction, following Bögeholz, Brand and Todor, "In-database connected
component analysis" (2020). Each iteration removes a constant fraction of the nodes on average, so
a chain of any length needs a logarithmic number of iterations over a shrinking graph.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from hoplake.operators.hot_keys import find_hot_keys
from hoplake.operators.joins import join_lookup, join_salted
from hoplake.sources.scratch import materialize, materialize_and_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its ``component`` (minimum node) and component ``size``.

    ``edges`` has two columns of the same type. Direction, duplicates and self-loops are ignored.
    """
    graph, edge_count = materialize_and_count(_normalize_edges(edges))
    contractions = []
    while edge_count:
        parents = _choose_parents(graph, seed=len(contractions))
        contractions.append(
            (parents, find_hot_keys(parents, ["parent"], at_most=2 * edge_count))
        )
        graph, edge_count = materialize_and_count(_contract(graph, edge_count, parents))

    roots = graph.toDF("node", "root")
    for parents, hot_keys in reversed(contractions):
        parent_roots = join_salted(
            parents, roots.toDF("parent", "root"), ["parent"], "left", hot_keys
        )
        roots = parent_roots.select("node", coalesce("root", "parent").alias("root"))

    roots = materialize(roots)
    aggregates = F.min("node").alias("component"), count("*").alias("size")
    return join_lookup(roots, roots.groupBy("root").agg(*aggregates), ["root"]).drop(
        "root"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("a", "b").filter(col("a") != col("b"))
    endpoints = least("a", "b").alias("node"), greatest("a", "b").alias("neighbour")
    return non_loop_edges.select(*endpoints).distinct()


def _choose_parents(graph: DataFrame, seed: int) -> DataFrame:
    """Choose each node's ``parent``: the minimum of itself and its neighbours by seeded hash.

    Seed 0 uses the natural node order, so a star centred on its minimum node contracts in one step.
    """

    def sort_key(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col) if seed else col(node_col)

    min_endpoint = when(
        sort_key("node") <= sort_key("neighbour"), col("node")
    ).otherwise(col("neighbour"))
    candidates = graph.select(min_endpoint, explode(array("node", "neighbour"))).toDF(
        "first", "node"
    )
    return materialize(
        candidates.groupBy("node").agg(
            min_by("first", sort_key("first")).alias("parent")
        )
    )


def _contract(graph: DataFrame, edge_count: int, parents: DataFrame) -> DataFrame:
    """Contract the graph by replacing each edge endpoint with its parent."""
    edges = graph
    for endpoint in graph.columns:
        hot_keys = find_hot_keys(graph, [endpoint], at_most=edge_count)
        edges = join_salted(
            edges,
            parents.toDF(endpoint, f"{endpoint}_parent"),
            [endpoint],
            hot=hot_keys,
        )
    return _normalize_edges(edges.select("node_parent", "neighbour_parent"))

"""Iterative algorithms on undirected graphs, given as edge lists with columns ``a`` and ``b``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.arrays import explode_symmetric_pairs
from threadpulse.operators.joins import join_lookup, size_in_bytes
from threadpulse.operators.matrices import repeated_product
from threadpulse.operators.ordering import add_row_numbers
from threadpulse.session import iterate, materialize


def _to_bidirectional_edges(links: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand each undirected edge into two directed (``node``, ``neighbour``) rows."""
    return links.select(
        explode_symmetric_pairs("a", "b").alias("node", "neighbour"), *extra_cols
    )


def page_rank(links: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Run weighted PageRank for ``iterations`` steps; return ``node``, ``n_links`` and ``rank``.

    The edges are cached as matrix tiles, so only the ranks are shuffled between executors in each
    iteration. Nodes are mapped to integer indices during the computation.
    """
    edges = _to_bidirectional_edges(materialize(links), "weight")
    degree_aggs = F.count("*").alias("n_links"), F.sum("weight").alias("strength")
    nodes = add_row_numbers(edges.groupBy("node").agg(*degree_aggs), ["node"], "number")
    n_nodes, n_edges = nodes.agg(F.count("*"), F.sum("n_links")).first()
    sources = nodes.select("node", "strength", F.col("number").alias("column"))
    targets = nodes.select("node", "number").toDF("neighbour", "row")
    lookup_bytes = size_in_bytes(sources)
    uniform_rank = 1 / max(n_nodes, 1)
    edges = join_lookup(edges, sources, ["node"], size=lookup_bytes)
    edges = join_lookup(edges, targets, ["neighbour"], size=lookup_bytes)
    transition_matrix = edges.withColumn("weight", F.col("weight") / F.col("strength"))
    rank = F.col("vector")[0]

    def update_ranks(ranks: DataFrame) -> DataFrame:
        damped_rank = (1 - damping) * uniform_rank + damping * rank
        return multiply(ranks).withColumn("vector", F.array(damped_rank))

    with repeated_product(transition_matrix, n_edges or 0, width=1) as multiply:
        ranks = nodes.select("number", F.array(F.lit(uniform_rank)).alias("vector"))
        ranks = iterate(ranks, update_ranks, iterations)
    return nodes.join(ranks.hint("merge"), "number").select(
        "node", "n_links", rank.alias("rank")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``component``, labelled by its minimum node.

    Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014) until every
    component is a star. Long paths halve in each iteration, and the edge count never increases.
    """
    links = materialize(
        links.filter(F.col("a") != F.col("b")).select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
    )
    while not _is_star_forest(links):
        links = materialize(_large_star(links))
        links = materialize(_small_star(links))
    node = F.explode(F.array("a", "b")).alias("node")
    return links.select(node, F.col("a").alias("component")).distinct()


def _with_min_neighbour(links: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``least``, the minimum of the endpoint's smaller neighbours, or null if it has none."""
    # These pairs are a subset of the edges, so the edge list's size is an upper bound on theirs.
    min_neighbours = links.groupBy("b").agg(F.min("a")).toDF(endpoint_col, "least")
    return join_lookup(
        links, min_neighbours, [endpoint_col], "left", size_in_bytes(links)
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    links_with_min = _with_min_neighbour(links, "a")
    return links_with_min.select(F.coalesce("least", "a").alias("a"), "b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    other_endpoint = F.when(F.col("a") == F.col("least"), F.col("b")).otherwise(
        F.col("a")
    )
    links_with_min = _with_min_neighbour(links, "b")
    return links_with_min.select(
        F.col("least").alias("a"), other_endpoint.alias("b")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    return (
        _to_bidirectional_edges(links)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
        .filter((F.col("least") < F.col("node")) & (F.col("degree") > 1))
        .isEmpty()
    )

"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.steps import written


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (columns ``a``, ``b``).

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Both keep
    components whole and never add edges, and every component ends as a star
    around its smallest node after a number of rounds that grows with the
    logarithm of its size. Only minima per node are shuffled, so a node with
    very many neighbours is aggregated before it moves.

    Returns ``node``, ``component`` for every node that has an edge to another
    node. Null ends and loops are ignored; an empty table gives an empty one.
    """
    current = written(_oriented(edges), "components")
    state = _state(current)
    while state[0]:
        current = written(_small_star(_large_star(current)), "components")
        last, state = state, _state(current)
        if state == last:
            break
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _oriented(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger to the smaller node."""
    return (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where("a != b").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a"), F.least("a", "low").alias("low"))
    return _oriented(both.where("b > a").join(lowest, "a").select(
        F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _oriented(moved.union(lowest))


def _state(edges: DataFrame) -> tuple:
    """Size and order-free checksum of an edge table."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

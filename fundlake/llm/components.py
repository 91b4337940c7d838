"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.runtime import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has columns ``a`` and ``b`` in any order. Returns ``(id,
    component_id)`` for every id in a link. Each round points the larger and
    then the smaller neighbours of every node at its smallest one, which at
    least halves long chains; each round's links are written to shared storage,
    and the work ends when no link changes. No node's neighbours are ever
    collected: they meet their minimum in a join.
    """
    edges = materialize(_directed(links))
    state = _fingerprint(edges)
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        after = _fingerprint(edges)
        if after == state:
            break
        state = after
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component_id"))
    return members.union(roots).distinct()


def _directed(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller id."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b"), F.col("a")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _directed(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _directed(moved.union(least.select("a", F.col("m").alias("b"))))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())

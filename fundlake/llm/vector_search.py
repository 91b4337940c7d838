"""Approximate nearest neighbours over balanced posting lists.

Vectors are kept in posting lists around centroids; a vector near a boundary is
replicated to every list whose centroid is nearly as close as its nearest one.
Centroids fit in memory and are searched over a neighbour graph. A query reads
the lists whose centroid distance stays within a ratio of the nearest one, so
easy queries read few lists and hard ones more, and the vectors read are
ranked by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.runtime import materialize

# Vectors (or queries) that meet in one task; larger groups of lists are split.
BLOCK = 4096
# Distances to centroids held at a time.
DISTANCES = 1 << 22
# Centroids followed beyond those asked for, as the way to the nearest may lead over others.
SEARCH_MARGIN = 48


@dataclass
class CentroidGraph:
    """Unit centroids and, for each, its nearest other centroids."""

    centroids: np.ndarray
    neighbours: np.ndarray

    def nearest(self, vectors: np.ndarray, ratio: float, most: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search for up to ``most`` lists of each unit vector.

        Returns (row of the vector, list) for the lists whose distance is at
        most ``ratio`` times that of the nearest found, and for the ``least``
        nearest ones in any case. The search starts at
        evenly spaced centroids, about as many as the root of their number
        allows, and follows the neighbours of those within the ratio until no
        better one turns up. So it stays near vectors that lie in a cluster.
        """
        n, lists = len(vectors), len(self.centroids)
        width = min(lists, most + SEARCH_MARGIN)
        distance = np.full((n, lists), np.inf, np.float32)
        entries = np.arange(0, lists, max(1, int(lists**0.5 / 4)))
        frontier = np.broadcast_to(entries, (n, len(entries)))
        expanded = np.zeros((n, lists), bool)
        row = np.arange(n)[:, None]
        while frontier.size:
            # Distances only for the centroids that the frontier reaches.
            reached = np.zeros((n, lists), bool)
            reached[row, frontier] = True
            a, b = np.nonzero(reached & np.isinf(distance))
            for first in range(0, len(a), 1 << 18):
                part = slice(first, first + (1 << 18))
                cosine = np.einsum("ij,ij->i", vectors[a[part]], self.centroids[b[part]])
                distance[a[part], b[part]] = np.sqrt(np.maximum(2 - 2 * cosine, 0))
            best = np.argpartition(distance, width - 1, axis=1)[:, :width]
            near = distance[row, best]
            within = near <= np.maximum(ratio * near.min(axis=1, keepdims=True), np.sort(near, axis=1)[:, [min(least, width) - 1]]) + 1e-6
            fresh = ~expanded[row, best] & within
            if not fresh.any():
                break
            expanded[row, best] |= fresh
            # A centroid that is not to be followed stands for itself, which costs nothing.
            onward = np.where(fresh[:, :, None], self.neighbours[best], best[:, :, None])
            frontier = onward.reshape(n, -1)
        order = np.argsort(distance, axis=1, kind="stable")[:, :most]
        found = np.take_along_axis(distance, order, axis=1)
        a, b = np.nonzero((found <= ratio * found[:, :1] + 1e-6) | (np.arange(found.shape[1]) < least))
        return a, order[a, b]


def _per_block(vectors: np.ndarray, centroids: np.ndarray, pick: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """What ``pick`` makes of the cosines of all vectors to all centroids, which are never held at once."""
    step = max(1, DISTANCES // len(centroids))
    return np.concatenate([pick(vectors[first : first + step] @ centroids.T) for first in range(0, len(vectors), step)])


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 5, degree: int = 16, seed: int = 11) -> CentroidGraph:
    """Balanced centroids of unit vectors: halve the largest part until there are enough.

    Each cut is at the median along the direction between two far members, so
    parts stay equal in size; a few k-means rounds then settle the centroids.
    """
    rng = np.random.default_rng(seed)
    parts = [np.arange(len(sample))]
    while len(parts) < min(lists, len(sample)):
        parts.sort(key=len)
        part = parts.pop()
        members = sample[part]
        one = members[np.argmin(members @ members[rng.integers(len(part))])]
        other = members[np.argmin(members @ one)]
        order = np.argsort(members @ (one - other), kind="stable")
        parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
    centroids = np.stack([sample[part].mean(axis=0) for part in parts])
    for _ in range(rounds):
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
        own = _per_block(sample, centroids, lambda cosine: np.argmax(cosine, axis=1))
        total = np.zeros_like(centroids)
        np.add.at(total, own, sample)
        used = np.bincount(own, minlength=len(parts)) > 0
        centroids[used] = total[used]
    centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    # The copy lets go of the rest of the order.
    near = _per_block(centroids, centroids, lambda cosine: np.argsort(-cosine, axis=1, kind="stable")[:, 1 : degree + 1].copy())
    return CentroidGraph(centroids.astype(np.float32), near)


def usable(vector: str) -> Column:
    """Whether a vector has a direction: no null or non-finite part, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pd.Series, parts: int | None = None) -> np.ndarray:
    """Unit vectors in double precision, shorter ones filled up with zeros.

    ``parts`` sets the columns returned. Scaling by the largest part first
    avoids overflow.
    """
    x = np.zeros((len(vectors), max(parts or 0, vectors.map(len).max())))
    for row, vector in zip(x, vectors):
        row[: len(vector)] = vector
    x /= np.abs(x).max(axis=1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return x[:, :parts]


def draw_vectors(rows: DataFrame, wanted: int, others: int) -> pd.Series:
    """The first ``wanted`` vectors by a hash of their id, those of queries last.

    ``others`` is the number of rows that are no queries. Where they are more
    than enough, only rows with a small hash are sorted, so neither one task
    nor the driver receives much more than the rows drawn.
    """
    share = 1.1 * (wanted + 1000) / max(others, 1)
    if share < 1:
        few = ~F.col("is_query") & (F.xxhash64("id") < int(share * 2**64) - 2**63)
        rows = rows.where(few).dropDuplicates(["id", "vector"])
    return rows.orderBy("is_query", F.xxhash64("id"), "id").select("vector").limit(wanted).toArrow()["vector"].to_pandas()


def _listed(rows: DataFrame, graph: CentroidGraph, group: int, ratio: float, most: int, least: int = 1) -> DataFrame:
    """Each (id, vector) row once for every group of lists it belongs to or searches, with those lists."""
    lists, parts = graph.centroids.shape
    at_once = max(1, DISTANCES // (lists * (1 + graph.neighbours.shape[1])))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), at_once):
                part = batch.iloc[first : first + at_once]
                row, chosen = graph.nearest(_matrix(part["vector"], parts).astype(np.float32), ratio, most, least)
                order = np.lexsort((chosen, row))
                row, chosen = row[order], chosen[order]
                starts = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(chosen // group) != 0)))
                out = part.iloc[row[starts]].assign(group=chosen[starts] // group)
                out["lists"] = np.split(chosen.astype(np.int32), starts[1:])
                yield out

    return rows.mapInPandas(assign, "id long, vector array<double>, group int, lists array<int>")


def _members(rows: pd.DataFrame) -> dict[int, np.ndarray]:
    """Row numbers by list."""
    lists = np.concatenate(rows["lists"].to_numpy())
    order = np.argsort(lists, kind="stable")
    row = np.repeat(np.arange(len(rows)), rows["lists"].map(len))[order]
    found, starts = np.unique(lists[order], return_index=True)
    return dict(zip(found.tolist(), np.split(row, starts[1:])))


def _first(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best distinct candidates of each query."""
    found = found.sort_values(["query_id", "score", "id"], ascending=[True, False, True]).drop_duplicates(["query_id", "id"])
    return found[found.groupby("query_id").cumcount() < k]


def _best(queries: tuple[np.ndarray, np.ndarray], candidates: tuple[np.ndarray, np.ndarray], k: int) -> pd.DataFrame:
    """The ``k`` nearest candidates of each query; each side is (ids, unit vectors)."""
    (own, y), (ids, x) = queries, candidates
    cosine = y @ x.T
    cosine[own[:, None] == ids] = -np.inf
    place = min(k, len(x)) - 1
    least = -np.partition(-cosine, place, axis=1)[:, place]
    # Rounding may part equal vectors: rank all near the last place by one exact sum each.
    a, b = np.nonzero((cosine >= least[:, None] - 1e-9) & np.isfinite(cosine))
    return _first(pd.DataFrame({"query_id": own[a], "id": ids[b], "score": (y[a] * x[b]).sum(axis=1)}), k)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 5,
    density: float = 4.0,
    sample_per_list: int = 20,
    replicas: tuple[float, int] = (1.05, 4),
    probes: tuple[float, float] = (1.75, 1.25),
) -> DataFrame:
    """The ``k`` nearest other vectors of each query by cosine, nearest first.

    Returns ``(query_id, rank, id, score)``; ties go to the smaller id. All
    usable vectors are indexed; only the centroids are fitted on a sample, of
    at most ``sample_per_list`` vectors a list. The number of lists is
    ``density`` times the root of the number of vectors, so lists and their
    centroids grow alike. ``replicas`` holds the largest distance ratio and
    number of lists for storing. ``probes`` holds the largest ratio for
    searching, and how many lists a search may read for each list to the power
    of 0.8: the share read falls as the table grows. Queries in a cluster read
    few lists, only those among scattered vectors read all they may.

    Vectors that are null, zero or not finite take no part; one shorter than
    others counts as ending in zeros. Rows that repeat an id and vector count
    once. Fewer than ``k`` candidates give fewer rows.
    """
    rows = vectors.where(usable(vector_col) & F.col(id_col).isNotNull())
    rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    total, others = rows.agg(F.count("*"), F.count_if(~F.col("is_query"))).first()
    if not total:
        return rows.selectExpr("id AS query_id", "1 AS `rank`", "id", "0D AS score").limit(0)
    lists = int(np.ceil(density * total**0.5))
    # Queries come last: one that helped to place a centroid lies so close to it that the ratio keeps other lists out.
    drawn = draw_vectors(rows, sample_per_list * lists, others)
    parts = drawn.map(len)
    graph = fit_centroids(_matrix(drawn[parts == parts.mode()[0]]), lists)
    del drawn

    # Lists are grouped until a group holds about a block of vectors; a query is sent once to each group.
    group = int(np.ceil(BLOCK * lists / (replicas[1] * total)))
    stored = materialize(_listed(rows.select("id", "vector"), graph, group, *replicas))
    most_probed = max(3 * k + 1, int(np.ceil(probes[1] * lists**0.8)))
    # A query may lie right on a centroid, where no ratio lets other lists in.
    queries = rows.where("is_query").select("id", "vector")
    asked = materialize(_listed(queries, graph, group, probes[0], most_probed, least=3 * k + 1))
    # A group with many vectors or queries is split into blocks; each query block meets each vector block.
    blocks = {}
    for name, side in (("stored", stored), ("asked", asked)):
        blocks[name] = side.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(f"{name}_blocks"))
    split = F.broadcast(blocks["stored"].join(blocks["asked"], "group"))  # one row per group of lists

    def spread(side: DataFrame, own: str, other: str) -> DataFrame:
        side = side.join(split, "group").withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")).cast("int"))
        side = side.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)))
        return side.select("id", "vector", "lists", "group", "stored", "asked")

    keys = ["group", "stored", "asked"]

    def rank(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "id": [], "score": []})]
        if len(candidates) and len(queries):
            longest = max(candidates["vector"].map(len).max(), queries["vector"].map(len).max())
            x, ids = _matrix(candidates["vector"], longest), candidates["id"].to_numpy()
            y, own = _matrix(queries["vector"], longest), queries["id"].to_numpy()
            asking = _members(queries)
            for number, member in _members(candidates).items():
                row = asking.get(number, np.empty(0, int))
                for first in range(0, len(row), 256):
                    part = row[first : first + 256]
                    found.append(_best((own[part], y[part]), (ids[member], x[member]), k))
        return _first(pd.concat(found[1:] or found), k)

    near = (
        spread(stored, "stored", "asked").groupBy(*keys)
        .cogroup(spread(asked, "asked", "stored").groupBy(*keys))
        .applyInPandas(rank, "query_id long, id long, score double")
        .groupBy("query_id", "id").agg(F.max("score").alias("score"))
    )
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return near.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")

"""Shards of near-equal bytes by Karmarkar-Karp differencing.

Rows with equal texts are indivisible. A partial partition spreads some of the
groups over all shards; combining repeatedly takes the two partial partitions
with the largest spread and adds them in opposite order, so that large parts
meet small ones. Tasks combine bounded blocks of groups, and the resulting
partial partitions are combined the same way until one is left, which fixes
every group's shard.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.runtime import materialize

# Partial partitions combined in one task, and rows numbered in one task.
BLOCK = 20_000


def combine(partial: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combine partial partitions, given as bytes per part: (n, shards).

    Returns the final part of each part of each partial partition, and the
    bytes of the final parts. Ties go to the partition made first.
    """
    n, shards = partial.shape
    nodes, children, orders = list(partial), [], []
    heap = [(int(p.min()) - int(p.max()), i) for i, p in enumerate(nodes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        up, down = np.argsort(nodes[a], kind="stable"), np.argsort(-nodes[b], kind="stable")
        total = nodes[a][up] + nodes[b][down]
        nodes[a] = nodes[b] = None
        children.append((a, b))
        orders.append((up, down))
        heapq.heappush(heap, (int(total.min()) - int(total.max()), len(nodes)))
        nodes.append(total)
    final = np.empty((len(nodes), shards), np.int32)
    final[-1] = np.arange(shards)
    for i in range(len(children) - 1, -1, -1):
        for child, order in zip(children[i], orders[i]):
            final[child, order] = final[n + i]
    return final[:n], nodes[-1]


def _combined(parts: DataFrame, shards: int) -> DataFrame:
    """Combine each block's partial partitions, given as rows (block, item, part, bytes).

    Adds ``place``, the part of the block's combined partition that the row joins.
    """

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["item", "part"], ignore_index=True)
        item = (rows["item"] != rows["item"].shift()).cumsum().to_numpy() - 1
        partial = np.zeros((item[-1] + 1, shards), np.int64)
        partial[item, rows["part"]] = rows["bytes"]
        final, _ = combine(partial)
        return rows.assign(place=final[item, rows["part"]])

    schema = "block string, item string, part int, bytes long, place int"
    return parts.select("block", "item", "part", "bytes").groupBy("block").applyInPandas(place, schema)


def assign_parts(groups: DataFrame, shards: int) -> DataFrame:
    """The shard of each group, for rows (item, bytes): (item, shard)."""

    def blocked(parts: DataFrame, items: int) -> DataFrame:
        blocks = -(-items // BLOCK)
        return parts.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(max(blocks, 1))).cast("string"))

    items = groups.count()
    placed = materialize(_combined(blocked(groups.withColumn("part", F.lit(0)), items), shards))
    result = placed.select("item", "block", F.col("place").alias("shard"))
    items = -(-items // BLOCK)
    while items > 1:
        parts = placed.groupBy(F.col("block").alias("item"), F.col("place").alias("part")).agg(F.sum("bytes").alias("bytes"))
        placed = materialize(_combined(blocked(parts, items), shards))
        above = placed.select(
            F.col("item").alias("block"), F.col("part").alias("shard"), F.col("block").alias("outer"), "place"
        )
        result = result.join(above, ["block", "shard"]).select(
            "item", F.col("outer").alias("block"), F.col("place").alias("shard")
        )
        items = -(-items // BLOCK)
    return result.select("item", "shard")


def text_size(text: str) -> Column:
    """UTF-8 bytes of a text and one more for its end; a null text has only the end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def shard_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 16) -> DataFrame:
    """Put all rows into shards of near-equal bytes, equal texts together.

    Returns ``(<id_col>, size, text_crc32, shard, slot)``, one row per input
    row; slots count each shard's rows from 0 without gaps. Null and empty
    texts are equal. A text whose copies outweigh a fair share fills one shard
    above it. An empty table gives no rows.
    """
    content = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            text_size(text_col).alias("size"),
            F.crc32(content).alias("text_crc32"),
            F.sha2(content, 256).alias("item"),
        )
    )
    groups = rows.groupBy("item").agg(F.sum("size").alias("bytes"))
    placed = rows.join(assign_parts(groups, shards), "item")

    # Slots: number rows within bounded ranges, then add the rows of the ranges before.
    ranges = rows.count() // (BLOCK * shards) + 1
    placed = materialize(placed.withColumn("range", F.pmod(F.xxhash64("id", "item"), F.lit(ranges))).drop("item"))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "range").count()
    offsets = offsets.select("shard", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "range").orderBy("id", "text_crc32")) - 1
    return placed.withColumn("within", within).join(offsets, ["shard", "range"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("offset") + F.col("within")).alias("slot")
    )

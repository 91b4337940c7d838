"""Exact deduplication that holds when one text makes up much of the corpus.

Copies are combined in three steps: within each task, then per salt (a group
of tasks), then globally, so a text repeated a billion times reaches the last
step as at most ``SALTS`` rows. Each step groups by the digest and the full
text, so texts that merely share a digest never merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.runtime import materialize

SALTS = 16


def normalized(text: str) -> Column:
    """The text with each run of white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=sha256) -> DataFrame:
    """Assign every row to the group of rows with the same normalised text.

    Returns ``(<id_col>, digest, keep_id, group_size)``, one row per input
    row. ``keep_id`` is the smallest id of the group (null if none has an id)
    and ``group_size`` counts rows, repeated ones included. Other columns of
    ``docs`` are ignored, whatever their names. An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), normalized(text_col).alias("content"))
    rows = rows.withColumn("digest", digest(F.col("content")))

    def merged(part: DataFrame) -> DataFrame:
        salted = (
            part.withColumn("salt", F.spark_partition_id() % SALTS)
            .groupBy("digest", "content", "salt")
            .agg(F.min("id").alias("id"), F.count("*").alias("n"))
        )
        return salted.groupBy("digest", "content").agg(
            F.min("id").alias("keep_id"), F.sum("n").alias("group_size")
        )

    groups = materialize(merged(rows).drop("content"))
    shared = groups.groupBy("digest").count().where("count > 1").select("digest")
    result = rows.drop("content").join(groups, "digest")
    if not shared.isEmpty():
        # Different texts with one digest: tell their rows apart by the text itself.
        shared = materialize(shared)
        clashing = rows.join(shared, "digest", "left_semi")
        apart = clashing.join(merged(clashing), ["digest", "content"]).drop("content")
        result = result.join(shared, "digest", "left_anti").unionByName(apart)
    return result.select(F.col("id").alias(id_col), "digest", "keep_id", "group_size")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one row per normalised text, that with the smallest id, with all its columns.

    Of rows that repeat both id and text, one stays.
    """
    groups = duplicate_groups(docs, id_col, text_col).where(F.col("keep_id").eqNullSafe(F.col(id_col)))
    kept = groups.select(F.col(id_col).alias("kept_id"), F.col("digest").alias("kept_digest")).distinct()
    rows = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"), sha256(normalized(text_col)).alias("digest")
    )
    same = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest"))
    one = F.row_number().over(Window.partitionBy("id", "digest").orderBy("id"))
    return rows.join(kept, same, "left_semi").withColumn("copy", one).where("copy = 1").select("row.*")

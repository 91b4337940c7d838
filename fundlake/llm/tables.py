"""Reading the corpus tables and drawing bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.runtime import materialize

# Bounds of a training sample, which is read on the driver: bytes of text for each label value, and of one text.
SAMPLE_BYTES = 8 << 20
LONGEST_TEXT = 1 << 18


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out(doc_id: Column) -> Column:
    """A third of the documents, never used for training; rows without an id are not among them."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most: dict[int, int]) -> DataFrame:
    """Labelled training texts, (text, label), at most ``most[value]`` for each label value.

    Documents are drawn by a hash of their id, so reruns agree. Texts of more
    than 256 KB are left out, as are those beyond 8 MB for a label value.
    Rows that repeat an id and text count once; other texts of one id are
    drawn like documents of their own, within the same bounds. Held-out
    documents, null ids and null labels are never drawn.
    """
    rows = labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label")).distinct()
    rows = rows.where(~held_out(F.col("doc_id")))

    def first(part: DataFrame, *order: str | Column) -> DataFrame:
        """The bounded number of rows of each label value that come first."""
        drawn = None
        for value, bound in most.items():
            top = part.where(F.col("label") == value).orderBy(*order).limit(bound)
            drawn = top if drawn is None else drawn.union(top)
        return drawn

    drawn = first(rows, F.xxhash64("doc_id"), "doc_id")
    found = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    found = found.select("text", "label", size.alias("size"), F.xxhash64("doc_id", "text").alias("draw"))
    found = materialize(found.where(size <= LONGEST_TEXT))
    few = first(found.select("label", "draw", "size").distinct(), "draw")
    so_far = F.sum("size").over(Window.partitionBy("label").orderBy("draw", "size"))
    few = few.withColumn("so_far", so_far).where(F.col("so_far") <= SAMPLE_BYTES)
    chosen = found.join(F.broadcast(few.select("label", "draw")), ["label", "draw"], "left_semi")
    return chosen.dropDuplicates(["label", "draw"]).select("text", "label")

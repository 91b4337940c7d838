"""Line deduplication: lines that many documents share stay in one of them.

Only hashes of long lines are sorted, never texts. They are range-partitioned
by hash and document, so that the copies of a line lie next to each other, the
largest document first, and a line found in a third of all documents is spread
over many tasks. One pass over that order finds each document's first copy.
What comes out is a bitmap of the kept lines of each changed document, stored
as runs, which is applied where the text is read.

Everything is a DataFrame or column expression.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.joins import join_small
from fundlake.runtime import materialize

_SPACES = " \t\n\x0b\x0c\r"


def split_lines(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without white space at its ends, A to Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(_SPACES)), string.ascii_uppercase, string.ascii_lowercase)


def _version(text: Column) -> Column:
    """Tells rows with one id and different texts apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def keep_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Bitmaps of the lines that stay, for each document that loses any.

    A line of at least ``min_chars`` code points whose key is found in at least
    ``min_docs`` documents stays only in the largest of their ids. Returns
    ``(id, version, keep)``; ``keep`` holds the runs of kept lines as ``start``
    (from 0) and ``length``. Rows with one id are one document; rows without an
    id are one too, the smallest.
    """
    text = F.col(text_col)
    lines = docs.select(F.col(id_col).alias("id"), _version(text).alias("version"), split_lines(text).alias("lines"))
    lines = lines.select("id", "version", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("position", "line"))
    key = line_key(F.col("line"))
    # Two hashes with different seeds: 128 bits.
    hashes = [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit("line"), key).alias("h2")]
    lines = materialize(lines.where(F.length(key) >= min_chars).select("id", "version", "n_lines", "position", *hashes))

    ordered = lines.repartitionByRange("h1", "h2", F.desc("id")).sortWithinPartitions(
        "h1", "h2", F.desc("id"), "version", "position"
    )
    within = Window.partitionBy("h1", "h2", "id").orderBy("version", "position")
    copies = materialize(ordered.withColumn("first", F.row_number().over(within) == 1))
    found = copies.where("first").groupBy("h1", "h2").agg(F.count("*").alias("n_docs"), F.max("id").alias("keeper"))
    shared = materialize(found.where(F.col("n_docs") >= min_docs).select("h1", "h2", "keeper"))

    dropped = join_small(copies, shared, ["h1", "h2"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
    gone = dropped.groupBy("id", "version").agg(
        F.max("n_lines").alias("n_lines"), F.array_sort(F.collect_set("position")).alias("gone")
    )
    # Kept lines lie between one dropped line and the next.
    edges = gone.select("id", "version", F.concat(F.array(F.lit(-1)), "gone", F.array("n_lines")).alias("edges"))
    runs = F.zip_with(
        F.slice("edges", 1, F.size("edges") - 1),
        F.slice("edges", 2, F.size("edges") - 1),
        lambda a, b: F.struct((a + 1).alias("start"), (b - a - 1).alias("length")),
    )
    return edges.select("id", "version", F.filter(runs, lambda r: r["length"] > 0).alias("keep"))


def kept_lines(lines: Column, keep: Column) -> Column:
    """The lines that a bitmap keeps."""
    # Bound to a variable, the lines are made once, not once per run.
    of_runs = F.transform(
        F.array(lines), lambda all_lines: F.transform(keep, lambda r: F.slice(all_lines, r["start"] + 1, r["length"]))
    )
    return F.flatten(of_runs[0])


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Documents without the lines that they share with a larger id; see :func:`keep_bitmaps`.

    Returns one row per row of ``docs``: the id, the text, ``n_lines`` (before
    dropping) and ``n_dropped``. A null text becomes an empty one. An empty
    table gives no rows. Other columns are ignored, whatever their names.
    """
    bitmaps = keep_bitmaps(docs, id_col, text_col, min_chars, min_docs).select(
        F.col("id").alias("of_id"), F.col("version").alias("of_version"), "keep"
    )
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), _version(text).alias("version"))
    same = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version"))
    joined = rows.join(bitmaps, same, "left")
    lines = split_lines(F.col("text"))
    kept = F.when(F.col("keep").isNull(), lines).otherwise(kept_lines(lines, F.col("keep")))
    counted = joined.select("id", kept.alias("kept"), F.size(lines).cast("long").alias("n_lines"))
    return counted.select(
        F.col("id").alias(id_col),
        F.array_join("kept", "\n").alias("text"),
        "n_lines",
        (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
    )

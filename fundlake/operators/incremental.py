"""Incremental maintenance of the cleaned NAV table.

The stored table keeps, beside ``(amfi_code, nav_date, nav)``, the date and
load time of the observation each row's price comes from. It is partitioned
by calendar year and by a hash bucket of the fund code. A batch of newly
loaded raw rows re-decides winners only for the funds it touches, from the
year of each fund's first new price on, and only the partitions in which a
price changed are written again (dynamic partition overwrite). A day's new
prices therefore cost one year of the store, however long the history. The
result equals cleaning all raw rows from scratch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.operators.cleaning import dedup_keep_last, fill_calendar, nav_winners
from fundlake.operators.joins import join_small
from fundlake.runtime import materialize

# Raw rows behind one bucket; a year of a bucket is written by one task.
ROWS_PER_BUCKET = 20_000_000
PARTITIONS = ("year", "bucket")
SCHEMA = (
    "amfi_code bigint, nav_date date, nav double, price_date date, price_loaded_at timestamp, year int, bucket int"
)


def bucket_count(rows: int) -> int:
    """Buckets for a store built from ``rows`` raw rows; a store keeps its count for life."""
    return rows // ROWS_PER_BUCKET + 1


def _placed(filled: DataFrame, buckets: int, *others: str | Column) -> DataFrame:
    return filled.select(
        "amfi_code",
        "nav_date",
        "nav",
        "price_date",
        F.col("ingested_at").alias("price_loaded_at"),
        F.year("nav_date").alias("year"),
        F.pmod(F.xxhash64("amfi_code"), F.lit(buckets)).cast("int").alias("bucket"),
        *others,
    )


def nav_state(raw: DataFrame, buckets: int) -> DataFrame:
    """Cleaned NAV with the observation behind each price, ready to store."""
    filled = fill_calendar(nav_winners(raw), carry=("nav", "ingested_at"))
    return _placed(filled.withColumnRenamed("_obs_day", "price_date"), buckets)


def merge_nav_batch(stored: DataFrame, batch_raw: DataFrame, buckets: int) -> DataFrame:
    """All rows of every partition in which the batch changes a price.

    Each fund of the batch is filled again from the start of the year of its
    first new price, beginning with the stored row before it, which carries
    an older price over. Winners are decided by load time, then price.
    """
    batch = materialize(nav_winners(batch_raw))
    starts = batch.groupBy(F.col("amfi_code").alias("fund")).agg(F.trunc(F.min("nav_date"), "year").alias("start"))
    starts = materialize(starts)
    of_fund = F.col("amfi_code").eqNullSafe(F.col("fund"))
    own = join_small(stored, starts, of_fund)

    row = F.struct("nav_date", "nav", F.col("price_loaded_at").alias("ingested_at"), "price_date")
    before = own.where(F.col("nav_date") < F.col("start")).groupBy("amfi_code").agg(F.max(row).alias("last"))
    before = before.select("amfi_code", "last.*", F.lit(True).alias("stored"), F.lit(True).alias("before"))
    since = own.where((F.col("nav_date") >= F.col("start")) & (F.col("nav_date") == F.col("price_date")))
    since = since.select("amfi_code", "nav_date", "nav", F.col("price_loaded_at").alias("ingested_at"), F.lit(True).alias("stored"))
    prices = since.unionByName(batch.withColumn("stored", F.lit(False)))
    prices = dedup_keep_last(prices, ["amfi_code", "nav_date"], ["ingested_at", "nav", "stored"])
    prices = prices.withColumns({"price_date": F.col("nav_date"), "before": F.lit(False)}).unionByName(before)

    # Days between a stored price and a new one may not have been filled yet.
    next_stored = F.lead("stored").over(Window.partitionBy("amfi_code").orderBy("nav_date"))
    prices = prices.withColumn("grows", ~F.coalesce(next_stored, F.lit(True)))
    filled = fill_calendar(prices, carry=("nav", "ingested_at", "price_date", "stored", "before", "grows"))
    later = F.col("nav_date") > F.col("_obs_day")
    changed = ~F.col("stored") | (F.col("grows") & later)
    refilled = materialize(_placed(filled.where(~F.col("before") | later), buckets, changed.alias("changed")))

    touched = refilled.where("changed").select(*PARTITIONS).distinct()  # at most one row per partition of the store
    kept = join_small(join_small(stored, touched, list(PARTITIONS), "left_semi"), starts, of_fund, "left")
    kept = kept.where(F.col("start").isNull() | (F.col("nav_date") < F.col("start")))
    renewed = join_small(refilled, touched, list(PARTITIONS), "left_semi")
    return kept.select(*stored.columns).unionByName(renewed.select(*stored.columns))


def read_nav_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows; the declared schema also reads a store without any."""
    return spark.read.schema(SCHEMA).parquet(path)


def _write(rows: DataFrame, path: str, replaced: str) -> None:
    """Write one file per partition. ``replaced`` is ``static`` for the whole store, ``dynamic`` for these partitions."""
    writer = rows.repartition(*PARTITIONS).write.mode("overwrite").option("partitionOverwriteMode", replaced)
    writer.partitionBy(*PARTITIONS).parquet(path)


def create_nav_store(raw: DataFrame, path: str, buckets: int) -> None:
    """Store the cleaned NAV of ``raw`` under ``path``, replacing what is there."""
    _write(nav_state(raw, buckets), path, "static")


def update_nav_store(path: str, batch_raw: DataFrame, buckets: int) -> None:
    """Merge newly loaded raw rows into the store; ``buckets`` is the count it was created with."""
    stored = read_nav_store(batch_raw.sparkSession, path)
    # Written elsewhere first, as a partition cannot be read while it is replaced.
    _write(materialize(merge_nav_batch(stored, batch_raw, buckets)), path, "dynamic")

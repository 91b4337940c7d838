"""Cleaning jobs over the raw tables; the cleaned tables are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators import cleaning, incremental, quality
from fundlake.plans import common
from fundlake.runtime import source_scoped_path
from fundlake.sources.export import export_by_key, read_export


def _store(spark: SparkSession, df: DataFrame, name: str, data_dir: str) -> DataFrame:
    path = source_scoped_path(spark, name, data_dir)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def clean_nav_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, deduplicated, calendar-filled NAV; stored as ``clean_nav``."""
    return _store(spark, common.clean_nav(spark, data_dir), "clean_nav", data_dir)


def nav_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw NAV rows the cleaner set aside, with the reason; stored as ``nav_rejects``."""
    rejects = cleaning.nav_rejects(common.raw(spark, data_dir, "nav_history"))
    return _store(spark, rejects, "nav_rejects", data_dir)


def nav_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known price of a fund and day with the time it was valid for; stored as ``nav_revisions``."""
    path = source_scoped_path(spark, "nav_revisions", data_dir)
    cleaning.nav_revisions(common.raw(spark, data_dir, "nav_history")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def nav_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of more than three days between a fund's prices, to size the calendar fill."""
    return quality.nav_gap_report(common.raw(spark, data_dir, "nav_history"))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, standardised transactions; stored as ``clean_transactions``."""
    return _store(spark, common.clean_transactions(spark, data_dir), "clean_transactions", data_dir)


def clean_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired scheme performance; stored as ``clean_performance``."""
    return _store(spark, common.clean_performance(spark, data_dir), "clean_performance", data_dir)


def export_nav_by_scheme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned NAV as headered CSV, one subfolder per scheme, read back."""
    path = source_scoped_path(spark, "nav_by_scheme", data_dir)
    export_by_key(common.clean_nav(spark, data_dir), path, "amfi_code", mode="overwrite")
    back = read_export(spark, path, "nav_date date, nav double, amfi_code bigint")
    return back.select("amfi_code", "nav_date", "nav")


DEFAULT_CUT = "2025-07-01T00:00:00Z"


def upsert_nav_corrections(spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Store NAV cleaned from rows loaded before ``cut``, then merge the rows
    loaded at or after it; returns the stored table after the merge.

    ``cut`` is an ISO-8601 instant; give its zone (``Z`` for UTC) so the
    split does not depend on the session time zone.
    """
    raw_nav = common.raw(spark, data_dir, "nav_history")
    path = source_scoped_path(spark, "nav_store", data_dir)
    buckets = incremental.bucket_count(raw_nav.count())
    late = F.col("ingested_at") >= F.lit(cut).cast("timestamp")
    incremental.create_nav_store(raw_nav.where(~late), path, buckets)
    incremental.update_nav_store(path, raw_nav.where(late), buckets)
    return incremental.read_nav_store(spark, path).select("amfi_code", "nav_date", "nav")

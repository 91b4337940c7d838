"""Feed ingest, fetch status, code coverage and input profiling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators import cleaning, quality
from fundlake.plans import common
from fundlake.runtime import source_scoped_path
from fundlake.schemas import RAW_TABLES
from fundlake.sources import feeds, profile


def flatten_nav_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per price point of every landed feed document."""
    return feeds.flatten_nav_feeds(common.raw(spark, data_dir, "nav_feeds"))


def feed_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed document: ok, empty or failed, element count and code mismatch."""
    return feeds.feed_fetch_report(common.raw(spark, data_dir, "nav_feeds"))


def ingest_nav_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed rows, stored as ``feed_nav``; failures are in :func:`feed_fetch_report`."""
    rows = feeds.feed_elements(common.raw(spark, data_dir, "nav_feeds"))
    path = source_scoped_path(spark, "feed_nav", data_dir)
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feed_winners(elements: DataFrame) -> DataFrame:
    """Per scheme and day, the valid price of the latest fetch."""
    valid = elements.where(F.col("nav_date").isNotNull() & cleaning.valid_price("nav"))
    return cleaning.latest_per_day(valid, "scheme_code", "nav_date", "nav", "fetched_at")


def clean_feed_nav_rows(elements: DataFrame) -> DataFrame:
    """Feed elements cleaned like raw NAV: valid rows, latest fetch wins, calendar filled."""
    return cleaning.fill_calendar(feed_winners(elements), key="scheme_code").select("scheme_code", "nav_date", "nav")


def clean_feed_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned feed prices, stored in the cleaned-NAV layout as ``clean_feed_nav``."""
    elements = feeds.feed_elements(common.raw(spark, data_dir, "nav_feeds"))
    cleaned = clean_feed_nav_rows(elements)
    path = source_scoped_path(spark, "clean_feed_nav", data_dir)
    cleaned.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def collect_feed_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requested codes whose feeds delivered prices."""
    return quality.delivered_feed_codes(common.raw(spark, data_dir, "nav_feeds"))


def reconcile_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry codes without a delivered feed and delivered codes not in the registry."""
    codes = quality.delivered_feed_codes(common.raw(spark, data_dir, "nav_feeds"))
    return quality.reconcile_codes(common.raw(spark, data_dir, "fund_master"), codes)


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry-to-feed code coverage counts with a PASS or FAIL verdict."""
    codes = quality.delivered_feed_codes(common.raw(spark, data_dir, "nav_feeds"))
    return quality.coverage_report(common.raw(spark, data_dir, "fund_master"), codes)


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count, column types and sample values of every input table."""
    return profile.profile_tables(spark, data_dir, RAW_TABLES)


def feed_price_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which delivered feed prices and the stored price history disagree."""
    feed = feed_winners(feeds.feed_elements(common.raw(spark, data_dir, "nav_feeds")))
    history = cleaning.nav_winners(common.raw(spark, data_dir, "nav_history"))
    return quality.price_differences(feed.withColumnRenamed("scheme_code", "amfi_code"), history)

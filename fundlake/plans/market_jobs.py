"""Market, investor and portfolio breakdown jobs (the tables behind charts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.operators import market
from fundlake.plans import common
from fundlake.runtime import input_path


def aum_by_house_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean assets under management per fund house and year, 2022 to 2025."""
    return market.aum_by_house_year(common.raw(spark, data_dir, "aum_snapshots"))


def demographic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of transaction rows by age group and by gender."""
    return market.demographic_share(common.clean_transactions(spark, data_dir))


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of transaction amounts per age group."""
    return market.amount_box_stats(common.clean_transactions(spark, data_dir))


def volume_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total transaction amount per state, largest first."""
    return market.volume_by_state(common.clean_transactions(spark, data_dir))


def city_tier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction amount and share per city tier."""
    return market.city_tier_share(common.clean_transactions(spark, data_dir))


def folio_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last reported industry folio counts."""
    return market.folio_milestones(common.raw(spark, data_dir, "folio_counts"))


def folio_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry folio counts (total, equity, debt) in month order."""
    return market.folio_trend(common.raw(spark, data_dir, "folio_counts"))


def sip_inflow_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly SIP inflow from January 2022 to December 2025."""
    return market.trend_series(
        common.raw(spark, data_dir, "sip_monthly"), "month", ["sip_inflow_crore"], "2022-01-01", "2025-12-31"
    )


def sector_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total portfolio weight per sector on the latest portfolio date."""
    return market.sector_allocation(common.raw(spark, data_dir, "portfolio_holdings"))


def sector_top_with_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six largest sectors and 'Others' (when more than seven) with shares."""
    sectors = sector_allocation(spark, data_dir)
    return market.top_n_with_others(sectors, "sector", "total_weight_pct").select(
        "label", "total_weight_pct", "pct"
    )


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of the registry's descriptive attributes."""
    # The file's own columns decide which attributes there are.
    return market.dimension_values(spark.read.parquet(input_path(data_dir, "fund_master")))


def approx_monthly_investors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct investors transacting in each calendar month."""
    return market.approx_monthly_investors(common.clean_transactions(spark, data_dir))


def category_inflow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category-by-month matrix of net inflows."""
    return market.category_inflow_matrix(common.raw(spark, data_dir, "category_flows"))

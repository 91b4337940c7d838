"""Holdings of investors in funds and of funds in stocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.operators import holdings
from fundlake.plans import common


def investor_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every investor's position in every fund: units, money in and out, present worth."""
    return holdings.investor_holdings(common.clean_transactions(spark, data_dir), common.stored_clean_nav(spark, data_dir))


def capital_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short- and long-term gain of every redemption, oldest units first, as a tax statement needs it."""
    return holdings.capital_gains(common.clean_transactions(spark, data_dir), common.stored_clean_nav(spark, data_dir))


def investor_sector_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sectors that each investor's money is in, through the stocks their funds hold."""
    # A position is divided into a row for each of its fund's sectors.
    tasks = 4 * holdings.task_count(common.raw(spark, data_dir, "fund_txns"))
    return holdings.sector_exposure(investor_holdings(spark, data_dir), common.raw(spark, data_dir, "portfolio_holdings"), tasks)


def portfolio_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stocks that each fund's portfolio gained, lost and kept from one report to the next."""
    return holdings.portfolio_changes(common.raw(spark, data_dir, "portfolio_holdings"))

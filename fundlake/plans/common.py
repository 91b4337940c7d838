"""Shared building blocks of the named jobs: cleaned inputs and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators import cleaning, scoring, warehouse
from fundlake.operators.timeseries import daily_returns
from fundlake.runtime import materialize
from fundlake.sources import read_table


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def clean_nav(spark: SparkSession, data_dir: str, funds: DataFrame | None = None) -> DataFrame:
    """Cleaned NAV, of a short list of ``funds`` if given, which are chosen before any cleaning."""
    nav = raw(spark, data_dir, "nav_history")
    if funds is not None:
        nav = nav.join(F.broadcast(funds.select("amfi_code")), "amfi_code", "left_semi")
    return cleaning.clean_nav_history(nav)


def price_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.price_spans(raw(spark, data_dir, "nav_history"))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_transactions(raw(spark, data_dir, "fund_txns"))


def clean_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_performance(raw(spark, data_dir, "scheme_performance"))


def fund_returns(spark: SparkSession, data_dir: str, funds: DataFrame | None = None) -> DataFrame:
    return daily_returns(clean_nav(spark, data_dir, funds))


def dim_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.build_dim_fund(raw(spark, data_dir, "fund_master"))


def fact_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.build_fact_performance(clean_performance(spark, data_dir))


def performance_for_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """``fact_performance`` columns without ids, for reports that never show them."""
    perf = clean_performance(spark, data_dir)
    return perf.select(
        "amfi_code",
        "return_1yr_pct",
        "return_3yr_pct",
        "return_5yr_pct",
        "aum_crore",
        F.col("expense_ratio_pct").alias("expense_ratio"),
    )


def warehouse_tables(spark: SparkSession, data_dir: str, validate: bool = True) -> warehouse.Warehouse:
    dim = warehouse.build_dim_fund(raw(spark, data_dir, "fund_master"), validate=validate)
    return warehouse.Warehouse(
        dim_fund=dim,
        fact_nav=warehouse.build_fact_nav(clean_nav(spark, data_dir)),
        fact_transactions=warehouse.build_fact_transactions(clean_transactions(spark, data_dir)),
        fact_performance=fact_performance(spark, data_dir),
    )


def scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    perf = clean_performance(spark, data_dir)
    return scoring.fund_scorecard(perf)


def top_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-scored funds, written once: later steps use this short
    list several times (as scalar subqueries and broadcast joins), and the
    scorecard behind it should run once."""
    top = scoring.top_funds(scorecard(spark, data_dir), 5).select("amfi_code", "scheme_name")
    return materialize(top)


def stored_fund_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily returns written once, for jobs that pass over them several times
    (bounds or moments first, then bins, grid or quantile brackets)."""
    return materialize(fund_returns(spark, data_dir))


def stored_clean_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned NAV written once to the shared folder, for jobs that read it
    from several branches (growth, risk and regression)."""
    return materialize(clean_nav(spark, data_dir))

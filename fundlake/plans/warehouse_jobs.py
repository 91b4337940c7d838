"""Star-schema builds, the full warehouse load, its audit, and the ten reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators import reports, warehouse
from fundlake.plans import common
from fundlake.runtime import source_scoped_path


def build_dim_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fund dimension; fails on a NULL attribute or a code with two descriptions."""
    return common.dim_fund(spark, data_dir)


def build_fact_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """The NAV fact with dense, repeatable ids in (fund, date) order."""
    return warehouse.build_fact_nav(common.clean_nav(spark, data_dir))


def build_fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction fact with dense, repeatable ids in load order."""
    return warehouse.build_fact_transactions(common.clean_transactions(spark, data_dir))


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the four warehouse tables and report rows written per table."""
    # The dimension is checked before the facts, as numbering them writes to storage.
    wh = common.warehouse_tables(spark, data_dir, validate=True)
    return warehouse.load_warehouse(spark, wh, source_scoped_path(spark, "warehouse", data_dir))


def warehouse_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NOT NULL, primary-key and foreign-key violations per warehouse table."""
    # No rule looks at the ids, so the facts are not numbered.
    return warehouse.constraint_audit(
        warehouse.Warehouse(
            dim_fund=warehouse.build_dim_fund(common.raw(spark, data_dir, "fund_master"), validate=False),
            fact_nav=common.clean_nav(spark, data_dir),
            fact_transactions=common.clean_transactions(spark, data_dir),
            fact_performance=common.clean_performance(spark, data_dir),
        )
    )


def top_investment_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 1: the five fund house and category pairs with the most SIP and lump-sum money."""
    return reports.top_investment_volume(common.clean_transactions(spark, data_dir), common.dim_fund(spark, data_dir))


def avg_nav_by_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 2: mean daily NAV per fund house over all filled fund-days."""
    return reports.avg_nav_by_house(common.clean_nav(spark, data_dir), common.dim_fund(spark, data_dir))


def state_type_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 3: transaction count and volume per state and transaction type."""
    return reports.state_type_activity(common.clean_transactions(spark, data_dir))


def low_cost_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 4: schemes with an expense ratio below 1 percent, cheapest first."""
    return reports.low_cost_funds(common.performance_for_reports(spark, data_dir), common.dim_fund(spark, data_dir))


def kyc_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 5: transaction rows per cleaned KYC status."""
    return reports.kyc_distribution(common.clean_transactions(spark, data_dir))


def high_value_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 6: SIP and lump-sum transactions of at least 5,000,000 rupees."""
    # Only the few qualifying rows are carried through the numbering pass.
    wanted = F.col("transaction_type").isin(*reports.INVESTMENT_TYPES) & (
        F.col("amount_inr") >= reports.HIGH_VALUE_MIN
    )
    fact = warehouse.build_fact_transactions(common.clean_transactions(spark, data_dir), keep=wanted)
    return reports.high_value_transactions(fact, common.dim_fund(spark, data_dir))


def kyc_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 7: money in transactions whose identity check is missing or pending."""
    return reports.kyc_exposure(common.clean_transactions(spark, data_dir))


def category_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 8: scheme count, mean 3-year return and mean expense per category."""
    return reports.category_leaderboard(common.performance_for_reports(spark, data_dir), common.dim_fund(spark, data_dir))


def efficient_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 9: schemes with a 5-year return above 15 percent and expense below 1 percent."""
    return reports.efficient_funds(common.performance_for_reports(spark, data_dir), common.dim_fund(spark, data_dir))


def latest_nav_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 10: NAV of every fund priced on the table-wide latest date."""
    return reports.latest_nav_snapshot(common.price_spans(spark, data_dir), common.dim_fund(spark, data_dir))


def stored_warehouse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse once, answer the ten reports from its stored tables and store them."""
    load_warehouse(spark, data_dir)
    stored = warehouse.stored_warehouse(spark, source_scoped_path(spark, "warehouse", data_dir))
    return reports.store_reports(stored, source_scoped_path(spark, "reports", data_dir))

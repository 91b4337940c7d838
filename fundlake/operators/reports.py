"""The ten warehouse reports over ``dim_fund`` and the facts.

Transaction reports pre-aggregate per fund before joining the dimension, so
a scheme holding a large share of all transactions is reduced map-side and
never meets the join as millions of rows. Averages that are reported to 2
places are computed as exact decimal sums divided by counts, then rounded
half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fundlake.operators.joins import join_small
from fundlake.operators.warehouse import Warehouse

INVESTMENT_TYPES = ("SIP", "Lumpsum")
HIGH_VALUE_MIN = 5_000_000
PENDING_KYC = ("N", "P")


def exact_mean(c: Column | str, digits: int = 2, scale: int = 12) -> Column:
    """Mean as a decimal sum over a count, rounded to ``digits`` (half away from zero)."""
    x = F.col(c) if isinstance(c, str) else c
    total = F.sum(x.try_cast(f"decimal(38,{scale})"))
    return F.round(F.try_divide(total, F.count(x)), digits).cast("double")


def top_investment_volume(tx: DataFrame, dim: DataFrame, n: int = 5) -> DataFrame:
    """Report 1: the ``n`` (fund_house, category) pairs with the most SIP and lump-sum money."""
    per_fund = (
        tx.where(F.col("transaction_type").isin(*INVESTMENT_TYPES))
        .groupBy("amfi_code")
        .agg(F.sum("amount_inr").alias("_amount"))
    )
    joined = join_small(per_fund, dim.select("amfi_code", "fund_house", "category"), "amfi_code")
    return (
        joined.groupBy("fund_house", "category")
        .agg(F.sum("_amount").cast("decimal(28,2)").alias("total_invested_inr"))
        .orderBy(F.col("total_invested_inr").desc(), "fund_house", "category")
        .limit(n)
    )


def avg_nav_by_house(nav: DataFrame, dim: DataFrame) -> DataFrame:
    """Report 2: mean daily NAV per fund house over all filled fund-days."""
    per_fund = nav.groupBy("amfi_code").agg(
        F.sum(F.col("nav").try_cast("decimal(38,12)")).alias("_sum"),
        F.count("nav").alias("_n"),
    )
    joined = join_small(per_fund, dim.select("amfi_code", "fund_house"), "amfi_code")
    return (
        joined.groupBy("fund_house")
        .agg(
            F.round(F.try_divide(F.sum("_sum"), F.sum("_n")), 2).cast("double").alias("average_nav_price")
        )
        .orderBy(F.col("average_nav_price").desc(), "fund_house")
    )


def state_type_activity(tx: DataFrame) -> DataFrame:
    """Report 3: transaction count and volume per (state, transaction_type)."""
    return (
        tx.groupBy("state", "transaction_type")
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            F.sum("amount_inr").cast("decimal(28,2)").alias("aggregate_volume"),
        )
        .orderBy(F.col("total_transactions").desc(), "state", "transaction_type")
    )


def low_cost_funds(perf: DataFrame, dim: DataFrame, max_expense: float = 1.0) -> DataFrame:
    """Report 4: schemes with an expense ratio below ``max_expense``, cheapest first."""
    cheap = perf.where(F.col("expense_ratio") < max_expense).select("amfi_code", "expense_ratio")
    return (
        cheap.join(dim.select("amfi_code", "fund_house", "category"), "amfi_code")
        .select("amfi_code", "fund_house", "category", "expense_ratio")
        .orderBy("expense_ratio", "amfi_code")
    )


def kyc_distribution(tx: DataFrame) -> DataFrame:
    """Report 5: transaction rows per cleaned KYC status."""
    return tx.groupBy("kyc_status").agg(F.count(F.lit(1)).alias("customer_record_count")).orderBy(
        F.col("customer_record_count").desc(), "kyc_status"
    )


def high_value_transactions(
    fact_tx: DataFrame, dim: DataFrame, min_amount: int = HIGH_VALUE_MIN
) -> DataFrame:
    """Report 6: SIP and lump-sum transactions of at least ``min_amount``, largest first."""
    big = fact_tx.where(
        F.col("transaction_type").isin(*INVESTMENT_TYPES) & (F.col("amount_inr") >= min_amount)
    )
    return (
        join_small(big, dim.select("amfi_code", "fund_house"), "amfi_code")
        .select("transaction_id", "fund_house", "transaction_type", "amount_inr", "state")
        .orderBy(F.col("amount_inr").desc(), "transaction_id")
    )


def kyc_exposure(tx: DataFrame) -> DataFrame:
    """Report 7: money in transactions whose identity check is missing or pending."""
    return (
        tx.where(F.col("kyc_status").isin(*PENDING_KYC))
        .groupBy("kyc_status")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("amount_inr").cast("decimal(28,2)").alias("total_stuck_volume_inr"),
            F.round(F.try_divide(F.sum("amount_inr"), F.count(F.lit(1))), 2)
            .cast("double")
            .alias("avg_transaction_size"),
        )
        .orderBy("kyc_status")
    )


def category_leaderboard(perf: DataFrame, dim: DataFrame) -> DataFrame:
    """Report 8: per dimension category, scheme count, mean 3-year return and expense."""
    joined = perf.select("amfi_code", "return_3yr_pct", "expense_ratio").join(
        dim.select("amfi_code", "category"), "amfi_code"
    )
    return (
        joined.groupBy("category")
        .agg(
            F.count_distinct("amfi_code").alias("total_active_schemes"),
            exact_mean("return_3yr_pct").alias("average_3y_return_pct"),
            exact_mean("expense_ratio").alias("average_expense_ratio"),
        )
        .orderBy(F.col("average_3y_return_pct").desc(), "category")
    )


def efficient_funds(
    perf: DataFrame, dim: DataFrame, min_return: float = 15.0, max_expense: float = 1.0
) -> DataFrame:
    """Report 9: schemes with a 5-year return above ``min_return`` and a low expense ratio."""
    chosen = perf.where(
        (F.col("return_5yr_pct") > min_return) & (F.col("expense_ratio") < max_expense)
    ).select("amfi_code", "return_5yr_pct", "expense_ratio")
    return (
        chosen.join(dim.select("amfi_code", "fund_house", "category"), "amfi_code")
        .select("amfi_code", "fund_house", "category", "return_5yr_pct", "expense_ratio")
        .orderBy("expense_ratio", F.col("return_5yr_pct").desc(), "amfi_code")
    )


def latest_nav_snapshot(nav: DataFrame, dim: DataFrame) -> DataFrame:
    """Report 10: NAV of every fund priced on the table-wide latest date."""
    # One row per fund (its last price), then the global latest date: the
    # date filter runs on the small per-fund table.
    last = nav.groupBy("amfi_code").agg(F.max(F.struct("nav_date", "nav")).alias("_l")).select(
        "amfi_code", F.col("_l.nav_date").alias("nav_date"), F.col("_l.nav").alias("nav")
    )
    latest = last.agg(F.max("nav_date").alias("_d"))
    on_day = last.join(F.broadcast(latest), F.col("nav_date") == F.col("_d")).select(
        "amfi_code", "nav_date", "nav"
    )
    return (
        join_small(on_day, dim.select("amfi_code", "fund_house", "category"), "amfi_code")
        .select(
            "fund_house",
            "category",
            F.col("nav_date").alias("calculation_date"),
            F.col("nav").alias("closing_nav_price"),
        )
        .orderBy(F.col("closing_nav_price").desc(), "fund_house", "category")
    )


def all_reports(wh: Warehouse) -> dict[str, DataFrame]:
    """The ten reports over the warehouse's tables, by name, in their order."""
    dim, tx, performance = wh.dim_fund, wh.fact_transactions, wh.fact_performance
    return {
        "top_investment_volume": top_investment_volume(tx, dim),
        "avg_nav_by_house": avg_nav_by_house(wh.fact_nav, dim),
        "state_type_activity": state_type_activity(tx),
        "low_cost_funds": low_cost_funds(performance, dim),
        "kyc_distribution": kyc_distribution(tx),
        "high_value_transactions": high_value_transactions(tx, dim),
        "kyc_exposure": kyc_exposure(tx),
        "category_leaderboard": category_leaderboard(performance, dim),
        "efficient_funds": efficient_funds(performance, dim),
        "latest_nav_snapshot": latest_nav_snapshot(wh.fact_nav, dim),
    }


def store_reports(wh: Warehouse, out_dir: str) -> DataFrame:
    """Write every report to ``<out_dir>/<name>`` and return a control line for each.

    ``control_total`` adds up a report's last numeric column, so a later reader
    can tell whether a stored report is complete; it is NULL without values.
    """
    lines = None
    for number, (name, report) in enumerate(all_reports(wh).items(), 1):
        path = f"{out_dir}/{name}"
        report.write.mode("overwrite").parquet(path)
        stored = report.sparkSession.read.parquet(path)
        numeric = [f.name for f in stored.schema.fields if isinstance(f.dataType, NumericType)][-1]
        line = stored.select(
            F.lit(number).alias("report_no"),
            F.lit(name).alias("report_name"),
            F.count("*").alias("row_count"),
            F.sum(numeric).cast("double").alias("control_total"),
        )
        lines = line if lines is None else lines.unionByName(line)
    return lines

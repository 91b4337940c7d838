"""Declared schemas of the raw input tables and the warehouse tables.

Raw tables are always read with these schemas rather than inferred ones, so
a file with an unexpected layout fails at read time instead of producing
silently different types downstream.
"""

from __future__ import annotations

from pyspark.sql.types import StructType


def _schema(ddl: str) -> str:
    return ddl


def struct_type(ddl: str) -> StructType:
    """Parse a DDL schema string; needs an active session."""
    return StructType.fromDDL(ddl)


RAW_SCHEMAS: dict[str, str] = {
    "fund_master": _schema(
        "amfi_code bigint, fund_house string, scheme_name string, category string, "
        "sub_category string, plan string, launch_date string, benchmark string, "
        "expense_ratio_pct double, exit_load_pct double, min_sip_amount bigint, "
        "min_lumpsum_amount bigint, fund_manager string, risk_category string, "
        "sebi_category_code string"
    ),
    "nav_history": _schema(
        "amfi_code bigint, nav_date string, nav double, ingested_at timestamp"
    ),
    "fund_txns": _schema(
        "txn_ref bigint, amfi_code bigint, investor_id bigint, transaction_date string, "
        "transaction_type string, amount_inr double, kyc_status string, state string, "
        "city_tier string, age_group string, gender string, ingested_at timestamp"
    ),
    "scheme_performance": _schema(
        "amfi_code bigint, scheme_name string, fund_house string, category string, "
        "plan string, return_1yr_pct string, return_3yr_pct string, return_5yr_pct string, "
        "benchmark_3yr_pct double, alpha double, beta double, sharpe_ratio double, "
        "sortino_ratio double, std_dev_ann_pct double, max_drawdown_pct double, "
        "aum_crore double, expense_ratio_pct double, morningstar_rating int, risk_grade string"
    ),
    "portfolio_holdings": _schema(
        "amfi_code bigint, stock_symbol string, stock_name string, sector string, "
        "weight_pct string, market_value_cr double, current_price_inr double, "
        "portfolio_date string"
    ),
    "nav_feeds": _schema(
        "fetch_id bigint, requested_code bigint, fetched_at timestamp, http_status int, "
        "meta struct<scheme_code: bigint, scheme_name: string, fund_house: string, "
        "scheme_type: string, scheme_category: string>, "
        "data array<struct<date: string, nav: string>>"
    ),
    "index_levels": _schema("index_date string, index_name string, close_value string"),
    "aum_snapshots": _schema(
        "snapshot_date string, fund_house string, aum_lakh_crore double, aum_crore double, "
        "num_schemes int"
    ),
    "sip_monthly": _schema(
        "month string, sip_inflow_crore double, active_sip_accounts_crore double, "
        "new_sip_accounts_lakh double, sip_aum_lakh_crore double, yoy_growth_pct double"
    ),
    "category_flows": _schema("month string, category string, net_inflow_crore double"),
    "folio_counts": _schema(
        "month string, total_folios_crore double, equity_folios_crore double, "
        "debt_folios_crore double, hybrid_folios_crore double, others_folios_crore double"
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

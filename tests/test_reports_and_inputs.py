"""The fund reports on rows worked out by hand, and inputs that must fail or be reported."""

import datetime as dt
import glob
import os
import shutil
from decimal import Decimal

import pytest

from fundlake.operators import cleaning, quality, reports
from fundlake.operators.distributions import return_density
from fundlake.operators.warehouse import ConstraintViolation
from fundlake.plans import cleaning_jobs, market_jobs, warehouse_jobs
from fundlake.runtime import source_scoped_path
from fundlake.sources import profile, read_table
from tests.conftest import data_root


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture
def dim(spark):
    funds = [(1, "Alpha", "Equity"), (2, "Beta", "Debt"), (3, "Alpha", "Debt"), (4, "Gamma", "Equity")]
    return spark.createDataFrame(funds, "amfi_code long, fund_house string, category string")


@pytest.fixture
def facts(spark):
    # The last fund is in no dimension row.
    values = [
        (1, 1, "SIP", "5000000.00", "KA"), (2, 1, "Redemption", "9000000.00", "KA"), (3, 2, "Lumpsum", "7000000.00", None),
        (4, 3, "SIP", "7000000.00", "MH"), (5, 4, "SIP", "4999999.99", "MH"), (6, 9, "SIP", "8000000.00", "MH"),
    ]
    return spark.createDataFrame(
        [(i, c, t, Decimal(a), s) for i, c, t, a, s in values],
        "transaction_id long, amfi_code long, transaction_type string, amount_inr decimal(18,2), state string",
    )


def test_transaction_reports_rank_ties_by_name_or_id(dim, facts):
    assert rows(reports.top_investment_volume(facts, dim)) == [
        ("Alpha", "Debt", Decimal("7000000.00")),
        ("Beta", "Debt", Decimal("7000000.00")),
        ("Alpha", "Equity", Decimal("5000000.00")),
        ("Gamma", "Equity", Decimal("4999999.99")),
    ]
    assert [r[0] for r in rows(reports.high_value_transactions(facts, dim))] == [3, 4, 1]


def test_performance_reports(spark, dim):
    perf = spark.createDataFrame(
        [(1, 10.0, 16.0, 0.5), (2, 5.0, 15.0, 0.5), (3, 6.01, 20.0, None), (4, 3.0, 18.0, 0.5), (9, 99.0, 99.0, 0.1)],
        "amfi_code long, return_3yr_pct double, return_5yr_pct double, expense_ratio double",
    )
    assert [(r[0], r[3]) for r in rows(reports.low_cost_funds(perf, dim))] == [(1, 0.5), (2, 0.5), (4, 0.5)]
    assert [r[0] for r in rows(reports.efficient_funds(perf, dim))] == [4, 1]
    # 5.505 rounds away from zero.
    assert rows(reports.category_leaderboard(perf, dim)) == [("Equity", 2, 6.5, 0.5), ("Debt", 2, 5.51, 0.5)]


def test_price_reports(spark, dim):
    first, last = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    nav = spark.createDataFrame(
        [(1, first, 10.0), (1, last, 20.0), (2, first, 50.0), (3, last, 30.0), (9, last, 99.0)],
        "amfi_code long, nav_date date, nav double",
    )
    assert rows(reports.avg_nav_by_house(nav, dim)) == [("Beta", 50.0), ("Alpha", 20.0)]
    assert rows(reports.latest_nav_snapshot(nav, dim)) == [("Alpha", "Debt", last, 30.0), ("Alpha", "Equity", last, 20.0)]


@pytest.fixture
def folder(tmp_path):
    """A copy of the small tables that a test may alter."""
    for path in glob.glob(os.path.join(data_root(), "sf0.001", "*.parquet")):
        shutil.copyfile(path, tmp_path / os.path.basename(path))
    return tmp_path


def replace_table(spark, folder, name, change):
    changed = change(spark.read.parquet(str(folder / f"{name}.parquet")))
    other = folder / "changed"
    other.mkdir()
    for path in folder.glob("*.parquet"):
        if path.stem != name:
            (other / path.name).symlink_to(path)
    changed.write.parquet(str(other / f"{name}.parquet"))
    return str(other)


def test_a_missing_column_is_named(spark, folder):
    changed = replace_table(spark, folder, "fund_txns", lambda t: t.withColumnRenamed("amount_inr", "amount"))
    with pytest.raises(ValueError, match="fund_txns lacks the columns amount_inr"):
        read_table(spark, changed, "fund_txns")


def test_dimension_values_prefer_risk_grade(spark, folder):
    changed = replace_table(spark, folder, "fund_master", lambda t: t.selectExpr("*", "'Low' AS risk_grade"))
    got = market_jobs.dimension_values(spark, changed).where("attribute LIKE '%risk%'")
    assert rows(got) == [("risk_grade", "Low")]


def test_a_bad_dimension_fails_with_nothing_written(spark, folder):
    changed = replace_table(
        spark, folder, "fund_master", lambda t: t.union(t.limit(1).selectExpr("amfi_code", "'Other' AS fund_house", *t.columns[2:]))
    )
    with pytest.raises(ConstraintViolation):
        warehouse_jobs.load_warehouse(spark, changed)
    assert not os.path.exists(source_scoped_path(spark, "warehouse", changed))


def test_a_table_with_a_broken_part_is_reported_and_others_remain(spark, folder):
    changed = replace_table(spark, folder, "sip_monthly", lambda t: t.repartition(2))
    # Deliberately corrupted for this test.
    with open(os.path.join(changed, "sip_monthly.parquet", "part-99999-broken.parquet"), "wb") as part:
        part.write(b"PAR1 not a table PAR1")
    got = profile.profile_tables(spark, changed, ("sip_monthly", "folio_counts")).collect()
    assert [r.column_name for r in got if r.table_name == "sip_monthly"] == [None]
    assert len([r for r in got if r.table_name == "folio_counts"]) == 6


def test_a_second_input_leaves_the_first_result_readable(spark):
    first = cleaning_jobs.clean_performance(spark, os.path.join(data_root(), "sf0.001"))
    count = first.count()
    cleaning_jobs.clean_performance(spark, os.path.join(data_root(), "odd"))
    assert len(first.collect()) == count


def test_equal_returns_have_no_density(spark):
    returns = spark.createDataFrame([(1, 0.5), (1, 0.5)], "amfi_code long, daily_return double")
    assert {r[-1] for r in rows(return_density(returns))} <= {None, 0.0}


def test_gap_report_sizes_the_calendar_fill(spark):
    raw = read_table(spark, os.path.join(data_root(), "odd"), "nav_history")
    gaps = quality.nav_gap_report(raw, max_days=1).agg({"fill_days": "sum"}).first()[0]
    assert gaps + cleaning.nav_winners(raw).count() == cleaning.clean_nav_history(raw).count()
    march = spark.createDataFrame(
        [(1, f"2025-03-0{d}", 1.0, None) for d in (1, 2, 2, 8)], "amfi_code long, nav_date string, nav double, ingested_at timestamp"
    )
    assert rows(quality.nav_gap_report(march)) == [(1, dt.date(2025, 3, 2), dt.date(2025, 3, 8), 6, 5)]

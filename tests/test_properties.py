"""Laws the jobs must keep, checked on the sf0.001 tables."""

import os

import pytest
from pyspark.sql import functions as F

from fundlake.operators import cleaning, correlation, risk, timeseries
from fundlake.sources import read_table
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root


@pytest.fixture(scope="module")
def raw_nav(spark):
    return read_table(spark, os.path.join(data_root(), "sf0.001"), "nav_history")


def test_fill_covers_each_span_exactly(raw_nav):
    clean = cleaning.clean_nav_history(raw_nav)
    spans = clean.groupBy("amfi_code").agg(
        F.count(F.lit(1)).alias("n"), F.datediff(F.max("nav_date"), F.min("nav_date")).alias("d"),
        F.count_distinct("nav_date").alias("distinct_days"),
    ).collect()
    assert spans and all(r.n == r.d + 1 == r.distinct_days for r in spans)


def test_cleaning_is_idempotent(spark, raw_nav):
    clean = cleaning.clean_nav_history(raw_nav)
    as_raw = clean.select(
        "amfi_code", F.date_format("nav_date", "yyyy-MM-dd").alias("nav_date"), "nav",
        F.lit("2024-01-01 00:00:00").cast("timestamp").alias("ingested_at"),
    )
    assert_same_rows(spark_rows(cleaning.clean_nav_history(as_raw)), spark_rows(clean))


def test_results_do_not_depend_on_input_partitioning(raw_nav):
    one = cleaning.clean_nav_history(raw_nav.repartition(1))
    many = cleaning.clean_nav_history(raw_nav.repartition(7, "nav"))
    assert_same_rows(spark_rows(one), spark_rows(many))
    assert_same_rows(spark_rows(cleaning.nav_rejects(raw_nav.repartition(1))), spark_rows(cleaning.nav_rejects(raw_nav.repartition(5))))


def test_scaling_prices_changes_no_return_metric(raw_nav):
    base = cleaning.clean_nav_history(raw_nav)
    scaled = cleaning.clean_nav_history(raw_nav.withColumn("nav", F.col("nav") * 3))
    a = {r.amfi_code: r for r in risk.risk_metrics(base).collect()}
    b = {r.amfi_code: r for r in risk.risk_metrics(scaled).collect()}
    assert a.keys() == b.keys()
    for k in a:
        for name in ("sharpe_ratio", "sortino_ratio", "max_drawdown_pct"):
            if a[k][name] is None:
                assert b[k][name] is None
            else:
                assert b[k][name] == pytest.approx(a[k][name], rel=1e-9, abs=1e-9)


def test_drawdown_is_within_range(raw_nav):
    worst = timeseries.worst_drawdown(cleaning.clean_nav_history(raw_nav)).collect()
    assert worst and all(-100 < r.max_drawdown_pct <= 0 for r in worst)
    assert all(r.peak_date <= r.trough_date for r in worst)


def test_correlation_is_symmetric_with_unit_diagonal(raw_nav):
    returns = timeseries.daily_returns(cleaning.clean_nav_history(raw_nav))
    funds = correlation.top_funds_by_coverage(cleaning.price_spans(raw_nav))
    counts = {r.amfi_code: r["count"] for r in returns.groupBy("amfi_code").count().collect()}
    longest = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:10]
    assert [tuple(r) for r in funds.collect()] == longest
    corr = {(r.fund_a, r.fund_b): r.correlation for r in correlation.return_correlation(returns, funds).collect()}
    codes = {a for a, _ in corr}
    assert len(corr) == len(codes) ** 2
    for (a, b), c in corr.items():
        assert corr[(b, a)] == c
        if a == b and c is not None:
            assert c == pytest.approx(1.0, abs=1e-12)

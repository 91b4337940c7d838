"""Small hand-checked cases for the operators, on rows built here."""

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest

from fundlake.functions import (
    clamp,
    parse_plain_number,
    repair_return,
    standardize_kyc,
    standardize_transaction_type,
)
from fundlake.operators import (
    benchmark,
    cleaning,
    distributions,
    market,
    quality,
    reports,
    risk,
    scoring,
    timeseries,
)
from fundlake.operators.positions import dense_ids, exact_quantiles, percentile_ranks
from fundlake.sources import read_csv_dataset

D = dt.date
NAV_RAW = "amfi_code bigint, nav_date string, nav double, ingested_at timestamp"


def ts(i):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)


def nav_frame(spark, navs, start=D(2024, 1, 1), code=1):
    rows = [(code, start + dt.timedelta(days=i), float(v)) for i, v in enumerate(navs)]
    return spark.createDataFrame(rows, "amfi_code bigint, nav_date date, nav double")


def test_clean_nav_drops_invalid_before_dedup_and_fills(spark):
    raw = spark.createDataFrame(
        [
            (1, "2024-01-05", 10.0, ts(0)),
            (1, "2024-01-05", 10.5, ts(1)),
            (1, "2024-01-05", 0.0, ts(2)),
            (1, "bad", 11.0, ts(3)),
            (1, "2024-01-07", -1.0, ts(4)),
            (1, " 2024-01-08 ", 12.0, ts(5)),
            (1, "2024-01-09", float("nan"), ts(6)),
        ],
        NAV_RAW,
    )
    got = {r.nav_date: r.nav for r in cleaning.clean_nav_history(raw).collect()}
    assert got == {D(2024, 1, 5): 10.5, D(2024, 1, 6): 10.5, D(2024, 1, 7): 10.5, D(2024, 1, 8): 12.0}


def test_clean_nav_ties_on_load_time_take_larger_price(spark):
    raw = spark.createDataFrame(
        [(2, "2024-02-01", 5.0, ts(1)), (2, "2024-02-01", 7.0, ts(1)), (2, "2024-02-01", 7.0, ts(1))],
        NAV_RAW,
    )
    assert [r.nav for r in cleaning.clean_nav_history(raw).collect()] == [7.0]
    rejects = cleaning.nav_rejects(raw).collect()
    assert sorted(r.nav for r in rejects) == [5.0, 7.0]
    assert {r.reason for r in rejects} == {"superseded"}


def test_nav_rejects_law(spark):
    raw = spark.createDataFrame(
        [
            (1, "2024-01-05", 10.0, ts(0)),
            (1, "2024-01-05", 10.0, ts(0)),
            (1, "2024-13-05", 10.0, ts(0)),
            (1, None, 10.0, ts(0)),
            (1, "2024-01-06", None, ts(0)),
            (1, "2024-01-06", float("nan"), ts(0)),
        ],
        NAV_RAW,
    )
    reasons = sorted(r.reason for r in cleaning.nav_rejects(raw).collect())
    assert reasons == ["bad_date", "bad_date", "bad_nav", "bad_nav", "superseded"]


def test_value_standardisation(spark):
    df = spark.createDataFrame(
        [(" SIP ", " y", "-100"), ("One-Time", "p", "500"), ("sell", "Verified", "500.01"),
         ("switch", None, "n/a"), (None, " N ", None)],
        "t string, k string, r string",
    )
    rows = df.select(
        standardize_transaction_type("t").alias("t"),
        standardize_kyc("k").alias("k"),
        repair_return(parse_plain_number("r")).alias("r"),
    ).collect()
    assert [r.t for r in rows] == ["SIP", "Lumpsum", "Redemption", "Other", "Other"]
    assert [r.k for r in rows] == ["Y", "P", "N", "N", "N"]
    assert [r.r for r in rows] == [-100.0, 500.0, 0.0, 0.0, 0.0]


def test_clamp_keeps_null(spark):
    df = spark.createDataFrame([(0.05,), (1.2,), (3.0,), (None,)], "x double")
    assert [r[0] for r in df.select(clamp("x", 0.1, 2.5)).collect()] == [0.1, 1.2, 2.5, None]


def test_returns_ratios_and_drawdown(spark):
    nav = nav_frame(spark, [100, 110, 99, 108.9, 87.12])
    rets = [round(r.daily_return, 9) for r in timeseries.daily_returns(nav).orderBy("nav_date").collect()]
    assert rets == [0.1, -0.1, 0.1, -0.2]
    m = risk.risk_metrics(nav).first()
    assert m.sharpe_ratio == pytest.approx(-2.673049, abs=1e-6)
    assert m.sortino_ratio == pytest.approx(-5.670393, abs=1e-6)
    assert m.max_drawdown_pct == pytest.approx(-20.8, abs=1e-9)


def test_flat_series_has_no_ratios(spark):
    m = risk.risk_metrics(nav_frame(spark, [10, 10, 10])).first()
    assert m.sharpe_ratio is None and m.sortino_ratio is None and m.max_drawdown_pct == 0


def test_worst_drawdown_dates_and_first_row(spark):
    w = timeseries.worst_drawdown(nav_frame(spark, [100, 120, 120, 90, 90])).first()
    assert w.max_drawdown_pct == pytest.approx(-25.0)
    assert (w.peak_date, w.trough_date) == (D(2024, 1, 2), D(2024, 1, 4))
    nav = nav_frame(spark, [100, 50, 60])
    assert timeseries.worst_drawdown(nav).first().max_drawdown_pct == 0
    assert timeseries.worst_drawdown(nav, include_first=True).first().max_drawdown_pct == pytest.approx(-50)


def test_trailing_cagr_uses_nominal_years(spark):
    raw = spark.createDataFrame(
        [(1, "2022-01-01", 100.0, ts(0)), (1, "2023-01-01", 110.0, ts(0)), (1, "2024-01-01", 121.0, ts(0))],
        NAV_RAW,
    )
    c = risk.trailing_cagr(cleaning.clean_nav_history(raw)).first()
    assert c.cagr_1yr_pct == pytest.approx(10.0)
    assert c.cagr_3yr_pct == pytest.approx(6.560224, abs=1e-6)
    assert c.cagr_5yr_pct == pytest.approx(3.886012, abs=1e-6)


def test_single_price_fund_has_null_cagr(spark):
    c = risk.trailing_cagr(nav_frame(spark, [5])).first()
    assert c.cagr_1yr_pct is None


def test_regression_needs_thirty_pairs(spark):
    rows = [(1, "i", D(2024, 1, 1) + dt.timedelta(days=k), 0.001 + 2 * (k * 0.001), k * 0.001) for k in range(30)]
    pairs = spark.createDataFrame(rows, "amfi_code bigint, index_name string, return_date date, fund_return double, index_return double")
    r = risk.regression_stats(pairs, ["amfi_code", "index_name"]).first()
    assert (r.alpha_pct, r.beta, r.r_squared, r.observations) == (25.2, 2.0, 1.0, 30)
    assert risk.regression_stats(pairs.where("return_date > '2024-01-01'"), ["amfi_code"]).count() == 0


def test_regression_constant_x_is_null(spark):
    rows = [(1, 0.01 * k, 0.5) for k in range(40)]
    pairs = spark.createDataFrame(rows, "amfi_code bigint, fund_return double, index_return double")
    r = risk.regression_stats(pairs, ["amfi_code"]).first()
    assert r.alpha_pct is None and r.beta is None and r.r_squared is None


def test_tracking_error(spark):
    pairs = spark.createDataFrame([(1, 0.01, 0.0), (1, -0.01, 0.0), (1, 0.0, 0.0)], "amfi_code bigint, fund_return double, index_return double")
    assert risk.tracking_error(pairs).first().tracking_error_pct == pytest.approx(15.874508, abs=1e-6)


def test_percentile_ranks_average_ties(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 20.0), (4, 30.0), (5, None)], "k bigint, v double")
    got = {r.k: r.rank_v for r in percentile_ranks(df, "k", {"rank_v": ("v", True)}).collect()}
    assert got == {1: 0.25, 2: 0.625, 3: 0.625, 4: 1.0, 5: None}
    low_best = {r.k: r.rank_v for r in percentile_ranks(df, "k", {"rank_v": ("v", False)}).collect()}
    assert low_best[1] == 1.0 and low_best[4] == 0.25


def test_scorecard_all_null_scores_fifty(spark):
    df = spark.createDataFrame(
        [(1, None, None, None, None, None), (2, 5.0, 1.0, 0.5, 1.0, -10.0)],
        "amfi_code bigint, return_3yr_pct double, sharpe_ratio double, alpha double, expense_ratio_pct double, max_drawdown_pct double",
    )
    got = {r.amfi_code: r.fund_score for r in scoring.fund_scorecard(df).collect()}
    assert got[1] == pytest.approx(50.0)
    assert got[2] == pytest.approx(100.0)


def test_panel_and_growth(spark):
    hist = spark.createDataFrame(
        [(1, D(2024, 1, 1), 10.0), (1, D(2024, 1, 3), 12.0), (2, D(2024, 1, 2), 20.0), (2, D(2024, 1, 3), 30.0)],
        "amfi_code bigint, nav_date date, nav double",
    )
    panel = timeseries.align_panel(hist)
    growth = {(r.series, r.value_date.day): r.growth for r in timeseries.growth_series(panel).collect()}
    assert [growth[("1", d)] for d in (1, 2, 3)] == pytest.approx([100, 100, 120])
    assert [growth[("2", d)] for d in (1, 2, 3)] == pytest.approx([100, 100, 150])


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(float(x), i) for i, x in enumerate([1, 2, 3, 4])], "v double, i int")
    q = exact_quantiles(df, "v", {"a": 0.25, "b": 0.5, "c": 0.75}).first()
    assert (q.a, q.b, q.c) == (1.75, 2.5, 3.25)


def test_box_stats(spark):
    rows = [(i, "18-25", float(a)) for i, a in enumerate([1, 2, 3, 4, 100])] + [(9, None, 7.0)]
    tx = spark.createDataFrame(rows, "txn_ref bigint, age_group string, amount_inr double")
    b = market.amount_box_stats(tx).collect()
    assert len(b) == 1
    b = b[0]
    assert (b.q1, b.median, b.q3, b.lower_whisker, b.upper_whisker, b.outliers) == (2, 3, 4, 1, 4, 1)


def test_top_with_others(spark):
    df = spark.createDataFrame([(f"s{i}", float(w)) for i, w in enumerate([8, 7, 6, 5, 4, 3, 2, 1])], "sector string, w double")
    got = {r.label: r.w for r in market.top_n_with_others(df, "sector", "w").collect()}
    assert len(got) == 7 and got["Others"] == 3.0
    assert sum(got.values()) == 36.0
    seven = market.top_n_with_others(df.where("w > 1"), "sector", "w").collect()
    assert len(seven) == 7 and "Others" not in {r.label for r in seven}


def test_high_value_threshold_and_types(spark):
    tx = spark.createDataFrame(
        [(1, 7, "SIP", Decimal("5000000.00"), "S"), (2, 7, "Redemption", Decimal("6000000.00"), "S"),
         (3, 7, "Lumpsum", Decimal("4999999.99"), "S"), (4, 99, "SIP", Decimal("9000000.00"), "S")],
        "transaction_id bigint, amfi_code bigint, transaction_type string, amount_inr decimal(18,2), state string",
    )
    dim = spark.createDataFrame([(7, "H", "Equity", "Large Cap")], "amfi_code bigint, fund_house string, category string, sub_category string")
    assert [r.transaction_id for r in reports.high_value_transactions(tx, dim).collect()] == [1]


def test_latest_snapshot_leaves_out_early_enders(spark):
    nav = spark.createDataFrame([(1, D(2024, 1, 8), 5.0), (2, D(2024, 1, 7), 6.0)], "amfi_code bigint, nav_date date, nav double")
    dim = spark.createDataFrame([(1, "A", "Equity", "x"), (2, "B", "Debt", "y")], "amfi_code bigint, fund_house string, category string, sub_category string")
    assert [r.fund_house for r in reports.latest_nav_snapshot(nav, dim).collect()] == ["A"]


def test_select_benchmark_anchor(spark):
    idx = spark.createDataFrame([("d", "NIFTY 50", "1"), ("d", "NIFTY 500", "1"), ("d", "NIFTY 50 TRI", "1"), ("d", None, "1"), ("d", "NIFTY 50 ", "1"), ("d", "nifty 50", "1")], "index_date string, index_name string, close_value string")
    assert [r.index_name for r in benchmark.select_benchmark(idx).collect()] == ["NIFTY 50", "nifty 50"]


def test_benchmark_returns_fill_and_thousands(spark):
    idx = spark.createDataFrame(
        [("2024-01-01", "X", "n/a"), ("2024-01-02", "X", "1,000"), ("2024-01-03", "X", None), ("2024-01-04", "X", " 1,100.00 "), ("2024-13-01", "X", "5")],
        "index_date string, index_name string, close_value string",
    )
    rows = benchmark.benchmark_returns(idx).orderBy("index_date").collect()
    assert [(r.index_date.day, r.close_value, round(r.market_return, 9)) for r in rows] == [(3, 1000.0, 0.0), (4, 1100.0, 0.1)]


def test_coverage_verdicts(spark):
    master = spark.createDataFrame([(1,), (2,)], "amfi_code bigint")
    feeds = spark.createDataFrame([(2,), (3,)], "scheme_code bigint")
    kinds = {(r.amfi_code, r.kind) for r in quality.reconcile_codes(master, feeds).collect()}
    assert kinds == {(1, "missing"), (3, "orphan")}
    assert quality.coverage_report(master, feeds).first().verdict == "FAIL"
    all_feeds = spark.createDataFrame([(1,), (2,), (3,)], "scheme_code bigint")
    report = quality.coverage_report(master, all_feeds).first()
    assert (report.matched, report.missing, report.orphan, report.verdict) == (2, 0, 1, "PASS")


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_dense_ids_are_gapless_and_repeatable(spark, partitions):
    df = spark.createDataFrame([(i % 5, i) for i in range(200)], "a int, b int").repartition(partitions)
    ids = {(r.a, r.b): r.id for r in dense_ids(df, ["a", "b"], "id").collect()}
    expected = {k: i + 1 for i, k in enumerate(sorted(ids))}
    assert ids == expected


def test_histogram_matches_brute_force(spark):
    values = [math.sin(i) * (i % 7) / 10 for i in range(500)] + [0.0] * 50
    df = spark.createDataFrame([(v,) for v in values], "daily_return double")
    hist = distributions.return_histogram(df).collect()
    lo, hi = min(values), max(values)
    w = (hi - lo) / 100
    brute = [0] * 100
    for v in values:
        i = 99
        for b in range(100):
            if lo + b * w <= v < lo + (b + 1) * w:
                i = b
                break
        brute[i] += 1
    assert [r["count"] for r in hist] == brute
    assert sum(brute) == len(values)


def test_histogram_of_equal_values(spark):
    df = spark.createDataFrame([(0.5,)] * 4, "daily_return double")
    hist = distributions.return_histogram(df).collect()
    assert hist[0]["count"] == 4 and sum(r["count"] for r in hist) == 4


def test_density_matches_brute_force(spark):
    values = [math.sin(i * 1.7) * 0.02 + (0.05 if i % 13 == 0 else 0.0) for i in range(400)]
    df = spark.createDataFrame([(v,) for v in values], "daily_return double")
    got = distributions.return_density(df).collect()
    n = len(values)
    mean = sum(values) / n
    sd = math.sqrt(sum((v - mean) ** 2 for v in values) / (n - 1))
    h = sd * n ** (-0.2)
    lo, hi = min(values), max(values)
    brute = []
    for k in range(200):
        x = lo + k * (hi - lo) / 199
        brute.append(sum(math.exp(-(((x - v) / h) ** 2) / 2) for v in values) / (n * h * math.sqrt(2 * math.pi)))
    peak = max(brute)
    assert all(abs(r.density - b) <= 0.001 * peak for r, b in zip(got, brute))
    assert [r.x for r in got] == [lo + k * (hi - lo) / 199 for k in range(200)]


def test_approx_quantiles_rank_bound(spark):
    rows = [(1, float(v)) for v in range(1000)] + [(2, 0.0)] * 10
    df = spark.createDataFrame(rows, "amfi_code bigint, daily_return double")
    got = {r.amfi_code: r for r in distributions.approx_return_quantiles(df).collect()}
    for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        rank = got[1][name] + 1
        assert abs(rank - q * 1000) <= 0.01 * 1000 + 1
    assert got[2].p50 == 0.0


def test_folio_milestones_end_is_last(spark):
    df = spark.createDataFrame([("2024-01", 5.0), ("2024-03", 4.0), ("2024-03", 4.5), ("bad", 9.0), ("2023-12", 3.0)], "month string, total_folios_crore double")
    m = market.folio_milestones(df).first()
    assert (m.first_month, m.start_value, m.last_month, m.end_value) == (D(2023, 12, 1), 3.0, D(2024, 3, 1), 4.5)


def test_replicate_rows_spreads_large_counts(spark):
    df = spark.createDataFrame([("a", 250_001), ("b", 3), ("c", 1)], "k string, n long")
    out = cleaning.replicate_rows(df, "n", chunk=100_000)
    counts = {r.k: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"a": 250_001, "b": 3, "c": 1}
    assert out.columns == ["k"]


def test_csv_dataset_is_conformed_by_name(spark, tmp_path):
    # Made-up registry rows with untidy headers, an alias and an extra column.
    path = tmp_path / "master.csv"
    path.write_text(" Scheme_Code ,Fund_House,extra,Category\n 119551.0,Alpha,x,Equity\nabc,Beta,y,Debt\n")
    df = read_csv_dataset(spark, str(path), "amfi_code string, fund_house string, category string, sub_category string",
                          aliases={"scheme_code": "amfi_code"})
    df = cleaning.canonicalize_codes(df)
    rows = sorted(df.collect(), key=lambda r: r.fund_house)
    assert df.columns == ["amfi_code", "fund_house", "category", "sub_category"]
    assert [(r.amfi_code, r.fund_house, r.sub_category) for r in rows] == [(119551, "Alpha", None), (None, "Beta", None)]


def test_coerce_dates_and_numbers(spark):
    df = spark.createDataFrame([("2024-01-05", "31/12/2023", "1,200.5", "NaN")], "a string, b string, c string, d string")
    out = cleaning.coerce_numeric(cleaning.coerce_dates(df, ["a", "b"], ("yyyy-MM-dd", "dd/MM/yyyy")), ["c", "d"], thousands=["c"]).first()
    assert (out.a, out.b, out.c, out.d) == (D(2024, 1, 5), D(2023, 12, 31), 1200.5, None)


def test_export_table_round_trip(spark, tmp_path):
    from fundlake.sources.export import export_table

    df = spark.createDataFrame([(1, "x"), (2, "y")], "k bigint, v string")
    export_table(df, str(tmp_path / "out"), fmt="parquet", partition_by=["k"])
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted((r.k, r.v) for r in back.collect()) == [(1, "x"), (2, "y")]


@pytest.mark.parametrize("accuracy", [10, 100_000])
def test_exact_quantiles_match_numpy_interpolation(spark, accuracy):
    rows = [("a", float(v)) for v in np.random.default_rng(7).normal(size=3000).round(3)]
    rows += [("b", 1.0), ("b", 5.0)] + [("c", 0.0)] * 40 + [("c", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    got = {r.g: r for r in exact_quantiles(df, "v", qs, group_cols=["g"], accuracy=accuracy).collect()}
    for g in ("a", "b", "c"):
        values = np.array([v for k, v in rows if k == g])
        for name, q in qs.items():
            assert got[g][name] == pytest.approx(float(np.quantile(values, q)), abs=1e-12)
    whole = exact_quantiles(df, "v", qs, accuracy=accuracy).first()
    allv = np.array([v for _, v in rows])
    assert whole.p50 == pytest.approx(float(np.quantile(allv, 0.5)), abs=1e-12)


def test_exact_quantiles_narrow_wide_brackets(spark, monkeypatch):
    from fundlake.operators import positions

    passes, narrower = [], positions._narrower
    monkeypatch.setattr(positions, "_narrower", lambda *args: passes.append(1) or narrower(*args))
    rng = np.random.default_rng(8)
    values = {"a": rng.normal(size=60_000), "b": np.repeat(rng.normal(size=300), 200), "c": np.arange(5.0)}
    df = spark.createDataFrame([(g, float(v)) for g, vs in values.items() for v in vs], "g string, v double")
    qs = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p999": 0.999, "p100": 1.0}
    got = exact_quantiles(df, "v", qs, group_cols=["g"], accuracy=10, most_ranked=10).collect()
    assert len(got) == 3 and len(passes) >= 2
    for row in got:
        assert [row[name] for name in qs] == pytest.approx(np.quantile(values[row.g], list(qs.values())).tolist(), abs=1e-12)


def test_dedup_keep_last(spark):
    df = spark.createDataFrame(
        [(1, "a", 1, 5.0), (1, "a", 3, 4.0), (1, "a", 3, 6.0), (1, "b", 2, 1.0), (2, "a", None, 9.0)],
        "k bigint, d string, seq int, v double",
    )
    got = {(r.k, r.d): (r.seq, r.v) for r in cleaning.dedup_keep_last(df, ["k", "d"], ["seq"]).collect()}
    assert got == {(1, "a"): (3, 6.0), (1, "b"): (2, 1.0), (2, "a"): (None, 9.0)}
    assert cleaning.dedup_keep_last(df, ["k", "d"], ["seq"]).columns == ["k", "d", "seq", "v"]

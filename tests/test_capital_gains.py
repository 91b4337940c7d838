"""Realised gains against a loop over purchases, on invented transactions."""

import collections
import datetime
import random

import pytest
from pyspark.sql import functions as F

from fundlake.operators import holdings

START = datetime.date(2022, 1, 1)
TX = "txn_ref long, investor_id long, amfi_code long, transaction_date date, transaction_type string, amount_inr double"


def gains(spark, transactions, prices):
    tx = spark.createDataFrame(
        [(ref, who, fund, START + datetime.timedelta(day), kind, amount) for ref, who, fund, day, kind, amount in transactions],
        TX,
    ).withColumn("amount_inr", F.col("amount_inr").cast("decimal(18,2)"))
    rows = [(fund, START + datetime.timedelta(day), float(p)) for fund, series in prices.items() for day, p in enumerate(series)]
    nav = spark.createDataFrame(rows, "amfi_code long, nav_date date, nav double")
    return {r.redemption_ref: r for r in holdings.capital_gains(tx, nav).collect()}


def by_loop(transactions, prices):
    lots, found = collections.defaultdict(list), {}
    for ref, who, fund, day, kind, amount in sorted(set(transactions), key=lambda t: (t[3], t[4] == "Redemption", t[0])):
        price = prices[fund][day]
        units = amount / price
        if kind != "Redemption":
            lots[who, fund].append([units, price, day])
            continue
        left, cost, gain = units, 0.0, [0.0, 0.0]
        for lot in lots[who, fund]:
            part = min(left, lot[0])
            lot[0] -= part
            left -= part
            cost += part * lot[1]
            gain[day - lot[2] > 365] += part * (price - lot[1])
        found[ref] = (units, left, cost, *gain)
    return found


def test_oldest_units_are_sold_first(spark):
    prices = {1: [5, 6, 8]}
    row = gains(spark, [(1, 1, 1, 0, "SIP", 50.0), (2, 1, 1, 1, "Lumpsum", 60.0), (3, 1, 1, 2, "Redemption", 120.0)], prices)[3]
    assert (row.units, row.unmatched_units, row.cost_inr, row.short_term_gain_inr, row.long_term_gain_inr) == (15, 0, 80, 40, 0)


def test_gains_match_a_loop_over_purchases(spark):
    rng = random.Random(3)
    prices = {fund: [rng.randint(5, 40) for _ in range(900)] for fund in (1, 2)}
    kinds = ["SIP", "Lumpsum", "Redemption", "Redemption"]
    transactions = [
        (ref, rng.randint(1, 6), rng.randint(1, 2), rng.choice([rng.randrange(900), 400]), rng.choice(kinds), float(rng.randint(1, 90) * 10))
        for ref in range(600)
    ]
    transactions += transactions[:20]  # delivered twice
    got, expected = gains(spark, transactions, prices), by_loop(transactions, prices)
    assert got.keys() == expected.keys() and any(u for _, u, *_ in expected.values())
    for ref, figures in expected.items():
        r = got[ref]
        found = (r.units, r.unmatched_units, r.cost_inr, r.short_term_gain_inr, r.long_term_gain_inr)
        assert found == pytest.approx(figures, abs=0.006), ref


def test_larger_tables_are_spread_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(holdings, "TASK_ROWS", 50)
    tx = spark.range(2_000).selectExpr(
        "id AS txn_ref", "id % 500 AS investor_id", "id % 2 AS amfi_code", "DATE'2022-01-01' AS transaction_date",
        "'SIP' AS transaction_type", "CAST(10 AS DECIMAL(18,2)) AS amount_inr",
    )
    nav = spark.range(2).selectExpr("id AS amfi_code", "DATE'2022-01-01' AS nav_date", "5D AS nav")
    stocks = spark.createDataFrame(
        [(0, "A", "Energy", "30", "2022-01-01"), (0, "B", "Banks", "10", "2022-01-01")],
        "amfi_code long, stock_symbol string, sector string, weight_pct string, portfolio_date string",
    )
    positions = holdings.investor_holdings(tx, nav)
    exposure = holdings.sector_exposure(positions, stocks, holdings.task_count(tx))
    for spread in (positions, holdings.capital_gains(tx, nav), exposure):
        assert spread.rdd.getNumPartitions() == 41
    found = {(r.investor_id, r.sector): (r.value_inr, r.share_pct) for r in exposure.collect()}
    assert len(found) == 750
    assert found[0, "Energy"] == (30, 75) and found[0, "Banks"] == (10, 25) and found[1, "Unknown"] == (40, 100)

"""Growth and risk measures per fund: CAGR, Sharpe, Sortino, drawdown,
regression against an index, tracking error.

All are single ``groupBy`` aggregates over per-fund rows (partial
aggregation map-side, one shuffle by fund), built from Spark's numerically
stable moment aggregates (``stddev_samp``, ``regr_sxx`` and friends) with
explicit guards for undefined values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.timeseries import daily_returns, drawdown_series, years_before

RISK_FREE_RATE = 0.065
PERIODS_PER_YEAR = 252


def _growth_totals(years: tuple[int, ...]) -> list[Column]:
    """What each horizon's growth needs of a fund's rows, which carry its last date as ``_end``."""
    totals = [F.max_by("nav", "nav_date").alias("_last")]
    for y in years:
        inside = F.col("nav_date") >= years_before(F.col("_end"), y)
        totals.append(F.min_by(F.when(inside, F.col("nav")), F.when(inside, F.col("nav_date"))).alias(f"_first_{y}"))
        totals.append(F.count_if(inside).alias(f"_n_{y}"))
    return totals


def _growth_rates(years: tuple[int, ...]) -> list[Column]:
    rates = []
    for y in years:
        growth = F.pow(F.try_divide(F.col("_last"), F.col(f"_first_{y}")), F.lit(1.0 / y))
        rates.append(F.when(F.col(f"_n_{y}") >= 2, (growth - 1) * 100).cast("double").alias(f"cagr_{y}yr_pct"))
    return rates


def trailing_cagr(nav: DataFrame, years: tuple[int, ...] = (1, 3, 5)) -> DataFrame:
    """Trailing CAGR (percent) per fund for each horizon, ending at its last date.

    The window of horizon y holds the fund's rows from its last date minus y
    years to its last date; NULL with fewer than 2 rows. The nominal y is
    used even when history is shorter.
    """
    end = F.max("nav_date").over(Window.partitionBy("amfi_code"))
    rows = nav.select("amfi_code", "nav_date", "nav", end.alias("_end"))
    return rows.groupBy("amfi_code").agg(*_growth_totals(years)).select("amfi_code", *_growth_rates(years))


def _excess_ratio(mean_r, sd, rf: float, periods: int):
    daily_rf = rf / periods
    return F.when(sd > 0, (mean_r - F.lit(daily_rf)) / sd * F.lit(math.sqrt(periods)))


def sharpe_ratio(
    returns: DataFrame, rf: float = RISK_FREE_RATE, periods: int = PERIODS_PER_YEAR
) -> DataFrame:
    """``(mean(r) - rf/periods) / sd(r) * sqrt(periods)``; NULL if sd is 0 or undefined."""
    r = F.col("daily_return")
    return returns.groupBy("amfi_code").agg(
        _excess_ratio(F.avg(r), F.stddev_samp(r), rf, periods).alias("sharpe_ratio")
    )


def sortino_ratio(
    returns: DataFrame, rf: float = RISK_FREE_RATE, periods: int = PERIODS_PER_YEAR
) -> DataFrame:
    """Excess mean over the sample sd of the strictly negative returns.

    The spread is taken about the negative returns' own mean, not as a
    downside deviation from a target; NULL with fewer than 2 negatives.
    """
    r = F.col("daily_return")
    neg = F.when(r < 0, r)
    return returns.groupBy("amfi_code").agg(
        _excess_ratio(F.avg(r), F.stddev_samp(neg), rf, periods).alias("sortino_ratio")
    )


def _risk_figures(rf: float, periods: int) -> list[Column]:
    """Ratios and worst drawdown of rows with ``daily_return`` and ``_dd``."""
    r = F.col("daily_return")
    return [
        _excess_ratio(F.avg(r), F.stddev_samp(r), rf, periods).alias("sharpe_ratio"),
        _excess_ratio(F.avg(r), F.stddev_samp(F.when(r < 0, r)), rf, periods).alias("sortino_ratio"),
        (F.min("_dd") * 100).alias("max_drawdown_pct"),
    ]


def risk_metrics(
    nav: DataFrame, rf: float = RISK_FREE_RATE, periods: int = PERIODS_PER_YEAR
) -> DataFrame:
    """Sharpe, Sortino and maximum drawdown (percent) per fund with a return.

    The drawdown's running peak is taken over return rows only, so a fund's
    first price is not part of it. Returns, peak and the aggregate share one
    partitioning by fund.
    """
    rows = daily_returns(nav, keep_price=True)
    running = Window.partitionBy("amfi_code").orderBy("nav_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    rows = rows.withColumn("_dd", F.col("nav") / F.max("nav").over(running) - 1)
    return rows.groupBy("amfi_code").agg(*_risk_figures(rf, periods))


def _regression_totals(y: str, x: str) -> list[Column]:
    yc, xc = F.col(y), F.col(x)
    return [
        F.regr_count(yc, xc).alias("observations"),
        F.regr_sxx(yc, xc).alias("_sxx"),
        F.regr_syy(yc, xc).alias("_syy"),
        F.regr_sxy(yc, xc).alias("_sxy"),
        F.regr_avgx(yc, xc).alias("_mx"),
        F.regr_avgy(yc, xc).alias("_my"),
    ]


def _regression_figures(periods: int, digits: int) -> list[Column]:
    slope = F.when(F.col("_sxx") > 0, F.col("_sxy") / F.col("_sxx"))
    intercept = F.col("_my") - slope * F.col("_mx")
    r2 = F.when(
        (F.col("_sxx") > 0) & (F.col("_syy") > 0),
        F.col("_sxy") * F.col("_sxy") / (F.col("_sxx") * F.col("_syy")),
    )
    return [
        F.round(intercept * periods * 100, digits).alias("alpha_pct"),
        F.round(slope, digits).alias("beta"),
        F.round(r2, digits).alias("r_squared"),
    ]


def regression_stats(
    pairs: DataFrame,
    keys: list[str],
    y: str = "fund_return",
    x: str = "index_return",
    periods: int = PERIODS_PER_YEAR,
    min_obs: int = 30,
    digits: int = 4,
) -> DataFrame:
    """Least squares of ``y`` on ``x`` with intercept, per ``keys``.

    alpha_pct = intercept * periods * 100, beta = slope, r_squared = squared
    correlation, each rounded to ``digits``. Constant x gives NULL for all
    three; constant y gives NULL r_squared. Groups under ``min_obs`` pairs
    are dropped.
    """
    stats = pairs.groupBy(*keys).agg(*_regression_totals(y, x))
    fitted = stats.where(F.col("observations") >= min_obs)
    return fitted.select(*keys, *_regression_figures(periods, digits), F.col("observations").cast("long").alias("observations"))


def fund_measures(
    nav: DataFrame,
    years: tuple[int, ...] = (1, 3, 5),
    rf: float = RISK_FREE_RATE,
    periods: int = PERIODS_PER_YEAR,
    min_obs: int = 30,
) -> DataFrame:
    """Growth, risk and regression figures of every fund from one pass over its prices.

    ``nav`` also holds the ``index_return`` of each fund's benchmark on that
    day, NULL where there is none. Gives the columns of ``trailing_cagr`` and
    ``risk_metrics``, and ``alpha_pct``, ``beta`` and ``r_squared`` of
    ``regression_stats``, NULL with fewer than ``min_obs`` pairs.
    """
    by_day = Window.partitionBy("amfi_code").orderBy("nav_date")
    before = F.lag("nav").over(by_day)
    rows = nav.withColumn("_before", before).withColumn("_end", F.max("nav_date").over(Window.partitionBy("amfi_code")))
    # A fund's first price has no return, and is no part of the running peak.
    returned = F.col("_before").isNotNull()
    peak = F.max(F.when(returned, F.col("nav"))).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("_dd", F.when(returned, F.col("nav") / peak - 1)).withColumn(
        "daily_return", F.try_divide(F.col("nav"), F.col("_before")) - 1
    )
    totals = [*_growth_totals(years), *_risk_figures(rf, periods), *_regression_totals("daily_return", "index_return")]
    fitted = [
        F.when(F.col("observations") >= min_obs, F.col(c)).alias(c) for c in ("alpha_pct", "beta", "r_squared")
    ]
    return (
        rows.groupBy("amfi_code").agg(*totals)
        .select("*", *_growth_rates(years), *_regression_figures(periods, 4))
        .select("amfi_code", *[f"cagr_{y}yr_pct" for y in years], "sharpe_ratio", "sortino_ratio", "max_drawdown_pct", *fitted)
    )


def tracking_error(
    pairs: DataFrame, periods: int = PERIODS_PER_YEAR
) -> DataFrame:
    """``sd(fund - index) * sqrt(periods) * 100`` per fund; NULL under 2 pairs."""
    diff = F.col("fund_return") - F.col("index_return")
    return pairs.groupBy("amfi_code").agg(
        (F.stddev_samp(diff) * F.lit(math.sqrt(periods)) * 100).alias("tracking_error_pct")
    )

"""Returns, growth, risk, distribution and benchmark-relative jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions import clamp, strip_text
from fundlake.operators import benchmark, distributions, risk, scoring, timeseries
from fundlake.operators.joins import join_small
from fundlake.plans import common
from fundlake.runtime import materialize, source_scoped_path


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily return of every fund from its cleaned, calendar-filled NAV."""
    return common.fund_returns(spark, data_dir)


def trailing_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 1-, 3- and 5-year CAGR of every fund, ending at its own last price."""
    return risk.trailing_cagr(common.clean_nav(spark, data_dir))


def sharpe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised Sharpe ratio of every fund against a 6.5 percent risk-free rate."""
    return risk.sharpe_ratio(common.fund_returns(spark, data_dir))


def sortino_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised Sortino ratio of every fund (spread of its negative returns)."""
    return risk.sortino_ratio(common.fund_returns(spark, data_dir))


def risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sharpe, Sortino and maximum drawdown per fund from daily prices."""
    return risk.risk_metrics(common.clean_nav(spark, data_dir))


def drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running peak and drawdown of every fund on every day after its first."""
    return timeseries.drawdown_series(common.clean_nav(spark, data_dir))


def rolling_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of each fund's annualised return over every 1-, 3- and 5-year holding period."""
    return timeseries.rolling_returns(common.clean_nav(spark, data_dir))


def worst_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth, peak date and trough date of each fund's worst fall."""
    return timeseries.worst_drawdown(common.clean_nav(spark, data_dir))


def return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sd, min, interpolated quartiles and max of all daily returns."""
    return distributions.return_summary(common.stored_fund_returns(spark, data_dir))


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """All daily returns in 100 equal-width bins, empty bins included."""
    return distributions.return_histogram(common.stored_fund_returns(spark, data_dir))


def return_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of all daily returns on a 200-point grid."""
    return distributions.return_density(common.stored_fund_returns(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each fund's daily returns (quantile sketches)."""
    return distributions.approx_return_quantiles(common.fund_returns(spark, data_dir))


def select_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index rows whose name matches 'Nifty 50$', case ignored."""
    return benchmark.select_benchmark(common.raw(spark, data_dir, "index_levels"))


def benchmark_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each index's return between consecutive observations, closes parsed and filled."""
    return benchmark.benchmark_returns(common.raw(spark, data_dir, "index_levels"))


def align_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund and index daily returns paired on common dates."""
    idx = benchmark.benchmark_returns(common.raw(spark, data_dir, "index_levels"))
    return benchmark.align_returns(common.fund_returns(spark, data_dir), idx)


def alpha_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression of each fund on each index; stored as ``alpha_beta``."""
    pairs = align_returns(spark, data_dir)
    result = risk.regression_stats(pairs, ["amfi_code", "index_name"])
    path = source_scoped_path(spark, "alpha_beta", data_dir)
    result.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _pooled_pairs(spark: SparkSession, data_dir: str, pattern: str, label: str, funds: DataFrame | None = None) -> DataFrame:
    idx = benchmark.pooled_series_returns(common.raw(spark, data_dir, "index_levels"), pattern, label)
    return benchmark.align_returns(common.fund_returns(spark, data_dir, funds), idx)


def tracking_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracking error of the five best-scored funds against the Nifty 100."""
    top = common.top_five(spark, data_dir)
    te = risk.tracking_error(_pooled_pairs(spark, data_dir, "Nifty 100", "Nifty 100", top))
    return te.join(F.broadcast(top), "amfi_code").select("amfi_code", "scheme_name", "tracking_error_pct")


def _master_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One registry row per fund; of several, the one that sorts last."""
    details = F.max(F.struct("fund_house", "sub_category", "benchmark", "expense_ratio_pct")).alias("_f")
    return common.raw(spark, data_dir, "fund_master").groupBy("amfi_code").agg(details).select("amfi_code", "_f.*")


def fund_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth, risk and benchmark-relative measures per registered fund; stored."""
    funds = _master_funds(spark, data_dir)
    idx = benchmark.normalised_index_returns(common.raw(spark, data_dir, "index_levels"))
    index = idx.select(
        "index_name", F.col("index_date").alias("nav_date"), F.col("market_return").alias("index_return")
    )
    names = funds.select("amfi_code", F.lower(strip_text("benchmark")).alias("index_name"))
    nav = join_small(common.clean_nav(spark, data_dir), names, "amfi_code")
    measures = risk.fund_measures(join_small(nav, index, ["index_name", "nav_date"], "left"))
    report = funds.join(measures, "amfi_code").select(
        "amfi_code", "fund_house", "sub_category", "benchmark",
        "cagr_1yr_pct", "cagr_3yr_pct", "cagr_5yr_pct",
        "sharpe_ratio", "sortino_ratio", "max_drawdown_pct", "alpha_pct", "beta",
    )
    path = source_scoped_path(spark, "fund_risk_report", data_dir)
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def computed_fund_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorecard's weights applied to metrics computed from prices."""
    idx = benchmark.pooled_series_returns(common.raw(spark, data_dir, "index_levels"), "Nifty 100", "Nifty 100")
    index = idx.select(F.col("index_date").alias("nav_date"), F.col("market_return").alias("index_return"))
    measures = risk.fund_measures(join_small(common.clean_nav(spark, data_dir), index, "nav_date", "left"), years=(3,))
    table = _master_funds(spark, data_dir).join(measures, "amfi_code").select(
        "amfi_code",
        clamp("expense_ratio_pct", 0.1, 2.5).alias("expense_ratio_pct"),
        F.col("cagr_3yr_pct").alias("return_3yr_pct"),
        "sharpe_ratio",
        "max_drawdown_pct",
        F.col("alpha_pct").alias("alpha"),
    )
    # Each metric is ranked on its own, so the figures are written once.
    scored = scoring.fund_scorecard(materialize(table))
    return scored.select(
        "amfi_code", "return_3yr_pct", "sharpe_ratio", "alpha", "expense_ratio_pct", "max_drawdown_pct", "fund_score"
    ).orderBy(*scoring.score_order(scored))

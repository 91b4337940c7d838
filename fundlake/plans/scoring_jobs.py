"""Scorecard, top-fund comparison and correlation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators import benchmark, correlation, scoring, timeseries
from fundlake.plans import common
from fundlake.runtime import materialize, source_scoped_path

SCORECARD_COLUMNS = [
    "amfi_code", "scheme_name", "fund_house", "category",
    "rank_3yr", "rank_sharpe", "rank_alpha", "rank_expense", "rank_drawdown", "fund_score",
]


def fund_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile-rank score of every scheme, best first; stored as ``fund_scorecard``."""
    card = common.scorecard(spark, data_dir).select(*SCORECARD_COLUMNS)
    path = source_scoped_path(spark, "fund_scorecard", data_dir)
    card.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    return stored.orderBy(*scoring.score_order(stored))


def top_fund_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled NAV of the five best-scored funds with their scheme names."""
    top = common.top_five(spark, data_dir)
    nav = common.clean_nav(spark, data_dir, top)
    return nav.join(F.broadcast(top), "amfi_code").select("amfi_code", "scheme_name", "nav_date", "nav")


def align_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-scored funds on one date axis over the last three years, filled both ways."""
    # The five funds' history is small and read by several subqueries.
    history = materialize(top_fund_history(spark, data_dir).select("amfi_code", "nav_date", "nav"))
    return timeseries.align_panel(history)


def _index_closes(indices: DataFrame, pattern: str, label: str) -> DataFrame:
    obs = benchmark.parse_index_levels(benchmark.select_benchmark(indices, pattern), series=F.lit(label))
    return obs.groupBy(F.col("index_name").alias("series"), F.col("index_date").alias("value_date")).agg(
        F.max("close_value").alias("value")
    )


def growth_of_100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of 100 for the top five funds and the Nifty 50 and Nifty 100."""
    panel = materialize(align_panel(spark, data_dir))
    indices = common.raw(spark, data_dir, "index_levels")
    closes = _index_closes(indices, "Nifty 50$", "Nifty 50").unionByName(
        _index_closes(indices, "Nifty 100", "Nifty 100")
    )
    return timeseries.growth_series(panel).unionByName(timeseries.index_growth(closes, panel))


def top_funds_by_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten funds with the most daily returns."""
    return correlation.top_funds_by_coverage(common.price_spans(spark, data_dir))


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise return correlation among the ten funds with the longest history."""
    # The list of ten funds and their returns are each read more than once.
    funds = materialize(top_funds_by_coverage(spark, data_dir))
    returns = materialize(common.fund_returns(spark, data_dir, funds))
    return correlation.return_correlation(returns, funds)

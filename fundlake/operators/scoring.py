"""Fund scorecards from percentile ranks, and top-k selections.

Ranks are computed for all metrics in one distributed positioning pass (see
:func:`fundlake.operators.positions.percentile_ranks`), never with an
unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators.positions import percentile_ranks

# Metric, rank column, weight and direction of the fund score. Ascending
# metrics give the highest value the best rank; the expense ratio is ranked
# the other way (cheapest best). Drawdowns are negative, so ascending.
SCORE_WEIGHTS: tuple[tuple[str, str, float, bool], ...] = (
    ("return_3yr_pct", "rank_3yr", 0.30, True),
    ("sharpe_ratio", "rank_sharpe", 0.25, True),
    ("alpha", "rank_alpha", 0.20, True),
    ("expense_ratio_pct", "rank_expense", 0.15, False),
    ("max_drawdown_pct", "rank_drawdown", 0.10, True),
)
MISSING_RANK = 0.5
SCORE_DIGITS = 6


def score_order(df: DataFrame, key: str = "amfi_code"):
    """Best first: score rounded to 6 places descending, then the key ascending."""
    return [F.round("fund_score", SCORE_DIGITS).desc(), F.col(key).asc()]


def fund_scorecard(perf: DataFrame, weights=SCORE_WEIGHTS, key: str = "amfi_code") -> DataFrame:
    """Weighted percentile-rank score (0-100) of every row, best first.

    A metric's rank is the average 1-based position of its ties divided by
    the number of non-NULL values; a NULL metric has rank 0.5.
    """
    metrics = {rank: (col, asc) for col, rank, _, asc in weights}
    ranked = percentile_ranks(perf, key, metrics)
    ranked = ranked.withColumns({rank: F.coalesce(rank, F.lit(MISSING_RANK)) for rank in metrics})
    score = None
    for _, rank, weight, _ in weights:
        term = F.lit(weight) * F.col(rank)
        score = term if score is None else score + term
    return ranked.withColumn("fund_score", score * 100)


def top_funds(scorecard: DataFrame, n: int = 5, key: str = "amfi_code") -> DataFrame:
    """The first ``n`` rows of a scorecard in score order (a top-k, not a sample)."""
    return scorecard.orderBy(*score_order(scorecard, key)).limit(n)


def top_by_count(df: DataFrame, key: str, count_col: str, n: int) -> DataFrame:
    """Keys with the largest ``count_col``; ties by ascending key."""
    return df.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(n)

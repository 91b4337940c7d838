"""Return coverage and pairwise correlation among a chosen set of funds.

The fund set is a small top-k (ten funds), broadcast by a fixed bound, so
the date self-join emits at most ten-by-ten pairs per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators.scoring import top_by_count


def top_funds_by_coverage(spans: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` funds with the most daily returns; ties by ascending code.

    ``spans`` holds each fund's ``first_date`` and last ``nav_date``. A filled
    history has a return on every day after its first, so they give the count.
    """
    days = F.datediff("nav_date", "first_date").cast("long")
    counts = spans.select("amfi_code", days.alias("return_count")).where("return_count > 0")
    return top_by_count(counts, "amfi_code", "return_count", n)


def return_correlation(returns: DataFrame, funds: DataFrame) -> DataFrame:
    """Pearson correlation for every ordered pair of ``funds`` (diagonal included).

    Computed once per unordered pair on common dates, then mirrored. NULL
    with fewer than 2 common dates or zero variance on either side.
    """
    chosen = returns.join(F.broadcast(funds.select("amfi_code")), "amfi_code", "left_semi").select(
        "amfi_code", "nav_date", F.col("daily_return").alias("r")
    ).where(F.col("r").isNotNull())
    a = chosen.select(F.col("amfi_code").alias("fund_a"), "nav_date", F.col("r").alias("ra"))
    b = chosen.select(F.col("amfi_code").alias("fund_b"), "nav_date", F.col("r").alias("rb"))
    pairs = a.join(b, "nav_date").where(F.col("fund_a") <= F.col("fund_b"))
    stats = pairs.groupBy("fund_a", "fund_b").agg(
        F.count(F.lit(1)).alias("_n"),
        F.regr_sxy("rb", "ra").alias("_sxy"),
        F.regr_sxx("rb", "ra").alias("_sxx"),
        F.regr_syy("rb", "ra").alias("_syy"),
    )
    corr = F.when(
        (F.col("_n") >= 2) & (F.col("_sxx") > 0) & (F.col("_syy") > 0),
        F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy")),
    )
    half = stats.select("fund_a", "fund_b", corr.alias("correlation"))
    mirror = half.where(F.col("fund_a") != F.col("fund_b")).select(
        F.col("fund_b").alias("fund_a"), F.col("fund_a").alias("fund_b"), "correlation"
    )
    full = half.unionByName(mirror)
    # Pairs with no common date at all still get a row (NULL correlation):
    # the chosen codes (a top-k list, so bounded) are paired by exploding
    # the list twice.
    codes = funds.agg(F.collect_list("amfi_code").alias("_codes"))
    grid = codes.select(F.explode("_codes").alias("fund_a"), "_codes").select(
        "fund_a", F.explode("_codes").alias("fund_b")
    )
    return grid.join(full, ["fund_a", "fund_b"], "left").orderBy("fund_a", "fund_b")

"""Distribution summaries of pooled returns: statistics, histogram, density,
approximate per-fund quantiles.

Exact quantiles use a distributed sort (no group is collected into one
task). The kernel density is evaluated from a fine pre-binning of the
values: each non-empty bin (width a thousandth of the bandwidth) adds its
count times the kernel at the grid points within 8 bandwidths, so the cost
is bounded independently of the number of returns.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators.positions import exact_quantiles

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def return_summary(returns: DataFrame) -> DataFrame:
    """Count, mean, sample sd, min, interpolated quartiles and max of all returns."""
    r = F.col("daily_return")
    moments = returns.agg(
        F.count(r).alias("n"),
        F.avg(r).alias("mean"),
        F.stddev_samp(r).alias("sd"),
        F.min(r).alias("min_return"),
        F.max(r).alias("max_return"),
    )
    quart = exact_quantiles(returns, "daily_return", QUARTILES)
    q = quart.select(F.struct("p25", "p50", "p75")).scalar()
    return moments.select(
        "n", "mean", "sd", "min_return",
        q["p25"].alias("p25"), q["p50"].alias("p50"), q["p75"].alias("p75"),
        "max_return",
    )


def return_histogram(returns: DataFrame, bins: int = 100) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max; empty bins kept.

    Bin i covers ``[min + (i-1)w, min + iw)``; the maximum goes into the last
    bin. The bin from the division is corrected against the exact edges so
    rounding cannot move a value across a stated bound.
    """
    r = F.col("daily_return")
    # One scalar subquery for both bounds, so the returns are scanned once for them.
    bounds = returns.agg(F.struct(F.min(r).alias("lo"), F.max(r).alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    width = (hi - lo) / bins

    def edge(i):
        return lo + (i - 1) * width

    raw_bin = F.when(width > 0, F.floor((r - lo) / width) + 1).otherwise(F.lit(1))
    b0 = F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins))
    b1 = (
        F.when(width <= 0, b0)
        .when(r < edge(b0), b0 - 1)
        .when((b0 < bins) & (r >= edge(b0 + 1)), b0 + 1)
        .otherwise(b0)
    )
    counts = returns.where(r.isNotNull()).groupBy(b1.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("_count")
    )
    axis = returns.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        axis.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            edge(F.col("bin")).alias("bin_start"),
            (lo + F.col("bin") * width).alias("bin_end"),
            F.coalesce(F.col("_count"), F.lit(0)).cast("long").alias("count"),
        )
        .orderBy("bin")
    )


def return_density(
    returns: DataFrame, points: int = 200, bins_per_bandwidth: int = 1000, cutoff: float = 8.0
) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min to max.

    Bandwidth is Scott's rule, ``sd * n^(-1/5)``. Values are pre-binned to
    width ``h / bins_per_bandwidth`` (the binning error is far below 0.1% of
    the peak density), and kernel terms beyond ``cutoff`` bandwidths, which
    are below 1e-14 of the peak, are skipped.
    """
    r = F.col("daily_return")
    stats = returns.agg(
        F.struct(
            F.count(r).alias("n"), F.stddev_samp(r).alias("sd"), F.min(r).alias("lo"), F.max(r).alias("hi")
        )
    ).scalar()
    n, sd, lo, hi = stats["n"], stats["sd"], stats["lo"], stats["hi"]
    # Equal returns have no spread and so no density.
    h = F.nullif(sd * F.pow(n.cast("double"), F.lit(-0.2)), F.lit(0.0))
    step = (hi - lo) / (points - 1)
    delta = h / bins_per_bandwidth
    binned = (
        returns.where(r.isNotNull())
        .groupBy(F.floor((r - lo) / delta).alias("_b"))
        .agg(F.count(F.lit(1)).alias("_c"))
        .select(
            (lo + (F.col("_b") + 0.5) * delta).alias("_center"),
            "_c",
        )
    )
    # Grid points within cutoff bandwidths of each bin center.
    first = F.greatest(F.ceil((F.col("_center") - cutoff * h - lo) / step), F.lit(0))
    last = F.least(F.floor((F.col("_center") + cutoff * h - lo) / step), F.lit(points - 1))
    contrib = (
        binned.select("_center", "_c", F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("point"))
        .withColumn("_x", lo + F.col("point") * step)
        .withColumn("_z", (F.col("_x") - F.col("_center")) / h)
        .groupBy("point")
        .agg(F.sum(F.col("_c") * F.exp(-F.col("_z") * F.col("_z") / 2)).alias("_k"))
    )
    axis = returns.sparkSession.range(points).select(F.col("id").cast("int").alias("point"))
    norm = n * h * math.sqrt(2 * math.pi)
    return (
        axis.join(F.broadcast(contrib), "point", "left")
        .select(
            "point",
            (lo + F.col("point") * (hi - lo) / (points - 1)).alias("x"),
            (F.coalesce(F.col("_k"), F.lit(0.0)) / norm).alias("density"),
        )
        .orderBy("point")
    )


def approx_return_quantiles(returns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per-fund quartiles from mergeable quantile sketches (rank error 1/accuracy)."""
    q = F.percentile_approx("daily_return", [0.25, 0.5, 0.75], accuracy)
    return returns.groupBy("amfi_code").agg(q.alias("_q")).select(
        "amfi_code",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )

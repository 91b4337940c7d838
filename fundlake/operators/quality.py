"""Code coverage between the scheme registry and delivered price feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.cleaning import parse_nav_rows, valid_price


def delivered_feed_codes(feeds: DataFrame) -> DataFrame:
    """Distinct requested codes of successful (HTTP 200) documents with data."""
    ok = (F.col("http_status") == 200) & (F.when(F.col("data").isNull(), F.lit(0)).otherwise(F.size("data")) > 0)
    return feeds.where(ok).select(F.col("requested_code").alias("scheme_code")).distinct()


def master_codes(master: DataFrame) -> DataFrame:
    return master.select("amfi_code").where(F.col("amfi_code").isNotNull()).distinct()


def reconcile_codes(master: DataFrame, feed_codes: DataFrame) -> DataFrame:
    """Registry codes with no delivered feed (``missing``) and delivered codes
    absent from the registry (``orphan``)."""
    m = master_codes(master)
    f = feed_codes.select(F.col("scheme_code").alias("amfi_code"))
    missing = m.join(f, "amfi_code", "left_anti").withColumn("kind", F.lit("missing"))
    orphan = f.join(m, "amfi_code", "left_anti").withColumn("kind", F.lit("orphan"))
    return missing.unionByName(orphan).orderBy("kind", "amfi_code")


def coverage_report(master: DataFrame, feed_codes: DataFrame) -> DataFrame:
    """Counts of master, feed, matched, missing and orphan codes, and a verdict.

    One full outer join of the two distinct code sets; the verdict is FAIL
    when any registry code has no feed. Orphans alone still pass.
    """
    m = master_codes(master).withColumn("_in_master", F.lit(True))
    f = feed_codes.select(F.col("scheme_code").alias("amfi_code")).withColumn("_in_feed", F.lit(True))
    both = m.join(f, "amfi_code", "full_outer")
    in_m = F.coalesce(F.col("_in_master"), F.lit(False))
    in_f = F.coalesce(F.col("_in_feed"), F.lit(False))
    counts = both.agg(
        F.count_if(in_m).cast("long").alias("master_codes"),
        F.count_if(in_f).cast("long").alias("feed_codes"),
        F.count_if(in_m & in_f).cast("long").alias("matched"),
        F.count_if(in_m & ~in_f).cast("long").alias("missing"),
        F.count_if(in_f & ~in_m).cast("long").alias("orphan"),
    )
    return counts.withColumn("verdict", F.when(F.col("missing") > 0, "FAIL").otherwise("PASS"))


def nav_gap_report(raw: DataFrame, max_days: int = 3) -> DataFrame:
    """Gaps of more than ``max_days`` days between a fund's consecutive valid price dates.

    ``fill_days`` is the number of rows the calendar fill will add in the gap.
    """
    priced = parse_nav_rows(raw).where(F.col("nav_day").isNotNull() & valid_price("nav"))
    days = priced.select("amfi_code", F.col("nav_day").alias("gap_start")).distinct()
    following = F.lead("gap_start").over(Window.partitionBy("amfi_code").orderBy("gap_start"))
    gaps = days.withColumn("gap_end", following).withColumn("gap_days", F.date_diff("gap_end", "gap_start"))
    return gaps.where(F.col("gap_days") > max_days).withColumn("fill_days", F.col("gap_days") - 1)


def price_differences(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Days on which two price sources of a fund differ, within the span that both cover.

    Both hold at most one price per fund and day, before any calendar fill.
    ``kind`` is ``price`` (two unequal prices), ``feed_only`` or
    ``history_only``. The sources are stacked and grouped, not joined, and the
    spans come from a window over a fund's days.
    """
    none = F.lit(None).cast("double")
    stacked = feed.select("amfi_code", "nav_date", F.col("nav").alias("feed_nav"), none.alias("history_nav")).unionByName(
        history.select("amfi_code", "nav_date", none.alias("feed_nav"), F.col("nav").alias("history_nav"))
    )
    days = stacked.groupBy("amfi_code", "nav_date").agg(
        F.max("feed_nav").alias("feed_nav"), F.max("history_nav").alias("history_nav")
    )
    fund = Window.partitionBy("amfi_code")

    def edge(pick, source: str):
        return pick(F.when(F.col(source).isNotNull(), F.col("nav_date"))).over(fund)

    for name, pick in (("first", F.min), ("last", F.max)):
        for source in ("feed_nav", "history_nav"):
            days = days.withColumn(f"{name}_{source}", edge(pick, source))
    shared = (
        F.col("first_feed_nav").isNotNull()
        & F.col("first_history_nav").isNotNull()
        & (F.col("nav_date") >= F.greatest("first_feed_nav", "first_history_nav"))
        & (F.col("nav_date") <= F.least("last_feed_nav", "last_history_nav"))
    )
    kind = F.when(F.col("history_nav").isNull(), "feed_only").when(F.col("feed_nav").isNull(), "history_only").otherwise("price")
    return days.where(shared & ~F.col("feed_nav").eqNullSafe(F.col("history_nav"))).select(
        "amfi_code", "nav_date", kind.alias("kind"), "feed_nav", "history_nav"
    )

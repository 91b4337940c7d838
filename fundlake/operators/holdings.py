"""What investors hold in funds, and what funds hold in stocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions import parse_iso_date, parse_plain_number
from fundlake.operators.joins import join_small
from fundlake.operators.reports import INVESTMENT_TYPES

REDEMPTION = "Redemption"
UNKNOWN = "Unknown"
# Rows that meet in one task, so that a task's memory does not grow with the tables.
TASK_ROWS = 500_000


def task_count(*tables: DataFrame) -> int:
    """Tasks over which to spread the rows of ``tables``."""
    return 1 + sum(table.count() for table in tables) // TASK_ROWS


def priced_transactions(tx: DataFrame, nav: DataFrame) -> DataFrame:
    """Purchases and redemptions with the ``nav`` of their day and the fund's ``last`` price.

    ``tx`` are cleaned transactions, each ``txn_ref`` counted once; ``nav`` is
    calendar-filled. A transaction is priced at its fund's NAV of that day, or
    at the last one if it is later; before the first one it stays unpriced, and
    its money still counts. Prices are joined on fund and day, so a fund with
    much of all transactions is spread over its days. Larger tables are joined
    in more tasks.
    """
    tasks = task_count(tx, nav)
    kept = tx.where(F.col("transaction_type").isin(*INVESTMENT_TYPES, REDEMPTION) & F.col("amfi_code").isNotNull())
    kept = kept.select("txn_ref", "investor_id", "amfi_code", "transaction_date", "transaction_type", "amount_inr")
    last = nav.groupBy("amfi_code").agg(F.max(F.struct("nav_date", "nav")).alias("last"))
    once = kept.repartition(tasks, "txn_ref").dropDuplicates(["txn_ref"])
    dated = join_small(once, last, "amfi_code", "left").withColumn("nav_date", F.least("transaction_date", "last.nav_date"))
    day = ["amfi_code", "nav_date"]
    return dated.repartition(tasks, *day).join(nav.repartition(tasks, *day), day, "left")


def investor_holdings(tx: DataFrame, nav: DataFrame) -> DataFrame:
    """Units, money in and out and present worth per investor and fund."""
    priced = priced_transactions(tx, nav)
    redeemed = F.col("transaction_type") == REDEMPTION
    bought = F.col("amount_inr") / F.col("nav")

    def money(when: Column) -> Column:
        return F.sum(F.when(when, F.col("amount_inr")).otherwise(0)).cast("decimal(28,2)")

    position = ["investor_id", "amfi_code"]
    held = priced.repartition(task_count(tx), *position).groupBy(*position).agg(
        F.coalesce(F.sum(F.when(redeemed, -bought).otherwise(bought).cast("double")), F.lit(0.0)).alias("units"),
        money(~redeemed).alias("invested_inr"),
        money(redeemed).alias("redeemed_inr"),
        F.max("last.nav").alias("last_nav"),
        F.count_if(F.col("nav").isNull()).alias("unpriced_count"),
    )
    return held.select(
        "investor_id",
        "amfi_code",
        F.round("units", 4).alias("units"),
        "invested_inr",
        "redeemed_inr",
        F.round(F.col("units") * F.col("last_nav"), 2).alias("current_value_inr"),
        "unpriced_count",
    )


def capital_gains(tx: DataFrame, nav: DataFrame, long_term_days: int = 365) -> DataFrame:
    """Realised gain of every redemption against the investor's oldest unsold units.

    Units that no purchase up to that day covers are unmatched, and are not
    taken from later purchases. Purchases and matched sales of a fund are laid
    end to end on one line of units; each stretch between two ends belongs to
    one purchase and at most one sale. So running sums and one sort replace a
    loop over lots or a join of sales to purchases. Units are decimals short
    enough for exact sums, as ends that should meet have to be equal.
    """
    position = ["investor_id", "amfi_code"]
    sold = F.col("transaction_type") == REDEMPTION
    rows = priced_transactions(tx, nav).where(F.col("nav").isNotNull()).select(
        *position, "txn_ref", F.col("transaction_date").alias("day"), "nav", sold.alias("sold"),
        (F.col("amount_inr") / F.col("nav")).cast("decimal(24,10)").alias("units"),
    ).repartition(task_count(tx), *position)
    in_time = Window.partitionBy(*position).orderBy("day", "sold", "txn_ref").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({
        "bought_so_far": F.sum(F.when(~F.col("sold"), F.col("units")).otherwise(0)).over(in_time),
        "sold_so_far": F.sum(F.when(F.col("sold"), F.col("units")).otherwise(0)).over(in_time),
    })
    short = F.greatest(F.col("sold_so_far") - F.col("bought_so_far"), F.lit(0))
    rows = rows.withColumn("short_so_far", F.max(F.when(F.col("sold"), short).otherwise(0)).over(in_time))
    rows = rows.withColumn("end", F.when(F.col("sold"), F.col("sold_so_far") - F.col("short_so_far")).otherwise(F.col("bought_so_far")))

    # Read from the far end, the latest purchase and sale seen are those whose stretch this is.
    from_end = Window.partitionBy(*position).orderBy(*[F.desc(c) for c in ("end", "day", "sold", "txn_ref")])
    seen = from_end.rowsBetween(Window.unboundedPreceding, 0)
    sale = F.struct("txn_ref", "day", "nav", "units", "short_so_far")
    stretches = rows.select(
        *position,
        (F.col("end") - F.coalesce(F.lead("end").over(from_end), F.lit(0))).cast("double").alias("part"),
        F.last(F.when(F.col("sold"), sale), ignorenulls=True).over(seen).alias("sale"),
        F.last(F.when(~F.col("sold"), F.struct("day", "nav")), ignorenulls=True).over(seen).alias("lot"),
    ).where(F.col("sale").isNotNull())
    gain = F.col("part") * (F.col("sale.nav") - F.col("lot.nav"))
    is_long = F.datediff("sale.day", "lot.day") > long_term_days

    def money(amount: Column) -> Column:
        return F.round(F.coalesce(F.sum(amount), F.lit(0.0)), 2)

    sales = stretches.groupBy(*position, "sale").agg(
        money(F.col("part") * F.col("lot.nav")).alias("cost_inr"),
        money(F.when(~is_long, gain)).alias("short_term_gain_inr"),
        money(F.when(is_long, gain)).alias("long_term_gain_inr"),
    )
    before = F.lag("sale.short_so_far").over(Window.partitionBy(*position).orderBy("sale.day", "sale.txn_ref"))
    unmatched = F.col("sale.short_so_far") - F.coalesce(before, F.lit(0))
    return sales.select(
        F.col("sale.txn_ref").alias("redemption_ref"),
        *position,
        F.col("sale.day").alias("redemption_date"),
        F.round(F.col("sale.units").cast("double"), 4).alias("units"),
        F.round(unmatched.cast("double"), 4).alias("unmatched_units"),
        "cost_inr", "short_term_gain_inr", "long_term_gain_inr",
    )


def sector_exposure(positions: DataFrame, holdings: DataFrame, tasks: int | None = None) -> DataFrame:
    """What each investor's money is in by sector, looking through funds to their stocks.

    ``positions`` are rows of ``investor_holdings``. A position's value is
    divided over its fund's latest portfolio by weight. Stocks without a
    sector, and funds without a weighted portfolio, count as 'Unknown'. An
    investor's positions are brought together before they are divided, in
    ``tasks`` tasks or as many as the session shuffles into.
    """
    day = parse_iso_date("portfolio_date", trim=False)
    rows = holdings.distinct().select("amfi_code", "sector", day.alias("day"), parse_plain_number("weight_pct").alias("weight"))
    by_sector = rows.where(F.col("day").isNotNull()).groupBy("amfi_code", "day", F.coalesce("sector", F.lit(UNKNOWN)).alias("sector")).agg(
        F.sum(F.when(F.col("weight") > 0, F.col("weight"))).alias("weight")
    )
    # From here on there is one row per fund, day and sector.
    fund = Window.partitionBy("amfi_code")
    latest = by_sector.withColumn("latest", F.max("day").over(fund)).where("day = latest AND weight IS NOT NULL")
    parts = latest.select("amfi_code", "sector", (F.col("weight") / F.sum("weight").over(fund)).alias("part"))
    portfolios = parts.groupBy("amfi_code").agg(F.collect_list(F.struct("sector", "part")).alias("parts"))
    held = positions.where("current_value_inr > 0").select("investor_id", "amfi_code", "current_value_inr")
    held = held.repartition(*([tasks] if tasks else []), "investor_id")
    whole = F.array(F.struct(F.lit(UNKNOWN).alias("sector"), F.lit(1.0).alias("part")))
    spread = join_small(held, portfolios, "amfi_code", "left").select(
        "investor_id", "current_value_inr", F.inline(F.coalesce("parts", whole))
    )
    valued = spread.groupBy("investor_id", "sector").agg(F.sum(F.col("current_value_inr") * F.col("part")).alias("value_inr"))
    total = F.sum("value_inr").over(Window.partitionBy("investor_id"))
    return valued.withColumn("share_pct", F.col("value_inr") * 100 / total)


def portfolio_changes(holdings: DataFrame) -> DataFrame:
    """Stocks entered, exited and held between each fund's consecutive portfolios.

    Every holding speaks twice: as what its own portfolio has, and as what the
    fund's next one had before. Grouping both by stock compares the portfolios
    without joining the table to itself. A weight that is no plain number is
    NULL; a stock that a portfolio lacks weighs 0 there.
    """
    day = parse_iso_date("portfolio_date", trim=False)
    rows = holdings.select("amfi_code", day.alias("day"), "stock_symbol", parse_plain_number("weight_pct").alias("weight"))
    rows = rows.where(F.col("day").isNotNull()).groupBy("amfi_code", "day", "stock_symbol").agg(F.max("weight").alias("weight"))
    by_day = Window.partitionBy("amfi_code").orderBy(F.unix_date("day"))
    before = F.max("day").over(by_day.rangeBetween(Window.unboundedPreceding, -1))
    after = F.min("day").over(by_day.rangeBetween(1, Window.unboundedFollowing))
    sides = F.array(
        F.struct(F.col("before").alias("previous_date"), F.col("day").alias("portfolio_date"), F.lit(True).alias("later")),
        F.struct(F.col("day").alias("previous_date"), F.col("after").alias("portfolio_date"), F.lit(False).alias("later")),
    )
    spoken = rows.withColumn("before", before).withColumn("after", after).select(
        "amfi_code", "stock_symbol", "weight", F.inline(sides)
    )
    spoken = spoken.where(F.col("previous_date").isNotNull() & F.col("portfolio_date").isNotNull())
    in_later, in_earlier = F.bool_or("later"), F.bool_or(~F.col("later"))

    def weight(present: Column, later: bool) -> Column:
        own = F.max(F.when(F.col("later") == later, F.col("weight")))
        return F.when(present, own).otherwise(0.0)

    change = F.when(~in_earlier, "entered").when(~in_later, "exited").otherwise("held")
    compared = spoken.groupBy("amfi_code", "previous_date", "portfolio_date", "stock_symbol").agg(
        change.alias("change"),
        weight(in_earlier, False).alias("weight_before_pct"),
        weight(in_later, True).alias("weight_after_pct"),
    )
    return compared.withColumn("weight_change_pct", F.col("weight_after_pct") - F.col("weight_before_pct"))

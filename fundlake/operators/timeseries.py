"""Per-fund time-series windows: returns, drawdowns, panels and rebasing.

Every window here is partitioned by fund (or index) and ordered by date, on
calendar-filled series whose length is bounded by the days of history, so
no single window partition grows with data volume. Consecutive windows with
the same partitioning share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _by_date(key: str, day: str) -> Window:
    return Window.partitionBy(key).orderBy(day)


def daily_returns(
    nav: DataFrame, key: str = "amfi_code", day: str = "nav_date", value: str = "nav",
    keep_price: bool = False,
) -> DataFrame:
    """``value / previous value - 1`` per key in date order; first rows give none."""
    prev = F.lag(value).over(_by_date(key, day))
    cols = [key, day]
    if keep_price:
        cols.append(value)
    return (
        nav.select(*cols, F.col(value).alias("_v"), prev.alias("_prev"))
        .where(F.col("_prev").isNotNull())
        .select(*cols, F.try_divide(F.col("_v"), F.col("_prev")).alias("_ratio"))
        .select(*cols, (F.col("_ratio") - 1).alias("daily_return"))
    )


def drawdown_series(nav: DataFrame, include_first: bool = False) -> DataFrame:
    """Running peak and ``nav / peak - 1`` per fund-day.

    By default each fund's first row is dropped before the peak is taken,
    matching the return-based risk figures (the first day has no return).
    """
    w = _by_date("amfi_code", "nav_date")
    rows = nav.select("amfi_code", "nav_date", "nav")
    if not include_first:
        rows = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") > 1).drop("_rn")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("running_peak", F.max("nav").over(running)).withColumn(
        "drawdown", F.col("nav") / F.col("running_peak") - 1
    )


def worst_drawdown(nav: DataFrame, include_first: bool = False) -> DataFrame:
    """Depth (percent) and dates of each fund's worst fall from a running peak.

    The trough is the earliest date of the minimum drawdown; the peak is the
    earliest date holding the highest price up to the trough. Both come from
    struct ordering in one running window and one aggregate.
    """
    w = _by_date("amfi_code", "nav_date")
    rows = nav.select("amfi_code", "nav_date", "nav")
    if not include_first:
        rows = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") > 1).drop("_rn")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    # Highest price so far; among equal prices the earliest date wins.
    peak = F.max(F.struct(F.col("nav").alias("p"), (-F.unix_date("nav_date")).alias("neg_day"))).over(running)
    with_peak = rows.withColumn("_peak", peak).select(
        "amfi_code",
        "nav_date",
        (F.col("nav") / F.col("_peak.p") - 1).alias("dd"),
        F.date_from_unix_date(-F.col("_peak.neg_day")).alias("peak_day"),
    )
    worst = with_peak.groupBy("amfi_code").agg(
        F.min(F.struct("dd", "nav_date", "peak_day")).alias("_w")
    )
    return worst.select(
        "amfi_code",
        (F.col("_w.dd") * 100).alias("max_drawdown_pct"),
        F.col("_w.peak_day").alias("peak_date"),
        F.col("_w.nav_date").alias("trough_date"),
    )


def fill_both_ways(df: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """Fill NULL ``value`` forward, then backward, within each key.

    The backward fill uses a descending running frame: an unbounded-following
    frame would be recomputed for every row.
    """
    fwd = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    back = Window.partitionBy(key).orderBy(F.col(day).desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    filled = df.withColumn(value, F.last(value, ignorenulls=True).over(fwd))
    return filled.withColumn(value, F.last(value, ignorenulls=True).over(back))


def rebase_to_100(df: DataFrame, key: str, day: str, value: str, out: str = "growth") -> DataFrame:
    """``value / first value * 100`` per key; NULL when the first value is 0."""
    first = F.first(value).over(
        Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumn(out, F.try_divide(F.col(value), F.nullif(first, F.lit(0.0))) * 100)


def years_before(day: Column, years: int) -> Column:
    """Same month and day ``years`` earlier; 29 February becomes 28 February."""
    return F.add_months(day, -12 * years)


def align_panel(history: DataFrame, years: int = 3) -> DataFrame:
    """Chosen funds on one date axis over the last ``years`` years.

    Panel dates are the union of the funds' dates; the window runs from the
    latest date minus ``years`` to the latest date (all dates if that leaves
    fewer than 2). Each fund gets a row per kept date, filled forward then
    backward from kept values only. ``history`` holds a small chosen set of
    funds, so their code list is bounded.
    """
    dates = history.select("nav_date").distinct()
    latest = dates.agg(F.max("nav_date")).scalar()
    cut = years_before(latest, years)
    in_window = dates.where(F.col("nav_date") >= cut).agg(F.count(F.lit(1))).scalar()
    kept = dates.where((in_window < 2) | (F.col("nav_date") >= cut))
    codes = history.agg(F.collect_set("amfi_code")).scalar()
    grid = kept.select(F.explode(codes).alias("amfi_code"), F.col("nav_date").alias("panel_date"))
    values = history.select("amfi_code", F.col("nav_date").alias("panel_date"), "nav")
    joined = grid.join(values, ["amfi_code", "panel_date"], "left")
    return fill_both_ways(joined, "amfi_code", "panel_date", "nav").select("amfi_code", "panel_date", "nav")


def growth_series(panel: DataFrame) -> DataFrame:
    """Fund panel rows rebased to 100 at the first panel date."""
    rows = panel.select(
        F.col("amfi_code").cast("string").alias("series"),
        F.col("panel_date").alias("value_date"),
        F.col("nav").alias("value"),
    )
    return rebase_to_100(rows, "series", "value_date", "value").select("series", "value_date", "growth")


def index_growth(closes: DataFrame, panel: DataFrame) -> DataFrame:
    """Index closes cut to the panel's date range, filled both ways, rebased.

    ``closes`` holds ``(series, value_date, value)`` with one value per date.
    """
    first = panel.agg(F.min("panel_date")).scalar()
    last = panel.agg(F.max("panel_date")).scalar()
    window = closes.where(F.col("value_date").between(first, last))
    filled = fill_both_ways(window, "series", "value_date", "value")
    return rebase_to_100(filled, "series", "value_date", "value").select("series", "value_date", "growth")


def rolling_returns(nav: DataFrame, years: tuple[int, ...] = (1, 3, 5)) -> DataFrame:
    """How a fund's annualised return varied over all holding periods of some years.

    ``nav`` has a row for every calendar day, so the price of the same day some
    years before stands a known number of rows back (29 February looks back to
    28 February), and all periods come from one sorted pass over each fund.
    """
    by_day = Window.partitionBy("amfi_code").orderBy("nav_date")

    def start(y: int):
        back = F.date_diff("nav_date", F.add_months("nav_date", -12 * y))
        # The days in so many years depend on the leap days among them.
        return F.coalesce(*[F.when(back == n, F.lag("nav", n).over(by_day)) for n in range(365 * y, 365 * y + y // 4 + 2)])

    starts = nav.select("amfi_code", "nav", *[start(y).alias(f"start_{y}") for y in years])
    periods = F.array(*[F.struct(F.lit(y).alias("horizon_years"), F.col(f"start_{y}").alias("start")) for y in years])
    held = starts.select("amfi_code", "nav", F.inline(periods)).where(F.col("start").isNotNull())
    gain = (F.pow(F.col("nav") / F.col("start"), 1 / F.col("horizon_years")) - 1) * 100
    return held.groupBy("amfi_code", "horizon_years").agg(
        F.count("*").alias("periods"),
        F.min(gain).alias("min_return_pct"),
        F.avg(gain).alias("avg_return_pct"),
        F.max(gain).alias("max_return_pct"),
        (100 * F.count_if(F.col("nav") < F.col("start")) / F.count("*")).alias("loss_pct"),
    )

"""Market and investor breakdowns: the tables behind the analysis charts.

Investor charts count transaction rows (not investors) and leave NULL
groups out; sums of money stay decimal. All are grouped aggregates with
map-side combining, so a dominant group (one state or age band holding a
large share of rows) costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions import parse_iso_date, parse_month, parse_plain_number
from fundlake.operators.joins import join_small
from fundlake.operators.positions import exact_quantiles
from fundlake.runtime import materialize


def aum_by_house_year(aum: DataFrame, start_year: int = 2022, end_year: int = 2025) -> DataFrame:
    """Mean ``aum_crore`` per (year, fund_house); several snapshots a year are averaged."""
    day = parse_iso_date("snapshot_date", trim=False)
    rows = aum.select(F.year(day).alias("year"), "fund_house", "aum_crore").where(
        F.col("year").between(start_year, end_year) & F.col("fund_house").isNotNull()
    )
    return (
        rows.groupBy("year", "fund_house")
        .agg(F.avg("aum_crore").alias("avg_aum_crore"))
        .select(F.col("year").cast("int"), "fund_house", "avg_aum_crore")
        .orderBy("year", "fund_house")
    )


def _share(df: DataFrame, dim: str, value_col: str) -> DataFrame:
    rows = df.where(F.col(dim).isNotNull())
    grouped = rows.groupBy(dim).agg(F.sum(value_col).alias("_m"))
    # The total runs over the grouped rows: one row per distinct value.
    total = F.sum("_m").over(Window.partitionBy())
    return grouped.withColumn("_pct", F.col("_m").cast("double") * 100 / total.cast("double"))


def demographic_share(tx: DataFrame, dims: tuple[str, ...] = ("age_group", "gender")) -> DataFrame:
    """Transaction rows and percent of the non-NULL total per value of each dimension."""
    values = tx.unpivot([], list(dims), "dimension", "value").where(F.col("value").isNotNull())
    counts = values.groupBy("dimension", "value").agg(F.count("*").alias("transaction_count"))
    # The total runs over one row per distinct value.
    total = F.sum("transaction_count").over(Window.partitionBy("dimension"))
    out = counts.withColumn("pct", F.col("transaction_count") * F.lit(100.0) / total)
    return out.orderBy("dimension", "value")


def amount_box_stats(tx: DataFrame, by: str = "age_group", whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier count of ``amount_inr`` per group.

    Quartiles interpolate linearly (a distributed sort fetches only the
    needed order statistics); whiskers are the furthest amounts within
    ``whisker`` interquartile ranges of the box.
    """
    rows = tx.where(F.col(by).isNotNull()).select(by, F.col("amount_inr").cast("double").alias("amount"), "txn_ref")
    quart = materialize(
        exact_quantiles(
            rows, "amount", {"q1": 0.25, "median": 0.5, "q3": 0.75}, group_cols=[by]
        ).withColumn("_iqr", F.col("q3") - F.col("q1"))
    )
    low = F.col("q1") - whisker * F.col("_iqr")
    high = F.col("q3") + whisker * F.col("_iqr")
    # One row per group: broadcast when the group count passes the size check.
    judged = join_small(rows, quart, by)
    return (
        judged.groupBy(by, "q1", "median", "q3")
        .agg(
            F.min(F.when(F.col("amount") >= low, F.col("amount"))).alias("lower_whisker"),
            F.max(F.when(F.col("amount") <= high, F.col("amount"))).alias("upper_whisker"),
            F.count_if((F.col("amount") < low) | (F.col("amount") > high)).alias("outliers"),
        )
        .orderBy(by)
    )


def volume_by_state(tx: DataFrame) -> DataFrame:
    """Sum of ``amount_inr`` per non-NULL state, largest first; redemptions added."""
    return (
        tx.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.sum("amount_inr").cast("decimal(28,2)").alias("total_amount_inr"))
        .orderBy(F.col("total_amount_inr").desc(), "state")
    )


def city_tier_share(tx: DataFrame) -> DataFrame:
    """Amount and percent of the total per non-NULL city tier."""
    return (
        _share(tx, "city_tier", "amount_inr")
        .select(
            "city_tier",
            F.col("_m").cast("decimal(28,2)").alias("total_amount_inr"),
            F.col("_pct").alias("pct"),
        )
        .orderBy("city_tier")
    )


def folio_milestones(folios: DataFrame) -> DataFrame:
    """First and last month with their total folio count (largest if a month repeats)."""
    per_month = (
        folios.select(parse_month("month").alias("_m"), "total_folios_crore")
        .where(F.col("_m").isNotNull())
        .groupBy("_m")
        .agg(F.max("total_folios_crore").alias("_t"))
    )
    return per_month.agg(
        F.min("_m").alias("first_month"),
        F.min_by("_t", "_m").alias("start_value"),
        F.max("_m").alias("last_month"),
        F.max_by("_t", "_m").alias("end_value"),
    )


def trend_series(
    df: DataFrame,
    month_col: str,
    measures: list[str],
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Chronological monthly series with optional inclusive date bounds."""
    rows = df.select(parse_month(month_col).alias("month"), *measures).where(F.col("month").isNotNull())
    if start:
        rows = rows.where(F.col("month") >= F.lit(start).cast("date"))
    if end:
        rows = rows.where(F.col("month") <= F.lit(end).cast("date"))
    return rows.orderBy("month")


def folio_trend(folios: DataFrame) -> DataFrame:
    """Total folios, plus equity and debt when both columns exist, by month."""
    measures = ["total_folios_crore"]
    if "equity_folios_crore" in folios.columns and "debt_folios_crore" in folios.columns:
        measures += ["equity_folios_crore", "debt_folios_crore"]
    return trend_series(folios, "month", measures)


def latest_snapshot_date(holdings: DataFrame) -> DataFrame:
    return holdings.agg(F.max(parse_iso_date("portfolio_date")).alias("_snap"))


def sector_allocation(holdings: DataFrame) -> DataFrame:
    """Total ``weight_pct`` per non-NULL sector on the latest portfolio date.

    Weights are plain numbers after trimming; other text counts as 0.
    """
    snap = latest_snapshot_date(holdings).select("_snap").scalar()
    rows = holdings.where(parse_iso_date("portfolio_date") == snap).where(F.col("sector").isNotNull())
    weight = F.coalesce(parse_plain_number("weight_pct"), F.lit(0.0))
    return (
        rows.groupBy("sector")
        .agg(F.sum(weight).alias("total_weight_pct"))
        .orderBy(F.col("total_weight_pct").desc(), "sector")
    )


def top_n_with_others(
    df: DataFrame, label: str, value: str, n: int = 6, max_groups: int = 7, other: str = "Others"
) -> DataFrame:
    """Keep the ``n`` largest groups and sum the rest as ``other`` when there
    are more than ``max_groups``; add percent of the total.

    The input is already one row per group, so the windows here run over
    grouped rows.
    """
    whole = Window.partitionBy()
    ranked = df.select(
        F.col(label).alias("_label"),
        F.col(value).alias("_value"),
        F.row_number().over(Window.orderBy(F.col(value).desc(), F.col(label).asc())).alias("_rank"),
        F.count(F.lit(1)).over(whole).alias("_groups"),
    )
    keep = (F.col("_groups") <= max_groups) | (F.col("_rank") <= n)
    relabelled = ranked.select(
        F.when(keep, F.col("_label")).otherwise(F.lit(other)).alias("label"), "_value"
    )
    regrouped = relabelled.groupBy("label").agg(F.sum("_value").alias(value))
    total = F.sum(value).over(whole)
    return regrouped.withColumn("pct", F.col(value) * 100 / total).orderBy(F.col(value).desc(), "label")


def dimension_values(master: DataFrame, attributes: tuple[str, ...] = ("fund_house", "category", "sub_category")) -> DataFrame:
    """Distinct values (NULL included) of the registry's descriptive attributes.

    ``risk_grade`` is used if present, else the first column whose name
    contains ``risk``; absent attributes are skipped.
    """
    cols = [a for a in attributes if a in master.columns]
    if "risk_grade" in master.columns:
        cols.append("risk_grade")
    else:
        risky = [c for c in master.columns if "risk" in c]
        if risky:
            cols.append(risky[0])
    stacked = master.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], cols, "attribute", "value"
    )
    return stacked.distinct().orderBy("attribute", "value")


def approx_monthly_investors(tx: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct investors per calendar month.

    By default the count is exact: Spark plans it as two aggregations
    (distinct month-investor pairs, combined map-side, then a count), which
    scales with the number of pairs. With ``rsd`` set, a HyperLogLog++ sketch
    of that relative standard deviation is used instead; its fixed-size
    buffers win when a month holds very many distinct investors.
    """
    month = F.trunc("transaction_date", "month").alias("month")
    if rsd is None:
        investors = F.count_distinct("investor_id")
    else:
        investors = F.approx_count_distinct("investor_id", rsd)
    return tx.groupBy(month).agg(investors.cast("long").alias("investors")).orderBy("month")


def category_inflow_matrix(flows: DataFrame) -> DataFrame:
    """Category-by-month matrix of net inflows; a pure reshape.

    Fails if a (category, month) cell appears with two different values;
    identical repeated rows are one cell. Months become columns only at this
    last step.
    """
    cells = (
        flows.select("category", parse_month("month").alias("_m"), "net_inflow_crore")
        .where(F.col("_m").isNotNull())
        .groupBy("category", "_m")
        .agg(F.count_distinct("net_inflow_crore").alias("_k"), F.max("net_inflow_crore").alias("_v"))
    )
    checked = cells.select(
        "category",
        F.date_format("_m", "yyyy-MM").alias("_month"),
        F.when(F.col("_k") > 1, F.raise_error(F.lit("two inflow values for one cell")))
        .otherwise(F.col("_v"))
        .alias("_v"),
    )
    return checked.groupBy("category").pivot("_month").agg(F.first("_v")).orderBy("category")

"""Cleaning jobs: NAV history, investor transactions, scheme performance.

NAV cleaning runs as one plan: parse and validate, pick the winning price
per fund and day with an aggregate (``max`` of a struct, combined map-side),
then fill every calendar day per fund with ``lead`` + ``sequence`` +
``explode``. Only winners are brought together by fund, one per day, so per-fund
windows are bounded by the days of a history, whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions import (
    canonical_code,
    clamp,
    parse_iso_date,
    parse_iso_date_or_datetime,
    parse_plain_number,
    parse_thousands_number,
    repair_return,
    standardize_kyc,
    standardize_transaction_type,
)


def coerce_dates(df: DataFrame, cols: list[str], formats: tuple[str, ...] = ("yyyy-MM-dd",)) -> DataFrame:
    """Text columns to dates: the first declared format that parses wins, else NULL."""
    out = df
    for c in cols:
        text = F.col(c).cast("string")
        out = out.withColumn(c, F.coalesce(*[F.try_to_date(text, f) for f in formats]))
    return out


def coerce_numeric(df: DataFrame, cols: list[str], thousands: list[str] = ()) -> DataFrame:
    """Text columns to doubles (plain numbers only; NaN and other text become NULL).

    Columns in ``thousands`` may carry comma thousands separators.
    """
    out = df
    for c in cols:
        text = F.col(c).cast("string")
        parsed = parse_thousands_number(text) if c in thousands else parse_plain_number(text)
        out = out.withColumn(c, parsed)
    return out


def canonicalize_codes(df: DataFrame, col: str = "amfi_code") -> DataFrame:
    """Scheme codes written as text or floats (``" 119551.0"``) as longs."""
    return df.withColumn(col, canonical_code(col))


def filter_valid(df: DataFrame, required: list[str], positive: list[str] = ()) -> DataFrame:
    """Drop rows missing a required value or with a measure not above 0."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    for c in positive:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) > 0)
    return df.where(cond)


def valid_price(c: str = "nav"):
    """True for a price that is present, not NaN and above 0."""
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) > 0)


def parse_nav_rows(raw: DataFrame) -> DataFrame:
    """Raw NAV rows with the date parsed; invalid rows have ``nav_day`` NULL or a bad price."""
    return raw.select(
        "amfi_code",
        F.col("nav_date").alias("nav_date_text"),
        parse_iso_date("nav_date").alias("nav_day"),
        "nav",
        "ingested_at",
    )


def dedup_keep_last(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per ``keys``: the last row in ``order_by`` order.

    Remaining ties are broken by the other columns' values, so the result
    does not depend on file or partition order. An aggregate (``max`` of a
    struct) rather than a ranking window, so rows sharing a hot key are
    combined map-side.
    """
    others = [c for c in df.columns if c not in keys and c not in order_by]
    best = F.max(F.struct(*[F.col(c) for c in [*order_by, *others]]))
    picked = df.groupBy(*keys).agg(best.alias("_w"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_w.{c}").alias(c) for c in df.columns])


def latest_per_day(
    valid: DataFrame, key: str, day: str, value: str, loaded_at: str
) -> DataFrame:
    """Winner per (key, day): latest ``loaded_at``, then the larger value."""
    best = F.max(F.struct(F.col(loaded_at).alias("t"), F.col(value).alias("v")))
    return valid.groupBy(key, day).agg(best.alias("_w")).select(
        key, day, F.col("_w.v").alias(value), F.col("_w.t").alias(loaded_at)
    )


def fill_calendar(
    df: DataFrame,
    key: str = "amfi_code",
    day: str = "nav_date",
    carry: tuple[str, ...] = ("nav",),
) -> DataFrame:
    """One row per calendar day between each key's first and last day.

    Each observed row is expanded to cover the days up to (not including) the
    next observation, so values carry forward without limit and no join is
    needed. Input must hold at most one row per (key, day).
    """
    w = Window.partitionBy(key).orderBy(day)
    until = F.coalesce(F.date_sub(F.col("_next_day"), 1), F.col(day))
    return (
        df.withColumn("_next_day", F.lead(day).over(w))
        .select(
            key,
            *carry,
            F.explode(F.sequence(F.col(day), until)).alias("_fill_day"),
            F.col(day).alias("_obs_day"),
        )
        .select(key, F.col("_fill_day").alias(day), *carry, "_obs_day")
    )


def nav_winners(raw: DataFrame) -> DataFrame:
    """Valid NAV rows reduced to the winning price per fund and day."""
    valid = parse_nav_rows(raw).where(F.col("nav_day").isNotNull() & valid_price("nav"))
    return latest_per_day(valid, "amfi_code", "nav_day", "nav", "ingested_at").withColumnRenamed("nav_day", "nav_date")


def nav_revisions(raw: DataFrame) -> DataFrame:
    """Every price of a fund and day as it was known over time.

    A load that changes the known price opens a revision, which lasts until
    the next one; the last one's ``known_until`` is NULL. Of one load's prices
    the larger counts, and a load that repeats the known price adds nothing.
    The rows valid at a moment are what cleaning the loads so far would find.
    """
    valid = parse_nav_rows(raw).where(F.col("nav_day").isNotNull() & valid_price("nav") & F.col("ingested_at").isNotNull())
    loads = valid.groupBy("amfi_code", F.col("nav_day").alias("nav_date"), F.col("ingested_at").alias("known_from")).agg(
        F.max("nav").alias("nav")
    )
    by_load = Window.partitionBy("amfi_code", "nav_date").orderBy("known_from")
    changes = loads.withColumn("before", F.lag("nav").over(by_load)).where("before IS NULL OR before <> nav")
    return changes.select(
        "amfi_code", "nav_date", F.row_number().over(by_load).alias("revision"), "nav", "known_from",
        F.lead("known_from").over(by_load).alias("known_until"),
    )


def price_spans(raw: DataFrame) -> DataFrame:
    """Each fund's first and last day with a valid price, and the last price.

    Gives what the cleaned history begins and ends with, in one aggregate
    over raw rows: ``amfi_code, first_date, nav_date, nav``.
    """
    valid = parse_nav_rows(raw).where(F.col("nav_day").isNotNull() & valid_price("nav"))
    last = F.max(F.struct("nav_day", "ingested_at", "nav"))
    spans = valid.groupBy("amfi_code").agg(F.min("nav_day").alias("first_date"), last.alias("_last"))
    return spans.select("amfi_code", "first_date", F.col("_last.nav_day").alias("nav_date"), F.col("_last.nav").alias("nav"))


def clean_nav_history(raw: DataFrame) -> DataFrame:
    """Validate, deduplicate and calendar-fill raw prices.

    A row is valid when its trimmed date text is a real ``yyyy-MM-dd`` date
    and its price is above 0. Invalid rows are dropped before deduplication,
    so they never displace a valid row. Per fund and day the latest
    ``ingested_at`` wins, then the larger price. Every fund then gets one row
    per calendar day from its first to its last valid date, carrying the
    price forward. Output: ``amfi_code, nav_date, nav``.
    """
    winners = nav_winners(raw)
    return fill_calendar(winners).select("amfi_code", "nav_date", "nav")


def nav_rejects(raw: DataFrame) -> DataFrame:
    """Every raw NAV row the cleaner does not use, with the reason.

    ``bad_date`` (date text not a real ``yyyy-MM-dd`` date), ``bad_nav``
    (NULL, NaN, zero or negative price) or ``superseded`` (another valid row
    wins the fund and day). Valid rows are first collapsed to distinct rows
    with a count, so heavily repeated rows are handled by a map-side
    aggregate; each distinct row is then emitted as many times as it was
    rejected (all copies, or all but one copy of the winner).
    """
    parsed = parse_nav_rows(raw)
    invalid = parsed.where(F.col("nav_day").isNull() | ~valid_price("nav")).select(
        "amfi_code",
        "nav_date_text",
        "nav",
        "ingested_at",
        F.when(F.col("nav_day").isNull(), F.lit("bad_date")).otherwise(F.lit("bad_nav")).alias("reason"),
    )
    valid = parsed.where(F.col("nav_day").isNotNull() & valid_price("nav"))
    distinct_rows = valid.groupBy("amfi_code", "nav_day", "nav_date_text", "nav", "ingested_at").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    winner = (
        distinct_rows.groupBy("amfi_code", "nav_day")
        .agg(F.max(F.struct("ingested_at", "nav", "nav_date_text")).alias("_w"))
    )
    judged = distinct_rows.join(winner, ["amfi_code", "nav_day"])
    is_winner = (
        (F.col("ingested_at") == F.col("_w.ingested_at"))
        & (F.col("nav") == F.col("_w.nav"))
        & (F.col("nav_date_text") == F.col("_w.nav_date_text"))
    )
    rejected_copies = F.when(is_winner, F.col("_copies") - 1).otherwise(F.col("_copies"))
    superseded = replicate_rows(
        judged.where(rejected_copies > 0).select(
            "amfi_code", "nav_date_text", "nav", "ingested_at", rejected_copies.alias("_n")
        ),
        "_n",
    ).withColumn("reason", F.lit("superseded"))
    return invalid.unionByName(superseded)


def replicate_rows(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Emit each row ``count_col`` times, without one task generating a huge count.

    Each row first becomes one descriptor per chunk of at most ``chunk``
    copies; descriptors are spread round-robin over the shuffle partitions
    and only then expanded, so a row repeated billions of times is generated
    by many tasks.
    """
    n = F.col(count_col).cast("long")
    chunks = df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(n / chunk).cast("long") - 1))
    ).withColumn("_size", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        chunks.repartition(parts)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size"))))
        .drop(count_col, "_chunk", "_size", "_copy")
    )


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Validate transactions and standardise type and KYC status.

    Keeps rows whose trimmed date is ``yyyy-MM-dd`` (optionally with
    `` HH:mm:ss``) and whose amount is above 0. No deduplication: repeated
    rows all stay. Amounts become ``decimal(18,2)``. A pure projection and
    filter, so it runs without a shuffle.
    """
    return (
        raw.select(
            "txn_ref",
            "amfi_code",
            "investor_id",
            parse_iso_date_or_datetime("transaction_date").alias("transaction_date"),
            standardize_transaction_type("transaction_type").alias("transaction_type"),
            "amount_inr",
            standardize_kyc("kyc_status").alias("kyc_status"),
            "state",
            "city_tier",
            "age_group",
            "gender",
            "ingested_at",
        )
        .where(F.col("transaction_date").isNotNull() & valid_price("amount_inr"))
        .withColumn("amount_inr", F.col("amount_inr").try_cast("decimal(18,2)"))
    )


RETURN_COLUMNS_MARKER = "return"


def clean_performance(
    raw: DataFrame,
    low: float = -100.0,
    high: float = 500.0,
    fill: float | None = 0.0,
    expense_low: float = 0.1,
    expense_high: float = 2.5,
) -> DataFrame:
    """Repair return figures and clamp the expense ratio; drops no rows.

    Every column whose name contains ``return`` is parsed as a plain number;
    missing, unparsable or out-of-range values become ``fill``. The expense
    ratio (``expense_ratio_pct`` or ``expense_ratio``) is clamped to
    ``[expense_low, expense_high]``; NULL stays NULL.
    """
    out = []
    for name in raw.columns:
        c = F.col(name)
        if RETURN_COLUMNS_MARKER in name:
            parsed = parse_plain_number(c.cast("string"))
            c = repair_return(parsed, low, high, fill)
        elif name in ("expense_ratio_pct", "expense_ratio"):
            c = clamp(c, expense_low, expense_high)
        out.append(c.alias(name))
    return raw.select(*out)

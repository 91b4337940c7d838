"""Market index series: selection, parsing, returns and pairing with funds.

Index tables hold one row per index and business day, so they stay small
next to fund prices. Pairing joins fund returns to index returns on date;
the index side is broadcast only after its row count is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions import parse_iso_date, parse_thousands_number, strip_text
from fundlake.operators.joins import join_small


def select_benchmark(indices: DataFrame, pattern: str = "Nifty 50$") -> DataFrame:
    """Rows whose ``index_name`` contains a case-insensitive match of ``pattern``."""
    return indices.where(F.col("index_name").rlike("(?i)" + pattern))


def parse_index_levels(indices: DataFrame, series: Column | None = None) -> DataFrame:
    """Typed observations ``(index_name, index_date, close_value)``.

    Drops rows with an invalid date or NULL name; ``close_value`` loses its
    thousands separators and is NULL unless it is a plain number. ``series``
    overrides the series label (for example a normalised name).
    """
    label = F.col("index_name") if series is None else series
    return indices.select(
        label.alias("index_name"),
        parse_iso_date("index_date", trim=False).alias("index_date"),
        parse_thousands_number("close_value").alias("close_value"),
    ).where(F.col("index_name").isNotNull() & F.col("index_date").isNotNull())


def index_returns(observations: DataFrame) -> DataFrame:
    """One close per series and date, filled, and returns between observations.

    Per series and date the largest non-NULL close is kept (NULL if none); a
    NULL close takes the latest earlier close, and observations before the
    first close are dropped. The first observation of each series gives no
    return. No calendar fill.
    """
    per_day = observations.groupBy("index_name", "index_date").agg(
        F.max("close_value").alias("close_value")
    )
    w = Window.partitionBy("index_name").orderBy("index_date")
    filled = per_day.withColumn(
        "close_value",
        F.last("close_value", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)),
    ).where(F.col("close_value").isNotNull())
    prev = F.lag("close_value").over(w)
    return (
        filled.withColumn("_prev", prev)
        .where(F.col("_prev").isNotNull())
        .select(
            "index_name",
            "index_date",
            "close_value",
            (F.try_divide(F.col("close_value"), F.col("_prev")) - 1).alias("market_return"),
        )
    )


def benchmark_returns(indices: DataFrame) -> DataFrame:
    """Returns per exact ``index_name`` between consecutive observations."""
    return index_returns(parse_index_levels(indices))


def pooled_series_returns(indices: DataFrame, pattern: str, label: str) -> DataFrame:
    """Returns of all rows matching ``pattern``, pooled as one series ``label``."""
    chosen = select_benchmark(indices, pattern)
    return index_returns(parse_index_levels(chosen, series=F.lit(label)))


def normalised_index_returns(indices: DataFrame) -> DataFrame:
    """Returns per index name trimmed and lower-cased, all spellings pooled."""
    name = F.lower(strip_text("index_name"))
    return index_returns(parse_index_levels(indices, series=name))


def align_returns(fund_returns: DataFrame, idx_returns: DataFrame) -> DataFrame:
    """Pair fund and index returns on equal dates, one row per fund, index and date."""
    fund = fund_returns.select(
        "amfi_code", F.col("nav_date").alias("return_date"), F.col("daily_return").alias("fund_return")
    )
    index = idx_returns.select(
        "index_name", F.col("index_date").alias("return_date"), F.col("market_return").alias("index_return")
    )
    return join_small(fund, index, "return_date").select(
        "amfi_code", "index_name", "return_date", "fund_return", "index_return"
    )

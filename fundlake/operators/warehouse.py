"""Star schema: ``dim_fund`` and the NAV, transaction and performance facts.

Fact ids are dense and repeatable: rows are numbered 1..n in a declared
order through :func:`fundlake.operators.positions.dense_ids`, which never
routes all rows through one task. The dimension's NOT NULL and primary-key
rules are checked with one small aggregate before anything is written;
foreign keys are audited, not enforced, so facts keep rows whose fund is
unknown (inner joins in reports drop them).
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators.positions import dense_ids

DIM_COLUMNS = ["amfi_code", "fund_house", "category", "sub_category"]


class ConstraintViolation(ValueError):
    """A warehouse NOT NULL or primary-key rule would be broken."""


def keyed_by_fund(table: DataFrame) -> DataFrame:
    """The table with its fund code as ``amfi_code``, which sources may call ``scheme_code``."""
    if "amfi_code" in table.columns:
        return table
    return table.withColumnRenamed("scheme_code", "amfi_code")


def dim_fund_rows(master: DataFrame) -> DataFrame:
    """Distinct ``(amfi_code, fund_house, category, sub_category)`` as stored."""
    return keyed_by_fund(master).select(*DIM_COLUMNS).distinct()


def dim_fund_violations(dim: DataFrame) -> DataFrame:
    """One row: ``not_null`` (rows with a NULL attribute) and ``primary_key``
    (codes found on more than one row)."""
    any_null = (
        F.col("fund_house").isNull() | F.col("category").isNull() | F.col("sub_category").isNull()
    )
    per_code = dim.groupBy("amfi_code").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(any_null).alias("_nulls")
    )
    return per_code.agg(
        F.coalesce(F.sum("_nulls"), F.lit(0)).cast("long").alias("not_null"),
        F.count_if(F.col("_rows") > 1).cast("long").alias("primary_key"),
    )


def check_dim_fund(dim: DataFrame) -> None:
    """Raise :class:`ConstraintViolation` if the dimension breaks its rules."""
    row = dim_fund_violations(dim).first()
    if row["not_null"] or row["primary_key"]:
        raise ConstraintViolation(
            f"dim_fund: {row['not_null']} rows with NULL attributes, "
            f"{row['primary_key']} amfi_code values on more than one row"
        )


def build_dim_fund(master: DataFrame, validate: bool = True) -> DataFrame:
    """The fund dimension; fails (eagerly) on a NULL attribute or repeated code."""
    dim = dim_fund_rows(master)
    if validate:
        check_dim_fund(dim)
    return dim


def build_fact_nav(clean_nav: DataFrame) -> DataFrame:
    """``nav_id`` 1..n in ``(amfi_code, nav_date)`` order over cleaned NAV."""
    rows = keyed_by_fund(clean_nav).select("amfi_code", "nav_date", "nav")
    return dense_ids(rows, ["amfi_code", "nav_date"], "nav_id").select(
        "nav_id", "amfi_code", "nav_date", "nav"
    )


FACT_TRANSACTION_COLUMNS = [
    "amfi_code",
    "transaction_date",
    "transaction_type",
    "amount_inr",
    "kyc_status",
    "state",
]


def build_fact_transactions(clean_tx: DataFrame, keep=None) -> DataFrame:
    """``transaction_id`` 1..n in load order (``ingested_at``, then ``txn_ref``).

    Repeated deliveries of one transaction are identical rows, so they take
    consecutive numbers in any order. ``keep`` (a condition on the fact
    columns) returns only matching rows, still numbered among all rows.
    """
    rows = keyed_by_fund(clean_tx).select("ingested_at", "txn_ref", *FACT_TRANSACTION_COLUMNS)
    return dense_ids(rows, ["ingested_at", "txn_ref"], "transaction_id", keep=keep).select(
        "transaction_id", *FACT_TRANSACTION_COLUMNS
    )


def build_fact_performance(clean_perf: DataFrame) -> DataFrame:
    """``performance_id`` 1..n by ``amfi_code``; ``expense_ratio`` is the clamped ratio."""
    expense = "expense_ratio" if "expense_ratio" in clean_perf.columns else "expense_ratio_pct"
    rows = keyed_by_fund(clean_perf).select(
        "amfi_code",
        "return_1yr_pct",
        "return_3yr_pct",
        "return_5yr_pct",
        "aum_crore",
        F.col(expense).alias("expense_ratio"),
    )
    return dense_ids(rows, ["amfi_code"], "performance_id").select(
        "performance_id",
        "amfi_code",
        "return_1yr_pct",
        "return_3yr_pct",
        "return_5yr_pct",
        "aum_crore",
        "expense_ratio",
    )


@dataclass
class Warehouse:
    dim_fund: DataFrame
    fact_nav: DataFrame
    fact_transactions: DataFrame
    fact_performance: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_fund": self.dim_fund,
            "fact_nav": self.fact_nav,
            "fact_transactions": self.fact_transactions,
            "fact_performance": self.fact_performance,
        }


def constraint_audit(wh: Warehouse) -> DataFrame:
    """Violations per table and rule: NOT NULL, primary key, foreign key.

    Seven rows, zeros included. Foreign-key rows are fact rows whose
    non-NULL ``amfi_code`` is absent from the dimension. Each fact is read
    once and counted per fund before it meets the dimension.
    """
    dim_codes = wh.dim_fund.select("amfi_code").distinct().withColumn("known", F.lit(True))

    def violations(table: str, **counts: str) -> Column:
        return F.inline(
            F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col(n).alias("violations")) for rule, n in counts.items()])
        )

    def fact_rules(table: str, required: list[str]) -> DataFrame:
        missing = reduce(or_, [F.col(c).isNull() for c in required], F.lit(False))
        per_fund = getattr(wh, table).groupBy("amfi_code").agg(F.count("*").alias("rows"), F.count_if(missing).alias("nulls"))
        orphan = F.col("amfi_code").isNotNull() & F.col("known").isNull()
        counted = per_fund.join(dim_codes, "amfi_code", "left").agg(
            F.coalesce(F.sum("nulls"), F.lit(0)).alias("nulls"),
            F.coalesce(F.sum(F.when(orphan, F.col("rows"))), F.lit(0)).alias("orphans"),
        )
        rules = {"not_null": "nulls"} if required else {}
        return counted.select(violations(table, **rules, foreign_key="orphans"))

    dim = dim_fund_violations(wh.dim_fund)
    return (
        dim.select(violations("dim_fund", not_null="not_null", primary_key="primary_key"))
        .unionByName(fact_rules("fact_nav", ["nav_date", "nav"]))
        .unionByName(fact_rules("fact_transactions", ["transaction_date", "transaction_type", "amount_inr", "kyc_status"]))
        .unionByName(fact_rules("fact_performance", []))
    )


def load_warehouse(spark: SparkSession, wh: Warehouse, out_dir: str) -> DataFrame:
    """Full refresh: check the dimension, overwrite the four tables, register
    them as temporary views, and report the rows written per table.

    Dated facts are written sorted by their key so later scans prune well;
    the check runs before any write, so a breach leaves old tables intact.
    """
    check_dim_fund(wh.dim_fund)
    counts = None
    for name, df in wh.tables().items():
        path = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
        stored.createOrReplaceTempView(name)
        c = stored.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


def stored_warehouse(spark: SparkSession, out_dir: str) -> Warehouse:
    """The tables that :func:`load_warehouse` wrote."""
    return Warehouse(**{f.name: spark.read.parquet(f"{out_dir}/{f.name}") for f in fields(Warehouse)})

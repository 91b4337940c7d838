"""Bring CSV files with untidy headers into typed tables that the jobs read.

Files of one table may name and order their columns differently. The first
line of every file is found in one distributed pass; files with the same
header are then read together, matched to the declared columns by name.
"""

from __future__ import annotations

import csv
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlake.runtime import input_path
from fundlake.schemas import RAW_SCHEMAS, struct_type
from fundlake.sources.tables import conform_schema

ALIASES = {"scheme_code": "amfi_code"}


def file_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """Files of a folder by their header: names trimmed and lower-cased, in file order."""
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("n"),
    )
    opening = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "n").alias("line"))
    found: dict[tuple[str, ...], list[str]] = {}
    for row in opening.orderBy("file").collect():
        names = tuple(n.strip().lower() for n in next(csv.reader([row.line.lstrip("\ufeff")]), []))
        found.setdefault(names, []).append(unquote(row.file))
    return found


def read_untidy_csv(spark: SparkSession, path: str, schema: StructType, aliases: dict[str, str] = ALIASES) -> DataFrame:
    """All CSV files of a folder as one table of the declared columns.

    Empty fields are NULL, as are values that do not fit their type. A file
    that lacks a declared column or names one twice is an error; columns that
    are not declared are left out.
    """
    table = None
    for names, files in file_headers(spark, path).items():
        columns = [aliases[n] if n in aliases and aliases[n] not in names else n for n in names]
        missing = [c for c in schema.fieldNames() if c not in columns]
        if missing:
            raise ValueError(f"{files[0]} lacks the columns {', '.join(missing)}")
        repeated = [c for c in schema.fieldNames() if columns.count(c) > 1]
        if repeated:
            raise ValueError(f"{files[0]} repeats the columns {', '.join(repeated)}")
        # Undeclared columns may repeat or be nameless, so columns are read by number.
        layout = ", ".join(f"c{i} string" for i in range(len(columns)))
        rows = spark.read.schema(layout).option("header", True).option("escape", '"').csv(files)
        texts = [F.nullif(F.col(f"c{columns.index(c)}"), F.lit("")).alias(c) for c in schema.fieldNames()]
        part = conform_schema(rows.select(*texts), schema)
        table = part if table is None else table.unionByName(part)
    if table is None:
        raise ValueError(f"no CSV file with a header: {path}")
    return table


def column_report(table: DataFrame, name: str) -> DataFrame:
    """One row per column: its type, the table's rows and the column's NULLs (NaN is none)."""
    counts = table.agg(F.count("*").alias("n"), *[F.count(c).alias(f"_{c}") for c in table.columns])
    columns = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_{f.name}").alias("present"))
        for f in table.schema.fields
    ]
    report = counts.select("n", F.inline(F.array(*columns)))
    return report.select(
        F.lit(name).alias("table_name"), "column_name", "data_type", F.col("n").alias("row_count"), (F.col("n") - F.col("present")).alias("null_count")
    )


def stage_csv_tables(spark: SparkSession, csv_dir: str, out_dir: str, tables: list[str]) -> DataFrame:
    """Store ``<csv_dir>/<table>/`` as ``<out_dir>/<table>.parquet`` for each table, and report its columns.

    The jobs accept ``out_dir`` in place of a folder of raw tables.
    """
    report = None
    for name in tables:
        path = input_path(out_dir, name)
        read_untidy_csv(spark, f"{csv_dir}/{name}", struct_type(RAW_SCHEMAS[name])).write.mode("overwrite").parquet(path)
        own = column_report(spark.read.parquet(path), name)
        report = own if report is None else report.unionByName(own)
    return report

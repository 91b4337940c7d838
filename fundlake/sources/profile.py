"""Profile input tables: row and column counts, column types, sample values.

Column names and types come from each file's own schema (metadata only);
counts and samples are Spark jobs over the data. A table that cannot be
read is reported as one row and the rest continue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.runtime import input_path

PROFILE_SCHEMA = (
    "table_name string, column_name string, position int, data_type string, "
    "row_count bigint, column_count int, sample_values array<string>"
)


def _unreadable(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([(name, None, None, None, None, None, None)], PROFILE_SCHEMA)


def profile_table(
    spark: SparkSession, name: str, path: str, samples: int = 3, fmt: str = "parquet"
) -> DataFrame:
    """Profile one table; ``fmt="csv"`` reads a headered CSV with inferred types."""
    try:
        if fmt == "csv":
            df = spark.read.option("header", True).option("inferSchema", True).csv(path)
        else:
            df = spark.read.parquet(path)
        fields = df.schema.fields
        # A part that cannot be read shows only when its rows are.
        row_count, picked = df.count(), df.limit(samples).select(F.array(*_as_text(fields)).alias("v")).collect()
    except Exception:
        return _unreadable(spark, name)
    return spark.createDataFrame(
        [
            (name, f.name, i + 1, f.dataType.simpleString(), row_count, len(fields),
             [row.v[i] for row in picked if row.v[i] is not None])
            for i, f in enumerate(fields)
        ],
        PROFILE_SCHEMA,
    )


def _as_text(fields) -> list:
    return [F.col(f"`{f.name}`").cast("string") for f in fields]


def profile_tables(
    spark: SparkSession, data_dir: str, tables: tuple[str, ...], fmt: str = "parquet"
) -> DataFrame:
    """One row per table and column; unreadable tables give a row of NULLs."""
    out = None
    for name in tables:
        path = input_path(data_dir, name) if fmt == "parquet" else f"{data_dir}/{name}.csv"
        part = profile_table(spark, name, path, fmt=fmt)
        out = part if out is None else out.unionByName(part)
    return out

"""Typed scans of the input tables.

Parquet inputs are read with the declared schema, so column pruning and
filter pushdown reach the scan; a missing column is an error. CSV
inputs are read as text, their headers normalised, and then conformed to a
declared schema by name with non-throwing casts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlake.runtime import input_path
from fundlake.schemas import RAW_SCHEMAS, struct_type


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    A declared column that the files lack is an error that names it; Spark
    alone would read it as NULL. Other columns of the files are left out.
    """
    path = input_path(data_dir, name)
    present = set(spark.read.parquet(path).columns)
    missing = [c for c in struct_type(RAW_SCHEMAS[name]).fieldNames() if c not in present]
    if missing:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}: {path}")
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(path)


def conform_schema(
    df: DataFrame, schema: StructType | str, aliases: dict[str, str] | None = None
) -> DataFrame:
    """Rename aliases, cast by name to ``schema``, and add absent columns as NULL.

    An alias is only applied when the target name is not already present,
    so ``expense_ratio_pct`` feeds ``expense_ratio`` only if that is absent.
    """
    if isinstance(schema, str):
        schema = struct_type(schema)
    for source, target in (aliases or {}).items():
        if source in df.columns and target not in df.columns:
            df = df.withColumnRenamed(source, target)
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_csv_dataset(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    aliases: dict[str, str] | None = None,
) -> DataFrame:
    """Read a headered CSV dataset as text and conform it to ``schema``."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    raw = raw.toDF(*[c.strip().lower() for c in raw.columns])
    return conform_schema(raw, schema, aliases)

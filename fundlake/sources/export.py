"""Write tables for shipping, one subfolder per key, and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# On a mounted disk Hadoop's default file system adds a checksum file to every file and
# starts a process for each permission it sets, which takes longer than writing a small
# file. The raw one writes no checksum files and sets fewer; other stores are not affected.
PLAIN_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def export_by_key(df: DataFrame, path: str, key: str, mode: str = "errorifexists") -> None:
    """Write headered CSV under ``path`` with one ``key=<value>`` subfolder per key.

    Rows are first hash-partitioned by the key so each key is written by one
    task into one file, instead of every task writing a file per key.
    ``mode="overwrite"`` replaces earlier output; the default refuses to.
    """
    (
        df.repartition(key)
        .sortWithinPartitions(key)
        .write.mode(mode)
        .partitionBy(key)
        .options(**PLAIN_FILES)
        .option("header", True)
        .csv(path)
    )


def read_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an export back with a declared schema (key column included).

    Spark lists each subfolder in a task of its own by default, which takes far
    longer to start than to run; here a task lists many of them.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(before), int(spark.conf.get("spark.sql.shuffle.partitions"))))
    try:
        return spark.read.schema(schema).option("header", True).csv(path)
    finally:
        spark.conf.set(LISTING_TASKS, before)


def export_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write a table as Parquet or headered CSV, optionally partitioned.

    With ``partition_by`` rows are first hash-partitioned on those columns,
    so each output folder is written by one task.
    """
    out = df
    if partition_by:
        out = out.repartition(*partition_by)
    writer = out.write.mode(mode).options(**PLAIN_FILES)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")

"""Session defaults and the shared storage folder used by jobs that write.

Jobs that store tables or cut lineage write under the folder named by the
cluster's ``spark.checkpoint.dir`` setting, which must be visible to every
executor. On a local master with no such setting, a private folder is made
so tests and notebooks still run.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "fundlake.output.dir"
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Text handed to a Python worker at once; Spark and the worker each hold several copies of it.
BATCH_BYTES = 4 << 20


def build_session(
    app_name: str = "fundlake",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with the settings these jobs are tuned for.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    join partitions at run time; the session time zone is UTC because all
    stored timestamps are UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _context(spark: SparkSession):
    """The SparkContext, or None on sessions without one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def _is_local(spark: SparkSession) -> bool:
    sc = _context(spark)
    return sc is not None and sc.master.startswith("local")


_RUN_ID = uuid.uuid4().hex[:12]


def application_id(spark: SparkSession) -> str:
    """Spark's application id, or an id for this process when unavailable."""
    sc = _context(spark)
    return sc.applicationId if sc is not None else f"run-{_RUN_ID}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``.

    When unset on a local master, a private temporary folder is registered
    as the checkpoint folder; on a cluster an unset value is an error,
    because executor-local folders do not survive executor loss.
    """
    sc = _context(spark)
    if sc is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder shared by all executors")
        return root.rstrip("/")
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="fundlake-ckpt-")
    sc.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """Folder under which named jobs store their tables for this application.

    ``fundlake.output.dir`` overrides the default, which is a per-application
    folder under the shared checkpoint folder, so concurrent applications do
    not overwrite each other's tables.
    """
    explicit = spark.conf.get(OUTPUT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return f"{checkpoint_root(spark)}/fundlake/{application_id(spark)}"


def source_scoped_path(spark: SparkSession, name: str, source: str) -> str:
    """A table path private to one input location.

    A job on another input leaves the tables of this one readable. Streams
    keep progress next to their sink, so a stream over one input never resumes
    another input's progress.
    """
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{name}/{digest}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    This cuts the lineage: later reads (possibly several, possibly after an
    executor is lost) see exactly the rows written, without recomputing the
    plan. Used where a plan reads an intermediate more than once and both
    reads must agree, for example rows numbered by their partition. Each
    call writes a new folder, named by a random id, under
    ``<checkpoint folder>/fundlake-tables/<application id>``.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    path = f"{root}/fundlake-tables/{application_id(spark)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def materialize_in_batches(df: DataFrame) -> DataFrame:
    """``materialize`` for rows that Python functions make from texts, in bounded memory.

    The size of batches is settled when a job starts, so it has to be written here.
    """
    with arrow_batches(df.sparkSession):
        return materialize(df)


@contextmanager
def arrow_batches(spark: SparkSession, size: int = BATCH_BYTES) -> Iterator[None]:
    """Jobs that run inside hand Python workers at most about ``size`` bytes of rows at once.

    By default a batch holds up to 64 MB, of which Spark and the worker each
    keep several copies, in every task. The session's setting is put back.
    """
    before = spark.conf.get(BATCH_CONF)
    spark.conf.set(BATCH_CONF, str(size))
    try:
        yield
    finally:
        spark.conf.set(BATCH_CONF, before)


def input_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")

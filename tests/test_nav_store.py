"""The stored NAV after batches of late rows, on a small invented price history."""

import datetime as dt
import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from fundlake.operators import cleaning, incremental

SCHEMA = "amfi_code bigint, nav_date string, nav double, ingested_at timestamp"


def loaded(day: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=day)


def files(path):
    return {os.path.relpath(f, path) for f in glob.glob(f"{path}/*/*/*.parquet")}


def prices(spark, path):
    rows = incremental.read_nav_store(spark, path).select("amfi_code", "nav_date", "nav").collect()
    return sorted(map(str, rows))


@pytest.mark.parametrize("buckets", [1, 3])
def test_batches_give_what_a_full_cleaning_gives(spark, tmp_path, buckets):
    rng = random.Random(buckets)
    first = dt.date(2021, 6, 1)
    rows = []
    for load in range(4):
        for fund in [None, 1, 2, 3, 4, 5 + load]:  # a new fund in each batch
            # Sparse days leave gaps over whole years; some come before a fund's first or after its last.
            for _ in range(rng.choice([0, 1, 1, 6]) if load else 5):
                day = first + dt.timedelta(days=rng.randrange(1600))
                rows.append((fund, str(day), float(rng.choice([0, 1, 2, 3])), loaded(load)))
    raw = spark.createDataFrame(rows, SCHEMA)
    path = str(tmp_path / "store")
    incremental.create_nav_store(raw.where(F.col("ingested_at") == loaded(0)), path, buckets)
    for load in range(1, 4):
        incremental.update_nav_store(path, raw.where(F.col("ingested_at") == loaded(load)), buckets)
        whole = cleaning.clean_nav_history(raw.where(F.col("ingested_at") <= loaded(load)))
        assert prices(spark, path) == sorted(map(str, whole.collect()))


def test_only_periods_with_a_changed_price_are_written(spark, tmp_path):
    path = str(tmp_path / "store")
    rows = [(fund, f"{year}-{month:02}-15", 10.0, loaded(0)) for fund in (1, 2) for year in (2022, 2023, 2024) for month in (1, 12)]
    incremental.create_nav_store(spark.createDataFrame(rows, SCHEMA), path, 1)

    def rewritten(*batch):
        before = files(path)
        incremental.update_nav_store(path, spark.createDataFrame(batch, SCHEMA), 1)
        return sorted(f.split("/")[0] for f in files(path) - before)

    assert rewritten((1, "2024-12-16", 11.0, loaded(1))) == ["year=2024"]
    assert rewritten((1, "2022-01-20", 12.0, loaded(2))) == ["year=2022"]
    # This price holds until the next one, in January.
    assert rewritten((2, "2022-12-20", 12.0, loaded(2))) == ["year=2022", "year=2023"]
    # An earlier load loses against the stored price, and an invalid price never counts.
    assert rewritten((1, "2023-01-15", 9.0, loaded(-1)), (2, "2023-01-15", 0.0, loaded(3))) == []
    assert rewritten((3, "2026-02-01", 9.0, loaded(3))) == ["year=2026"]

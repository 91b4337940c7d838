"""CSV staging, and the reports answered from the stored warehouse."""

import os

import pytest

from fundlake.operators import reports, warehouse
from fundlake.operators.timeseries import rolling_returns
from fundlake.plans import warehouse_jobs
from fundlake.runtime import source_scoped_path
from fundlake.schemas import struct_type
from fundlake.sources import read_table
from fundlake.sources.staging import read_untidy_csv, stage_csv_tables
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root


def write(folder, **files):
    folder.mkdir(parents=True)
    for name, text in files.items():
        (folder / f"{name}.csv").write_text(text, encoding="utf-8")
    return str(folder)


def test_files_with_different_headers_become_one_typed_table(spark, tmp_path):
    # Made-up files: other orders and names, quotes, commas, padding, a nameless and an unknown column.
    write(
        tmp_path / "in" / "nav_history",
        a=" AMFI_CODE , NAV_DATE ,NAV,Ingested_At\n1, 2024-01-02 ,10.5,2024-01-03 01:02:03.000004\n1,,NaN,\n",
        b='\ufeffnav,,ingested_at,nav_date,SCHEME_CODE,note\n"7",x,2024-02-01 00:00:00,"a ""b"", c",2,\nn/a,,,"",3,y\n',
        c="amfi_code,nav_date,nav,ingested_at\n",
    )
    report = stage_csv_tables(spark, str(tmp_path / "in"), str(tmp_path / "out"), ["nav_history"]).collect()
    assert [(r.column_name, r.data_type, r.row_count, r.null_count) for r in report] == [
        ("amfi_code", "bigint", 4, 0),
        ("nav_date", "string", 4, 2),
        ("nav", "double", 4, 1),
        ("ingested_at", "timestamp", 4, 2),
    ]
    rows = {(r.amfi_code, r.nav_date, str(r.nav)) for r in read_table(spark, str(tmp_path / "out"), "nav_history").collect()}
    assert rows == {(1, " 2024-01-02 ", "10.5"), (1, None, "nan"), (2, 'a "b", c', "7.0"), (3, None, "None")}


@pytest.mark.parametrize("header, problem", [("amfi_code", "lacks the columns nav"), ("nav,amfi_code,NAV", "repeats the columns nav")])
def test_a_wrong_header_is_named(spark, tmp_path, header, problem):
    folder = write(tmp_path / "t", good="amfi_code,nav\n1,2\n", wrong=f"{header}\n")
    with pytest.raises(ValueError, match=f"wrong.csv {problem}"):
        read_untidy_csv(spark, folder, struct_type("amfi_code bigint, nav double"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_reports_equal_the_reports_over_raw_tables(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    control = {r.report_name: r for r in warehouse_jobs.stored_warehouse_reports(spark, data_dir).collect()}
    assert [r.report_no for r in control.values()] == list(range(1, 11))
    for name, line in control.items():
        stored = spark.read.parquet(f"{source_scoped_path(spark, 'reports', data_dir)}/{name}")
        assert_same_rows(spark_rows(stored), spark_rows(getattr(warehouse_jobs, name)(spark, data_dir)))
        assert line.row_count == stored.count()


def test_control_line_of_a_report_without_rows(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.001")
    warehouse_jobs.load_warehouse(spark, data_dir)
    wh = warehouse.stored_warehouse(spark, source_scoped_path(spark, "warehouse", data_dir))
    wh.fact_performance = wh.fact_performance.limit(0)
    lines = {r.report_name: r for r in reports.store_reports(wh, str(tmp_path)).collect()}
    assert (lines["efficient_funds"].row_count, lines["efficient_funds"].control_total) == (0, None)


def test_facts_accept_codes_named_scheme_code(spark):
    nav = spark.createDataFrame([(2, "2024-01-01", 1.0), (1, "2024-01-01", 2.0)], "scheme_code long, nav_date string, nav double")
    assert [(r.nav_id, r.amfi_code) for r in warehouse.build_fact_nav(nav).orderBy("nav_id").collect()] == [(1, 1), (2, 2)]


def test_rolling_returns_over_leap_days(spark):
    nav = spark.sql(
        "SELECT 1L AS amfi_code, d AS nav_date, CAST(1 + datediff(d, DATE'2019-02-27') AS DOUBLE) AS nav "
        "FROM (SELECT explode(sequence(DATE'2019-02-27', DATE'2024-02-29')) AS d)"
    )
    found = {r.horizon_years: r for r in rolling_returns(nav).collect()}
    # The last five-year period runs from 28 February 2019, like the one before it.
    assert found[5].periods == 3 and found[5].loss_pct == 0
    assert found[5].min_return_pct == pytest.approx(((1828 / 2) ** 0.2 - 1) * 100)
    scaled = {r.horizon_years: r for r in rolling_returns(nav.withColumn("nav", nav.nav * 8)).collect()}
    assert scaled == found

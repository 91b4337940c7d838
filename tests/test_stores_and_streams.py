"""Sinks, streams and incremental maintenance on the sf0.001 tables."""

import glob
import os
import tempfile

import pytest

from fundlake.operators import cleaning
from fundlake.plans import cleaning_jobs, common, feed_jobs
from fundlake.sources import export, profile, read_table
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


def _split(spark, small, table, parts):
    """Write a table as several files in a fresh folder; return the file groups."""
    folder = tempfile.mkdtemp(prefix=f"fundlake-{table}-")
    read_table(spark, small, table).repartition(parts).write.parquet(os.path.join(folder, "all"))
    return sorted(glob.glob(os.path.join(folder, "all", "*.parquet")))


def _land(files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        with open(f, "rb") as src, open(os.path.join(folder, os.path.basename(f)), "wb") as dst:
            dst.write(src.read())


@pytest.mark.parametrize("cut", ["2001-01-01T00:00:00Z", "2021-06-01T00:00:00Z", "2025-07-01T00:00:00Z", "2025-12-20T00:00:00+05:30"])
def test_upsert_equals_full_rebuild(spark, small, cut):
    got = cleaning_jobs.upsert_nav_corrections(spark, small, cut=cut)
    assert_same_rows(spark_rows(got), spark_rows(common.clean_nav(spark, small)))


def test_export_round_trip(spark, small):
    back = cleaning_jobs.export_nav_by_scheme(spark, small)
    assert_same_rows(spark_rows(back), spark_rows(common.clean_nav(spark, small)))
    from fundlake.runtime import source_scoped_path

    folders = glob.glob(os.path.join(source_scoped_path(spark, "nav_by_scheme", small), "amfi_code=*"))
    codes = common.clean_nav(spark, small).select("amfi_code").distinct().count()
    assert len(folders) == codes
    first_file = sorted(glob.glob(os.path.join(folders[0], "*.csv")))[0]
    with open(first_file) as fh:
        assert fh.readline().strip() == "nav_date,nav"


def test_export_of_many_keys_adds_no_files_and_few_tasks(spark, tmp_path):
    path = str(tmp_path / "by_key")
    rows = spark.range(120).selectExpr("id % 40 AS k", "id AS v")
    export.export_by_key(rows, path, "k")
    assert all(len(os.listdir(folder)) == 1 for folder in glob.glob(f"{path}/k=*"))
    context, setting = spark.sparkContext, spark.conf.get(export.LISTING_TASKS)
    context.setJobGroup("list export", "")
    back = export.read_export(spark, path, "v bigint, k bigint")
    context.setLocalProperty("spark.jobGroup.id", None)
    jobs = [context.statusTracker().getJobInfo(j) for j in context.statusTracker().getJobIdsForGroup("list export")]
    assert [context.statusTracker().getStageInfo(s).numTasks for j in jobs for s in j.stageIds] == [8]
    assert spark.conf.get(export.LISTING_TASKS) == setting
    assert_same_rows(spark_rows(back.select("k", "v")), spark_rows(rows))


def test_profile_reports_unreadable_table(spark, small):
    rows = profile.profile_tables(spark, small, ("sip_monthly", "no_such_table")).collect()
    missing = [r for r in rows if r.table_name == "no_such_table"]
    assert len(missing) == 1 and missing[0].column_name is None
    sip = [r for r in rows if r.table_name == "sip_monthly"]
    assert len(sip) == 6 and {r.row_count for r in sip} == {60}
    assert all(len(r.sample_values) <= 3 for r in sip)


def test_feed_report_statuses(spark, small):
    report = feed_jobs.feed_fetch_report(spark, small)
    assert report.count() == read_table(spark, small, "nav_feeds").count()
    assert {r.status for r in report.collect()} <= {"ok", "empty", "failed"}


PY_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda s, d: common.clean_nav(s, d),
        lambda s, d: common.clean_transactions(s, d),
        lambda s, d: cleaning.nav_rejects(read_table(s, d, "nav_history")),
    ],
)
def test_plans_stay_in_the_jvm_and_partitioned(spark, small, build):
    plan = _plan(build(spark, small))
    assert not any(node in plan for node in PY_NODES)
    assert "SinglePartition" not in plan


def test_profile_csv_tables(spark, tmp_path):
    # Made-up CSV inputs: one readable, one with a broken path.
    (tmp_path / "flows.csv").write_text("category,net_inflow_crore\nLarge Cap,12.5\nLiquid,-3\n")
    rows = profile.profile_tables(spark, str(tmp_path), ("flows", "absent"), fmt="csv").collect()
    flows = sorted((r for r in rows if r.table_name == "flows"), key=lambda r: r.position)
    assert [(r.column_name, r.data_type, r.row_count) for r in flows] == [
        ("category", "string", 2),
        ("net_inflow_crore", "double", 2),
    ]
    assert [r.column_name for r in rows if r.table_name == "absent"] == [None]


def test_category_inflow_matrix_matches_brute_force_pivot(spark, small):
    from fundlake.plans import market_jobs

    got = market_jobs.category_inflow_matrix(spark, small)
    raw = read_table(spark, small, "category_flows").collect()
    cells = {}
    for r in raw:
        if r.month and len(r.month) == 7 and r.month[4] == "-":
            cells[(r.category, r.month)] = r.net_inflow_crore
    months = sorted({m for _, m in cells})
    assert got.columns == ["category", *months]
    for row in got.collect():
        for m in months:
            assert row[m] == cells.get((row.category, m))


def test_approx_return_quantiles_within_rank_bound(spark, small):
    from fundlake.plans import risk_jobs

    returns = {}
    for r in common.fund_returns(spark, small).collect():
        returns.setdefault(r.amfi_code, []).append(r.daily_return)
    got = risk_jobs.approx_return_quantiles(spark, small).collect()
    assert {r.amfi_code for r in got} == set(returns)
    for r in got:
        values = sorted(returns[r.amfi_code])
        n = len(values)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n

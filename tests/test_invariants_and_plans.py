"""Laws the reports obey, and the shape of their physical plans."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tierlens.functions.time import DateRange
from tierlens.operators.activity import account_activity, daily_tier_counts
from tierlens.operators.lifecycle import (
    MONTHLY_CATEGORIES,
    category_pivot,
    monthly_lifecycle,
    monthly_tagged_events,
    tier_membership,
)
from tierlens.plans.reports import monthly_report, overview_metrics, overview_report
from tierlens.sources.tables import Tables, load_tables

from .conftest import data_dir

START, END = "2021-01-01", "2022-12-31"


@pytest.fixture(scope="module")
def tables(spark):
    return load_tables(spark, data_dir("odd"))


def test_total_is_live_plus_lost(tables):
    for r in overview_metrics(tables).collect():
        assert r["historic_total_users"] == r["current_total_live_users"] + r["historic_total_lost_users"]


def test_monthly_sums_equal_overview_with_requested_window(tables):
    ov = {r["tier"]: r for r in overview_report(tables, START, END).collect()}
    mo = monthly_report(tables, START, END, spine=None).groupBy("tier").agg(
        F.sum("total_users_new_in_range").alias("new"),
        F.sum("total_users_lost_in_range").alias("lost"),
        F.sum("total_publications_in_range").alias("pubs"),
    )
    for r in mo.collect():
        assert r["new"] == ov[r["tier"]]["total_users_new_in_range"]
        assert r["lost"] == ov[r["tier"]]["total_users_lost_in_range"]
        assert (r["pubs"] or None) == ov[r["tier"]]["total_publications_in_range"]


def test_single_tier_is_a_row_of_all(tables):
    full = {r["tier"]: tuple(r) for r in overview_report(tables).collect()}
    for tier in ("basic", "Unknown"):
        got = [tuple(r) for r in overview_report(tables, tier=tier).collect()]
        assert got == [full[tier]]


def test_results_do_not_depend_on_partitioning(spark, tables):
    shuffled = Tables(
        tables.accounts.repartition(7),
        tables.contracts.repartition(3),
        tables.groups.repartition(5),
        tables.publications.repartition(11),
    )
    a = sorted(map(tuple, overview_report(tables).collect()), key=repr)
    b = sorted(map(tuple, overview_report(shuffled).collect()), key=repr)
    assert a == b


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filter_reaches_the_scan(spark, tables):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(daily_tier_counts(tables, DateRange.of(START, END)))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = [line for line in plan.splitlines() if "publications" in line and "PushedFilters" in line]
    assert pushed
    assert "GreaterThanOrEqual(first_online_at,2021-01-01T00:00)" in pushed[0]
    assert "LessThanOrEqual(first_online_at,2022-12-31T00:00)" in pushed[0]


def test_publications_scan_reads_only_needed_columns(tables):
    plan = _plan(overview_report(tables))
    scans = [line for line in plan.splitlines() if "publications" in line and "FileScan" in line]
    assert scans
    for line in scans:
        assert "name" not in line.split("ReadSchema:")[1]
        assert "updated_at" not in line.split("ReadSchema:")[1]


@pytest.mark.parametrize("build", [overview_report, monthly_report])
def test_reports_run_without_python_workers(tables, build):
    plan = _plan(build(tables))
    for marker in ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_publications_are_aggregated_per_group_before_the_joins(tables):
    plan = _plan(account_activity(tables, DateRange.of(START, END)))
    first_join = min(plan.find("Join"), plan.find("BroadcastHashJoin") if "BroadcastHashJoin" in plan else len(plan))
    assert "partial_count" in plan
    assert plan.rfind("partial_count") > first_join


def test_daily_counts_shuffle_publications_once_and_split_the_busiest_group(spark, tables):
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    }
    before = {k: spark.conf.get(k, None) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        # several map tasks, as a split is made of whole map outputs
        daily = daily_tier_counts(replace(tables, publications=tables.publications.repartition(8)), DateRange.of(START, END))
        daily.collect()
        final = _plan(daily)
        once = _plan(daily_tier_counts(tables, DateRange.of(START, END)))
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in final
    join = once.index("SortMergeJoin [group_id")
    publications = once[join : once.index("publications.parquet")]
    assert publications.count("Exchange") == 1 and "Aggregate" not in publications


@pytest.mark.parametrize("build", [overview_report, monthly_report])
def test_each_base_table_is_scanned_once_per_role(tables, build):
    plan = _plan(build(tables))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert sum("publications.parquet" in line for line in scans) == 1
    assert sum("publication_groups.parquet" in line for line in scans) == 1
    # members, and the contract keys of the activity joins
    assert sum("accounts.parquet" in line for line in scans) == 2


def test_one_pass_monthly_lifecycle_equals_the_tagged_pivot(tables):
    rng = DateRange.of(START, END)
    members = tier_membership(tables)
    wide = category_pivot(monthly_tagged_events(members, rng), ["yr", "mth", "tier"], MONTHLY_CATEGORIES)
    want = sorted(tuple(r) for r in wide.collect())
    got = sorted(tuple(r)[:5] for r in monthly_lifecycle(members, rng).collect())
    assert want and got == want

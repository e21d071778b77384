"""The curated publication table on faulty rows, and loss risks that never look ahead."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tierlens.functions.time import DateRange
from tierlens.plans.curation import clean_path, count_misplaced, curated_publications, quarantine_path, write_curated
from tierlens.plans.loss_risk import account_loss_risk
from tierlens.session import fresh_dir
from tierlens.sources.tables import load_tables

from .conftest import data_dir
from .fixture_tables import fixture_tables, ts

HALF_YEAR = DateRange.of("2022-07-01", "2022-12-31")


def publications(tables, rows):
    values = [(i, g, f"title {i}", ts("2022-01-01 00:00:00"), ts(online), ts(updated)) for i, g, online, updated in rows]
    return tables.publications.sparkSession.createDataFrame(
        values, "id long, group_id long, name string, created_at timestamp_ntz, first_online_at timestamp_ntz, updated_at timestamp_ntz"
    )


def test_each_publication_lands_in_one_table_with_its_first_fault(spark):
    base = fixture_tables(spark)
    groups = base.groups.union(spark.createDataFrame([(91, None)], "id long, account_id long"))
    rows = [
        (1, 10, "2022-02-01 00:00:00", "2022-03-01 00:00:00"),
        (1, 10, "2022-02-01 00:00:00", "2022-03-01 00:00:00"),  # copy
        (2, 40, "2022-02-01 00:00:00", "2022-03-01 00:00:00"),
        (2, 40, None, "2022-04-01 00:00:00"),  # taken offline later
        (3, None, None, "2022-03-01 00:00:00"),
        (4, 12345, None, "2022-03-01 00:00:00"),
        (5, 90, "2021-02-01 00:00:00", "2022-03-01 00:00:00"),
        (6, 91, None, "2022-03-01 00:00:00"),
        (7, 70, "2021-02-01 00:00:00", "2022-03-01 00:00:00"),
        (8, 30, "2021-12-31 23:59:59", "2022-03-01 00:00:00"),
    ]
    tables = replace(base, groups=groups, publications=publications(base, rows))
    path = fresh_dir(spark, "curated-test")
    got = {r["id"]: (r["account_id"], r["tiers"], r["reason"]) for r in write_curated(tables, path).collect()}
    assert got == {
        1: (1, ["basic"], None),
        2: (4, ["Unknown"], None),
        3: (None, [], "group_missing"),
        4: (None, [], "group_missing"),
        5: (99, ["bronze"], "account_missing"),
        6: (None, [], "account_missing"),
        7: (7, [], "contract_missing"),
        8: (3, ["basic", "gold"], "online_before_created"),
    }
    assert {r["id"] for r in spark.read.parquet(clean_path(path)).collect()} == {1, 2}
    assert spark.read.parquet(quarantine_path(path)).count() == 6


def test_no_publications_give_empty_tables(spark):
    base = fixture_tables(spark)
    assert write_curated(replace(base, publications=base.publications.limit(0)), fresh_dir(spark, "curated-empty")).count() == 0


def test_lost_and_repeated_publications_are_noticed(spark):
    stored = spark.createDataFrame([(1,), (1,), (2,), (3,)], "id long")
    assert count_misplaced(stored, stored.distinct()) == 0
    assert count_misplaced(stored, spark.createDataFrame([(1,), (1,), (2,), (4,)], "id long")) == 3


def test_later_events_change_no_risk(spark):
    tables = load_tables(spark, data_dir("sf0.01"))
    start = F.lit("2022-07-01 00:00:00").cast("timestamp_ntz")
    then = replace(
        tables,
        accounts=tables.accounts.withColumn("deleted_at", F.when(F.col("deleted_at") < start, F.col("deleted_at"))),
        publications=tables.publications.where(F.col("updated_at") < start),
    )
    now, before = ({r["account_id"]: r["risk"] for r in account_loss_risk(t, HALF_YEAR).collect()} for t in (tables, then))
    assert now == before


def test_risk_without_any_earlier_loss(spark):
    base = fixture_tables(spark)
    nobody_left = base.accounts.withColumn("deleted_at", F.lit(None).cast("timestamp_ntz"))
    rows = account_loss_risk(replace(base, accounts=nobody_left), HALF_YEAR).collect()
    assert {r["account_id"] for r in rows} == {1, 6, 8}
    assert all(0 <= r["risk"] <= 1 and r["lost"] is False for r in rows)
    assert account_loss_risk(replace(base, accounts=base.accounts.limit(0)), HALF_YEAR).count() == 0


def test_accounts_that_left_had_the_higher_risk(spark):
    rows = account_loss_risk(load_tables(spark, data_dir("sf0.1")), HALF_YEAR).toPandas()
    ranks, lost = rows["risk"].rank(), rows["lost"]
    n, m = lost.sum(), (~lost).sum()
    assert (ranks[lost].sum() - n * (n + 1) / 2) / (n * m) > 0.7
    assert rows["risk"].mean() == pytest.approx(lost.mean(), rel=0.5)


def test_publications_are_sorted_by_id_only(spark):
    """The busiest group's rows would be sorted in one task."""
    plan = curated_publications(load_tables(spark, data_dir("sf0.01")))._jdf.queryExecution().executedPlan().toString()
    publications = plan[: plan.index("publications.parquet")]
    assert "ShuffledHashJoin [group_id" in publications
    assert not [line for line in publications.splitlines() if "Sort [group_id" in line]

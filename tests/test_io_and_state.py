"""Sinks, schema checks, incremental state and current versions."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tierlens.functions.time import DateRange
from tierlens.operators.activity import daily_tier_counts
from tierlens.operators.versions import latest_versions
from tierlens.plans import incremental
from tierlens.plans.bundle import report_bundle
from tierlens.sources.sinks import read_csv, write_csv, write_parquet
from tierlens.sources.tables import SchemaError, Tables, conform, load_tables, table_scan

from .conftest import data_dir
from .fixture_tables import fixture_tables

DAILY = "timestamp DATE, tier INT, publication_count BIGINT"


def scratch():
    return tempfile.mkdtemp(prefix="tierlens-test-")


def test_csv_round_trip_keeps_values_nulls_and_order(spark):
    daily = daily_tier_counts(fixture_tables(spark), DateRange.of("2022-11-01", "2023-01-31"))
    path = scratch() + "/daily.csv"
    write_csv(daily, path, (F.col("timestamp"), F.col("tier").asc_nulls_last()))
    back = read_csv(spark, path, DAILY)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, daily.collect()), key=repr)
    lines = "".join(open(f).read() for f in __import__("glob").glob(path + "/*.csv")).splitlines()
    assert lines[0] == "timestamp,tier,publication_count"
    assert lines[1:] == sorted(lines[1:], key=lambda s: (s.split(",")[0], s.split(",")[1] == "", s.split(",")[1].zfill(3)))
    assert "2022-12-05,,2" in lines


def test_csv_replaces_older_output_when_asked(spark):
    path = scratch() + "/out.csv"
    write_csv(spark.createDataFrame([(1,)], "a int"), path)
    with pytest.raises(Exception):
        write_csv(spark.createDataFrame([(2,)], "a int"), path)
    write_csv(spark.createDataFrame([(3,)], "a int"), path, mode="overwrite")
    assert [r[0] for r in read_csv(spark, path, "a int").collect()] == [3]


def test_parquet_round_trip_keeps_types_and_nulls(spark):
    df = spark.createDataFrame(
        [(1, 1, dt.datetime(2023, 1, 1), 2.0), (1, 2, None, None)],
        "tier int, step int, timestamp timestamp_ntz, forecast double",
    )
    path = write_parquet(df, scratch() + "/fc")
    back = spark.read.parquet(path)
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_report_bundle_writes_both_files(spark):
    out = scratch()
    rows = {r["report"]: r for r in report_bundle(spark, fixture_tables(spark), out, "2022-11-01", "2023-01-31").collect()}
    assert rows["overview"]["path"] == "range_overview_report_all_2022-11-01_2023-01-31.csv"
    assert rows["overview"]["rows"] == 5
    assert rows["breakdown"]["rows"] == 6
    back = spark.read.option("header", True).csv(f"{out}/{rows['overview']['path']}")
    assert back.columns[0] == "tier" and back.count() == 5


def test_schema_checks(spark):
    good = spark.createDataFrame([(1, "basic", "extra")], "account_id bigint, tier string, other string")
    assert conform(good, "contracts").columns == ["account_id", "tier"]
    with pytest.raises(SchemaError, match="contracts.*tier"):
        conform(spark.createDataFrame([(1,)], "account_id bigint"), "contracts")
    with pytest.raises(SchemaError, match="accounts.*created_at"):
        conform(spark.createDataFrame([(1, "x", None)], "id bigint, created_at string, deleted_at timestamp_ntz"), "accounts")


def test_table_scan_counts_rows(spark):
    got = {r["table_name"]: r["rows"] for r in table_scan(fixture_tables(spark)).collect()}
    assert got == {"accounts": 8, "contracts": 11, "publication_groups": 10, "publications": 21}


def test_incremental_counts_resume_without_double_counting(spark):
    tables = load_tables(spark, data_dir("odd"))
    state = scratch() + "/state"
    first = incremental.update_daily_counts(spark, tables, state, batches=5, max_batches=2)
    assert incremental.last_commit(spark, state).batch == 2
    assert first.count() > 0
    final = incremental.update_daily_counts(spark, tables, state, batches=5)
    again = incremental.update_daily_counts(spark, tables, state, batches=5)
    full = incremental.daily_counts_of(tables)
    assert sorted(map(tuple, final.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, final.collect()), key=repr)


def test_latest_versions_is_idempotent(spark):
    pubs = spark.read.parquet(data_dir("odd") + "/publications.parquet")
    once = latest_versions(pubs)
    twice = latest_versions(once)
    assert once.count() == pubs.select("id").distinct().count()
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)

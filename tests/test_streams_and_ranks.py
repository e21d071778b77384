"""Closing days of a stream, nearest-rank quartiles, replaced output and join shape."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tierlens.functions.time import DateRange
from tierlens.operators.activity import account_activity, active_users, approx_active_users, daily_tier_counts, month_buckets, publications_by_tier
from tierlens.operators.attribution import publication_facts
from tierlens.operators.quantiles import approx_global_quartiles, approx_tier_quartiles
from tierlens.operators.versions import latest_versions
from tierlens.plans.bundle import report_bundle, report_bundle_per_tier
from tierlens.sources.sinks import write_csv
from tierlens.sources.tables import Tables, declared_schema, load_tables
from tierlens.streaming import running_counts as rc
from tests.conftest import data_dir

RANGE = DateRange.of("2021-01-01", "2021-01-31")


def day(n, hour=12, month=1):
    return dt.datetime(2021, month, n, hour)


def small_tables(spark, publications):
    frame = lambda rows, table: spark.createDataFrame(rows, declared_schema(table))
    return Tables.of(
        frame([(1, day(1), None)], "accounts"),
        frame([(1, "gold")], "contracts"),
        frame([(7, 1)], "publication_groups"),
        frame(publications, "publications"),
    )


def daily(tables):
    return daily_tier_counts(tables, RANGE)


def publication(key, online, arrived):
    return (7, online, key, "title", online, arrived)


def test_watermark_closes_the_last_day_and_drops_late_rows(spark, tmp_path):
    arrivals = [
        [publication(1, day(30), day(30)), publication(2, day(30), day(30))],
        [publication(3, day(20, month=2), day(20, month=2))],  # after the range: moves time on
        [publication(7, day(21, month=2), day(21, month=2))],  # late rows are judged by the time before the last batch
        [publication(4, day(30), day(22, month=2))],  # its day has closed
        [publication(5, dt.datetime(2035, 1, 1), day(23, month=2)), publication(6, day(1, month=3), day(1, month=3))],
    ]
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, declared_schema("publications")).coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
    tables = small_tables(spark, arrivals[0])
    stream = rc.publication_stream(spark, f"{tmp_path}/in/*")
    rc.run_stream(stream, daily, tables, f"{tmp_path}/out", f"{tmp_path}/state", lateness_days=7).awaitTermination()
    assert [tuple(r) for r in rc.closed_days(spark, f"{tmp_path}/out").collect()] == [(dt.date(2021, 1, 30), 5, 2)]


def test_days_close_by_arrival_time_alone(spark, tmp_path):
    last_moment = dt.datetime(2021, 1, 11)  # day 3 closes at the end of day 10
    rows = [
        publication(1, day(3), day(3)),
        publication(2, dt.datetime(2021, 1, 25), day(4)),  # announced ahead: closes nothing
        publication(3, day(3), last_moment - dt.timedelta(microseconds=1)),
        publication(4, day(3), last_moment),
    ]
    results = []
    for name, batches in (("one", [rows]), ("each", [[r] for r in rows])):
        for i, batch in enumerate(batches):
            spark.createDataFrame(batch, declared_schema("publications")).coalesce(1).write.parquet(f"{tmp_path}/{name}/in/{i}")
        stream = rc.publication_stream(spark, f"{tmp_path}/{name}/in/*")
        rc.run_stream(stream, daily, small_tables(spark, rows), f"{tmp_path}/{name}/out", f"{tmp_path}/{name}/state", lateness_days=7).awaitTermination()
        assert [tuple(r) for r in rc.closed_days(spark, f"{tmp_path}/{name}/out").collect()] == [(dt.date(2021, 1, 3), 5, 2)]
        results.append(sorted(tuple(r) for r in rc.closed_days(spark, f"{tmp_path}/{name}/out", ended=True).collect()))
    assert results == [[(dt.date(2021, 1, 3), 5, 2), (dt.date(2021, 1, 25), 5, 1)]] * 2


def test_stopped_stream_goes_on_where_it_was(spark, tmp_path):
    tables = small_tables(spark, [publication(1, day(3), day(3))])
    for i in range(2):
        rows = [publication(i, day(3 + i), day(5 + i)), publication(10 + i, day(3), day(5 + i))]
        spark.createDataFrame(rows, declared_schema("publications")).coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
        stream = rc.publication_stream(spark, f"{tmp_path}/in/*")
        rc.run_stream(stream, daily, tables, f"{tmp_path}/out", f"{tmp_path}/state").awaitTermination()
    got = rc.current_table(spark, f"{tmp_path}/out").collect()
    assert sorted(tuple(r) for r in got) == [(dt.date(2021, 1, 3), 5, 3), (dt.date(2021, 1, 4), 5, 1)]


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    frame = lambda rows, table: spark.createDataFrame(rows, declared_schema(table))
    accounts = range(1, 9)
    tables = Tables.of(
        frame([(i, day(1), None) for i in accounts], "accounts"),
        frame([(i, "gold") for i in accounts], "contracts"),
        frame([(10 + i, i) for i in accounts], "publication_groups"),
        frame([], "publications"),
    )
    count = lambda t: account_activity(t, RANGE)
    online = lambda key, account: (10 + account, day(3), key, "title", day(3), day(3))
    ownerless = [(99, day(3), 21, "title", day(3), day(3))]
    batches = [ownerless, [online(i, i) for i in accounts], [online(20, 3)], ownerless, [online(22, 3), online(23, 4)]]
    for i, rows in enumerate(batches):  # the stream stops after each batch and goes on
        frame(rows, "publications").coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
        stream = rc.publication_stream(spark, f"{tmp_path}/in/*")
        rc.run_stream(stream, count, tables, f"{tmp_path}/out", f"{tmp_path}/state", bucket_key="account_id", buckets=100).awaitTermination()
        assert i > 0 or rc.bucketed_table(spark, f"{tmp_path}/out").count() == 0
    got = {r["account_id"]: r["publication_count"] for r in rc.bucketed_table(spark, f"{tmp_path}/out").collect()}
    assert got == {i: {3: 3, 4: 2}.get(i, 1) for i in accounts}
    written = [len(list(tmp_path.glob(f"out/batch_id={i}/run=*/bucket=*"))) for i in range(1, 5)]
    assert written[0] > 2 and written[1:] == [1, 0, 2]


def test_small_batches_take_few_tasks(spark, tmp_path):
    for i in range(2):
        spark.createDataFrame([publication(i, day(3), day(3 + i))], declared_schema("publications")).coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        stream = rc.publication_stream(spark, f"{tmp_path}/in/*")
        count = lambda t: account_activity(t, RANGE)
        query = rc.run_stream(stream, count, small_tables(spark, []), f"{tmp_path}/out", f"{tmp_path}/state", bucket_key="account_id")
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [r["publication_count"] for r in rc.bucketed_table(spark, f"{tmp_path}/out").collect()] == [2]
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages if s and s.numCompletedTasks) < 50


def test_quartiles_have_the_nearest_rank(spark):
    activity = spark.createDataFrame([("a", n) for n in range(1, 44)] + [("b", 5)], "tier string, publication_count long")
    got = {r["tier"]: (r["q1"], r["q3"]) for r in approx_tier_quartiles(activity).collect()}
    assert got == {"a": (11.0, 32.0), "b": (5.0, 5.0)}


def test_estimates_stay_within_their_limits(spark):
    tables, two_years = load_tables(spark, data_dir("sf0.01")), DateRange.of("2021-01-01", "2022-12-31")
    for buckets in ((), month_buckets()):
        keys = [name for name, _ in buckets]
        exact = {tuple(r)[:-1]: r["cnt"] for r in active_users(account_activity(tables, two_years, buckets), keys).collect()}
        found = {tuple(r)[:-1]: r["cnt_estimate"] for r in approx_active_users(tables, two_years, buckets).collect()}
        assert found.keys() == exact.keys()
        assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())
    counts = daily_tier_counts(tables, two_years)
    values = sorted(r["publication_count"] for r in counts.collect())
    row = approx_global_quartiles(counts).first()
    assert row["rows"] == len(values) and row["upper_fence"] == row["q3"] + 1.5 * (row["q3"] - row["q1"])
    for p, q in ((0.25, row["q1"]), (0.75, row["q3"])):
        first, last = values.index(q) + 1, len(values) - values[::-1].index(q)
        assert first - 0.01 * len(values) <= p * len(values) <= last + 0.01 * len(values)


def test_second_write_replaces_the_first(spark, tmp_path):
    for n in (3, 2):
        write_csv(spark.range(n), f"{tmp_path}/csv", ["id"], mode="overwrite")
    assert spark.read.option("header", True).csv(f"{tmp_path}/csv").count() == 2
    for rows in ([publication(1, day(3), day(3))], []):
        both = report_bundle(spark, small_tables(spark, rows), f"{tmp_path}/all", "2021-01-01", "2021-01-31", mode="overwrite").collect()
        each = report_bundle_per_tier(spark, small_tables(spark, rows), f"{tmp_path}/each", "2021-01-01", "2021-01-31", tiers=["gold", "free"], mode="overwrite").collect()
    assert [r["rows"] for r in both if r["report"] == "overview"] == [1]
    assert {(r["tier"], r["rows"]) for r in each if r["report"] == "overview"} == {("gold", 1), ("free", 0)}


def final_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_publications_are_shuffled_once_for_their_joins(spark):
    tables = load_tables(spark, data_dir("sf0.01"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = final_plan(publication_facts(tables, DateRange.of("2021-01-01", "2022-12-31")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    top = next(line for line in plan.splitlines() if "SortMergeJoin" in line)
    assert "group_id" in top and "account_id" not in top.split("]")[0]


def test_latest_version_sorts_once(spark):
    rows = spark.createDataFrame([publication(1, day(3), day(3)), publication(1, day(4), day(5))], declared_schema("publications"))
    latest = latest_versions(rows)
    assert final_plan(latest).count("Sort [") <= 1
    assert latest.select(F.max("first_online_at")).first()[0] == day(4)


TWO_YEARS = DateRange.of("2021-01-01", "2022-12-31")


@pytest.mark.parametrize(
    "counts",
    [
        lambda t: daily_tier_counts(t, TWO_YEARS),
        lambda t: publications_by_tier(t, TWO_YEARS, month_buckets()),
        lambda t: account_activity(t, TWO_YEARS),
    ],
    ids=["daily", "monthly", "accounts"],
)
def test_a_batch_broadcasts_no_table(spark, counts):
    tables = load_tables(spark, data_dir("sf0.01"))
    assert "BroadcastExchange" in final_plan(counts(tables))
    assert "BroadcastExchange" not in final_plan(counts(rc.with_batch(tables, tables.publications)))

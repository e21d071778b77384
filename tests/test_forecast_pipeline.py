"""Forecasts from publications to the result, on series made up so that their course is known."""

import datetime as dt

import pytest

from tierlens import jobs
from tierlens.sources.tables import declared_schema

SEASON = [0, 3, 5, 4, 1, 2, 0, 1, 3, 1, 2, 0]
FIRST = dt.datetime(2022, 1, 1)
DAYS = {1: 60, 2: 60, 3: 30, 4: 12}  # active days of each account's one group
TIERS = {1: "gold", 2: "basic", 3: "silver", 4: None}


def count(account, t):
    """A straight trend and a season of twelve days, which the model continues exactly."""
    return 10 * account + t // 12 * 2 + SEASON[t % 12]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder, rows = str(tmp_path_factory.mktemp("tables")), []
    for account, days in DAYS.items():
        for t in range(days):
            online = FIRST + dt.timedelta(days=t, hours=9)
            rows += [(100 + account, online, len(rows) + k, "title", online, online) for k in range(count(account, t))]
    tables = {
        "accounts": [(i, FIRST, None) for i in DAYS],
        "contracts": list(TIERS.items()),
        "publication_groups": [(100 + i, i) for i in DAYS],
        "publications": rows,
    }
    for name, own in tables.items():
        spark.createDataFrame(own, declared_schema(name)).write.parquet(f"{folder}/{name}.parquet")
    return folder


def expected(account, days=None):
    days = days or DAYS[account]
    return {(h, FIRST + dt.timedelta(days=days + h - 1)): count(account, days + h - 1) for h in range(1, 31)}


def test_tier_forecasts_continue_the_series(spark, root):
    got = {}
    for r in jobs.tier_forecast_job(spark, root).collect():
        got.setdefault(r["tier"], {})[r["step"], r["timestamp"]] = r["forecast"]
    assert got == {5: expected(1), 1: expected(2)}  # silver and accounts without a tier have no forecast


def test_history_is_followed_by_the_forecast(spark, root):
    rows = [r for r in jobs.history_with_forecast_job(spark, root).collect() if r["tier"] == 5]
    got = [(r["kind"], r["pos"], r["timestamp"], r["value"]) for r in sorted(rows, key=lambda r: r["pos"])]
    assert got == [("history" if t < 60 else "forecast", t + 1, FIRST + dt.timedelta(days=t), count(1, t)) for t in range(30, 90)]


@pytest.mark.parametrize("job, long_enough", [(jobs.group_forecast_job, (1, 2, 3)), (jobs.long_group_forecast_job, (1, 2))])
def test_group_forecasts(spark, root, job, long_enough):
    got = {}
    for r in job(spark, root).collect():
        assert r["days"] == DAYS[r["group_id"] - 100]
        assert (r["status"] == "too_short") == (r["group_id"] - 100 not in long_enough)
        got.setdefault(r["group_id"] - 100, {})[r["step"], r["timestamp"]] = r["forecast"]
    assert {i: f for i, f in got.items() if i in long_enough} == {i: expected(i) for i in long_enough}
    assert all(v is None for i, f in got.items() if i not in long_enough for v in f.values())

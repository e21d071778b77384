"""Reports on the hand-made tables, against values worked out by hand."""

import datetime as dt

from tierlens.functions.time import DateRange
from tierlens.operators.activity import daily_tier_counts
from tierlens.plans.reports import monthly_report, overview_report

from .fixture_tables import fixture_tables

START, END = "2022-11-01", "2023-01-31"

OVERVIEW = [
    ("basic", 3, 2, 1, 2, 1, 1, 13, 0.6842, 3, 1.5, 0.4286, 4.0, 13.0),
    ("free", 1, 1, 0, 0, 0, 0, None, None, None, None, None, None, None),
    ("gold", 1, 0, 1, 1, 1, 0, 1, 0.0526, 1, None, 0.1429, 1.0, 1.0),
    ("silver", 1, 1, 0, 0, 0, 0, 1, 0.0526, 1, 1.0, 0.1429, 1.0, 1.0),
    ("Unknown", 2, 2, 0, 2, 0, 2, 2, 0.1053, 1, 0.5, 0.1429, 2.0, 2.0),
]

MONTHLY = [
    (2021, 6, "basic", 0, 0, 0, None, None, None, None, None, None),
    (2022, 11, "basic", 2, 0, 2, 3, 1.0, 2, 1.0, 1.0, 2.0),
    (2022, 11, "gold", 1, 0, 1, None, None, None, None, None, None),
    (2022, 12, "basic", 0, 1, -1, 10, 0.7692, 2, 0.5, 5.0, 13.0),
    (2022, 12, "gold", 0, 1, -1, 1, 0.0769, 1, 0.25, 1.0, 1.0),
    (2023, 1, "Unknown", 2, 0, 2, 2, 0.6667, 1, 0.5, 2.0, 2.0),
]

DAILY = [
    (dt.date(2022, 11, 1), 1, 1),
    (dt.date(2022, 11, 10), 1, 2),
    (dt.date(2022, 12, 2), 1, 9),
    (dt.date(2022, 12, 5), 1, 1),
    (dt.date(2022, 12, 5), 5, 1),
    (dt.date(2022, 12, 5), None, 2),
    (dt.date(2023, 1, 10), 8, 1),
    (dt.date(2023, 1, 31), 9, 1),
    (dt.date(2023, 1, 31), None, 1),
]


def test_overview(spark):
    got = [tuple(r) for r in overview_report(fixture_tables(spark), START, END).collect()]
    assert got == OVERVIEW


def test_single_tier_equals_its_row(spark):
    got = [tuple(r) for r in overview_report(fixture_tables(spark), START, END, tier="basic").collect()]
    assert got == [OVERVIEW[0]]


def test_monthly_fixed_window(spark):
    got = [tuple(r) for r in monthly_report(fixture_tables(spark), START, END).collect()]
    assert got == MONTHLY


def test_monthly_requested_window(spark):
    got = [tuple(r) for r in monthly_report(fixture_tables(spark), START, END, spine=None).collect()]
    want = [r for r in MONTHLY if r[:2] != (2021, 6)] + [(2023, 1, "silver", 0, 0, 0, 1, 0.3333, 1, 0.5, 1.0, 1.0)]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_daily_counts(spark):
    got = daily_tier_counts(fixture_tables(spark), DateRange.of(START, END)).collect()
    assert sorted((tuple(r) for r in got), key=repr) == sorted(DAILY, key=repr)


def test_whole_end_day_counts_the_second_after_midnight(spark):
    rows = {r["tier"]: r for r in overview_report(fixture_tables(spark), START, END, whole_end_day=True).collect()}
    assert rows["free"]["total_users_new_in_range"] == 1
    assert rows["free"]["total_publications_in_range"] == 1

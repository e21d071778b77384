"""Publication activity per tier label, account, month and day.

Except for the daily counts, these aggregate
:func:`~tierlens.operators.attribution.contract_activity`, so publications are
reduced per group before they meet the joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.functions.tiers import tier_code, tier_label
from tierlens.functions.time import DateRange, day_bucket
from tierlens.operators.attribution import account_tier_activity, contract_activity, date_range_filter, static_contracts
from tierlens.sources.tables import Tables

# Time buckets of an event: none, calendar month, calendar day.
NO_BUCKETS: tuple[tuple[str, Column], ...] = ()


def month_buckets() -> tuple[tuple[str, Column], ...]:
    """``yr`` and ``mth`` of the event time."""
    ts = F.col("first_online_at")
    return (("yr", F.year(ts).cast("int")), ("mth", F.month(ts).cast("int")))


def day_buckets() -> tuple[tuple[str, Column], ...]:
    """Calendar date of the event time, as ``timestamp``."""
    return (("timestamp", day_bucket(F.col("first_online_at"))),)


def _keys(buckets: Sequence[tuple[str, Column]]) -> list[str]:
    return [b for b, _ in buckets]


def account_activity(tables: Tables, rng: DateRange, buckets=NO_BUCKETS) -> DataFrame:
    """Facts per bucket, tier label and account: ``*buckets, tier, account_id, publication_count``.

    One row per combination with at least one fact; no zero rows.
    """
    return account_tier_activity(tables, {"publication_count": rng}, buckets)


def publications_by_tier(tables: Tables, rng: DateRange, buckets=NO_BUCKETS) -> DataFrame:
    """Facts per bucket and tier label: ``*buckets, tier, publication_count``."""
    act = contract_activity(tables, {"publication_count": rng}, buckets)
    return act.groupBy(*_keys(buckets), tier_label("raw_tier").alias("tier")).agg(
        F.sum("publication_count").cast("long").alias("publication_count")
    )


def active_users(activity: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Exact distinct publishing accounts per key and label: ``*keys, tier, cnt``.

    ``activity`` has one row per (key, label, account), so the distinct count
    is a row count and needs no extra shuffle of account ids.
    """
    return activity.groupBy(*keys, "tier").agg(F.count(F.lit(1)).alias("cnt"))


def approx_active_users(tables: Tables, rng: DateRange, buckets=NO_BUCKETS, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct publishing accounts per bucket and label: ``*buckets, tier, cnt_estimate``.

    HyperLogLog++ sketches are merged map-side, so only one sketch per key and
    label crosses the shuffle. With ``rsd=0.01`` the error stays well inside 5%.
    """
    act = contract_activity(tables, {"n": rng}, buckets)
    return act.groupBy(*_keys(buckets), tier_label("raw_tier").alias("tier")).agg(
        F.approx_count_distinct("account_id", rsd).cast("long").alias("cnt_estimate")
    )


def activity_spine(tables: Tables, window: DateRange) -> DataFrame:
    """Month and label keys with facts in ``window``: ``yr, mth, tier, named``.

    ``named`` counts facts whose publication name is not null (empty counts).
    """
    act = contract_activity(tables, {"n": window}, month_buckets(), named="named")
    return act.groupBy("yr", "mth", tier_label("raw_tier").alias("tier")).agg(
        F.sum("named").cast("long").alias("named")
    )


def daily_tier_counts(tables: Tables, rng: DateRange) -> DataFrame:
    """Facts per calendar day and tier code: ``timestamp DATE, tier INT, publication_count``.

    Codes come from the raw contract tier; every unlisted value shares the null
    code. The counts sum to the number of facts.

    A group has few publications a day, so counting them per group and day first
    would shuffle nearly every row twice. Publications go to their contracts
    directly instead, and Spark splits the busiest group's share of that join.
    """
    online = date_range_filter(tables.publications, rng).where(F.col("group_id").isNotNull())
    online = online.select("group_id", day_bucket(F.col("first_online_at")).alias("timestamp"))
    coded = static_contracts(tables).select("group_id", tier_code("raw_tier").alias("tier"))
    return online.join(coded, "group_id").groupBy("timestamp", "tier").agg(F.count("*").alias("publication_count"))

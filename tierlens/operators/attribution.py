"""Attributing publications to accounts and tiers.

A *fact* is an in-range publications row joined by equality to its group, to
every contract row of the group's account, and to that account. Repeated
publication or contract rows multiply facts; rows with a null or dangling key
vanish. Contracts are never de-duplicated on this path.

Two physical shapes are offered:

* :func:`publication_facts` materialises one row per fact. Groups meet their
  contracts first, so publications are shuffled once, by group, and AQE's skew
  join splits the partition of the one very busy group.
* :func:`contract_activity` counts facts without materialising them: it first
  aggregates publications per ``(group_id, bucket)``, which collapses the hot
  group map-side, and only then joins groups and contracts. Every aggregate
  report is built on it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.functions.tiers import tier_label
from tierlens.functions.time import DateRange
from tierlens.sources.tables import Tables


def date_range_filter(publications: DataFrame, rng: DateRange, ts: str = "first_online_at") -> DataFrame:
    """Publications rows whose ``ts`` lies in ``rng``; columns and copies unchanged."""
    return publications.where(rng.contains(ts))


def account_contracts(tables: Tables) -> DataFrame:
    """Every contract row attached to its account: ``id, tier, created_at, deleted_at``.

    Contracts with a null or unmatched ``account_id`` and accounts without a
    contract give no row; repeated contract rows are kept.
    """
    c = tables.contracts.where(F.col("account_id").isNotNull())
    a = tables.accounts
    return c.join(a, c["account_id"] == a["id"], "inner").select(
        a["id"], c["tier"], a["created_at"], a["deleted_at"]
    )


def contract_keys(tables: Tables) -> DataFrame:
    """``account_id, raw_tier`` per contract row whose account exists."""
    c = tables.contracts.where(F.col("account_id").isNotNull()).select(
        "account_id", F.col("tier").alias("raw_tier")
    )
    a = tables.accounts.select(F.col("id").alias("account_id"))
    return c.join(a, "account_id", "left_semi")


def static_contracts(tables: Tables) -> DataFrame:
    """``group_id, account_id, raw_tier``: every group with each contract row of its account."""
    groups = tables.groups.where(F.col("account_id").isNotNull()).select(F.col("id").alias("group_id"), "account_id")
    return groups.join(contract_keys(tables), "account_id", "inner")


def publication_facts(tables: Tables, rng: DateRange) -> DataFrame:
    """One row per fact: ``id, group_id, account_id, raw_tier, tier, first_online_at``."""
    pubs = date_range_filter(tables.publications, rng).select("id", "group_id", "first_online_at")
    facts = pubs.where(F.col("group_id").isNotNull()).join(static_contracts(tables), "group_id", "inner")
    return facts.select(
        "id", "group_id", "account_id", "raw_tier", tier_label("raw_tier").alias("tier"), "first_online_at"
    )


def contract_activity(
    tables: Tables,
    measures: Mapping[str, DateRange],
    buckets: Sequence[tuple[str, Column]] = (),
    named: str | None = None,
) -> DataFrame:
    """Fact counts per contract row and time bucket, without materialising facts.

    ``measures`` maps an output column to a range; each counts the facts whose
    ``first_online_at`` lies in that range. ``buckets`` are ``(name, expr)``
    pairs computed from a publication row, such as the day or the month of its
    event time. ``named`` adds a count of facts in the first measure's range
    whose publication ``name`` is not null (needs the ``name`` column).

    Output: ``*buckets, account_id, raw_tier, *measures[, named]``, one row per
    group, bucket and contract row; summing a measure over any grouping gives
    its fact count, because each contract row multiplies its group's counts.
    Rows whose measures are all 0 are not produced.
    """
    if not measures:
        raise ValueError("at least one measure is needed")
    ranges = list(measures.items())
    ts = F.col("first_online_at")
    any_range = ranges[0][1].contains(ts)
    for _, r in ranges[1:]:
        any_range = any_range | r.contains(ts)
    bucket_names = [b for b, _ in buckets]
    pubs = tables.publications.where(F.col("group_id").isNotNull() & any_range)
    aggs = [F.count_if(r.contains(ts)).alias(m) for m, r in ranges]
    if named is not None:
        aggs.append(F.count_if(ranges[0][1].contains(ts) & F.col("name").isNotNull()).alias(named))
    per_group = pubs.groupBy("group_id", *[e.alias(b) for b, e in buckets]).agg(*aggs)
    out = per_group.join(static_contracts(tables), "group_id", "inner")
    cols = bucket_names + ["account_id", "raw_tier"] + [m for m, _ in ranges] + ([named] if named else [])
    return out.select(*cols)


def account_tier_activity(
    tables: Tables,
    measures: Mapping[str, DateRange],
    buckets: Sequence[tuple[str, Column]] = (),
    named: str | None = None,
) -> DataFrame:
    """Fact counts per bucket, tier label and account: ``*buckets, tier, account_id, *measures``.

    Labelling happens before grouping, so an account with a null and an
    'Unknown' contract is one row under 'Unknown'.
    """
    act = contract_activity(tables, measures, buckets, named)
    sums = [F.sum(m).cast("long").alias(m) for m in measures] + (
        [F.sum(named).cast("long").alias(named)] if named else []
    )
    return act.groupBy(*[b for b, _ in buckets], tier_label("raw_tier").alias("tier"), "account_id").agg(*sums)

"""Per-tier overview and monthly reports.

Both reports have one shape:

1. **Members** (distinct account and raw tier) give the lifecycle counts in
   one aggregate.
2. **Activity** is counted per account without materialising facts: in-range
   publications are reduced per group, joined to groups and contracts, and
   summed per ``keys + label + account``.
3. **Per label**, one aggregate gives publication volume, active users and
   exact quartiles; window shares over ``keys`` follow. These inputs hold one
   row per key and distinct tier value.
4. **Assembly** left-joins step 3 onto the lifecycle rows, derives ratios and
   only then applies the tier choice.

Lifecycle counts default to 0; activity columns stay null for labels without
facts. ``perc_live_user_base`` is null when a label has no live member.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlens.functions.rounding import int_div, ratio_half_up, round_half_even
from tierlens.functions.tiers import resolve_tiers
from tierlens.functions.time import DateRange
from tierlens.operators.activity import month_buckets
from tierlens.operators.attribution import account_tier_activity
from tierlens.operators.lifecycle import lifecycle_counts, monthly_lifecycle, tier_membership
from tierlens.operators.quantiles import FENCE_K
from tierlens.operators.shares import tier_selection, with_share
from tierlens.sources.tables import Tables

# Default report range and the fixed row window of the monthly report: the
# two years the report form has always offered.
DEFAULT_START = "2021-01-01"
DEFAULT_END = "2022-12-31"
DEFAULT_SPINE = ("2021-01-01", "2022-12-31")

LIFECYCLE = (
    "historic_total_users",
    "current_total_live_users",
    "historic_total_lost_users",
    "total_users_new_in_range",
    "total_users_lost_in_range",
    "total_net_new_in_range",
)

OVERVIEW_COLUMNS = (
    "tier",
    *LIFECYCLE,
    "total_publications_in_range",
    "perc_of_total_publications",
    "active_users_in_range",
    "perc_live_user_base",
    "perc_active_user_base",
    "avg_pulications_per_active_user",
    "tier_pc_upper_bound",
)

MONTHLY_COLUMNS = (
    "yr",
    "mth",
    "tier",
    "total_users_new_in_range",
    "total_users_lost_in_range",
    "total_net_new_in_range",
    "total_publications_in_range",
    "perc_of_total_publications",
    "active_users_in_range",
    "perc_active_user_base",
    "avg_pulications_per_active_user",
    "tier_pc_upper_bound",
)


def activity_metrics(
    activity: DataFrame, keys: Sequence[str] = (), k: float = FENCE_K, window_flag: str | None = None
) -> DataFrame:
    """Per key and label: volume, active users, shares, average and fence.

    ``activity`` holds ``*keys, tier, account_id, publication_count`` with one
    row per account. Rows with a count of 0 are not activity: they add to no
    metric, and a label whose rows are all 0 gets null metrics. With
    ``window_flag``, the output also carries ``on_window``: whether any of the
    label's rows has ``window_flag > 0``, so the monthly report learns its row
    window from the same aggregate (one pass over the activity).
    """
    pc = F.when(F.col("publication_count") > 0, F.col("publication_count"))
    aggs = [
        F.sum(pc).cast("long").alias("total_publications_in_range"),
        F.count(pc).alias("_active"),
        F.percentile(pc.cast("double"), [0.25, 0.75]).alias("_q"),
    ]
    if window_flag is not None:
        aggs.append((F.max(window_flag) > 0).alias("on_window"))
    per = activity.groupBy(*keys, "tier").agg(*aggs)
    per = per.withColumn("active_users_in_range", F.when(F.col("_active") > 0, F.col("_active"))).drop("_active")
    per = with_share(per, "total_publications_in_range", "perc_of_total_publications", keys)
    per = with_share(per, "active_users_in_range", "perc_active_user_base", keys)
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    return per.withColumn(
        "avg_pulications_per_active_user", int_div("total_publications_in_range", "active_users_in_range")
    ).withColumn("tier_pc_upper_bound", round_half_even(q3 + F.lit(k) * (q3 - q1))).drop("_q")


def overview_frame(members: DataFrame, activity: DataFrame, rng: DateRange, keys: Sequence[str] = ()) -> DataFrame:
    """Overview rows for every label with members, before the tier filter."""
    life = lifecycle_counts(members, rng)
    per = activity_metrics(activity, keys)
    out = life.join(per, [*keys, "tier"], "left")
    out = out.withColumn(
        "perc_live_user_base", ratio_half_up("active_users_in_range", "current_total_live_users")
    )
    return out.select(*keys, *OVERVIEW_COLUMNS)


def overview_metrics(tables: Tables, start=DEFAULT_START, end=DEFAULT_END, whole_end_day: bool = False) -> DataFrame:
    """The overview for every label with members, hidden labels included."""
    rng = DateRange.of(start, end, whole_end_day)
    members = tier_membership(tables)
    activity = account_tier_activity(tables, {"publication_count": rng})
    return overview_frame(members, activity, rng)


def overview_report(
    tables: Tables, start=DEFAULT_START, end=DEFAULT_END, tier: str | None = "all", whole_end_day: bool = False
) -> DataFrame:
    """Per-tier overview for a date range, in label order (``'Unknown'`` after ``'silver'``).

    ``tier`` is ``'all'`` (the nine report labels), one label, or ``None``
    for every label. Shares are over all labels whatever the choice.
    """
    out = tier_selection(overview_metrics(tables, start, end, whole_end_day), resolve_tiers(tier))
    return out.orderBy(F.lower("tier"), "tier")


def monthly_frame(members: DataFrame, metrics: DataFrame, rng: DateRange) -> DataFrame:
    """Monthly rows for every label before the tier filter.

    Rows are the (yr, mth, label) keys with a fact in the row window, or a
    sign-up or loss in range that month. ``metrics`` is
    :func:`activity_metrics` over ``yr, mth`` with the ``on_window`` flag; its
    shares already count every label with activity that month. Both inputs
    have one row per key, so the full outer join is between small summaries.
    """
    keys = ["yr", "mth", "tier"]
    life = monthly_lifecycle(members, rng).select(
        *keys, "total_users_new_in_range", "total_users_lost_in_range", F.lit(True).alias("_life")
    )
    out = life.join(metrics, keys, "full_outer").where(
        F.col("_life").isNotNull() | F.coalesce(F.col("on_window"), F.lit(False))
    )
    new = F.coalesce(F.col("total_users_new_in_range"), F.lit(0)).cast("long")
    lost = F.coalesce(F.col("total_users_lost_in_range"), F.lit(0)).cast("long")
    out = out.withColumn("total_users_new_in_range", new).withColumn("total_users_lost_in_range", lost)
    out = out.withColumn("total_net_new_in_range", F.col("total_users_new_in_range") - F.col("total_users_lost_in_range"))
    return out.select(*MONTHLY_COLUMNS)


def monthly_activity(tables: Tables, rng: DateRange, window: DateRange) -> DataFrame:
    """Monthly per-account fact counts in the range and in the row window, from one scan.

    ``yr, mth, tier, account_id, publication_count, in_window``: one pass over
    publications counts each group's facts in both ranges side by side, and
    every monthly metric and the row window are then read off this one frame.
    """
    return account_tier_activity(tables, {"publication_count": rng, "in_window": window}, month_buckets())


def monthly_activity_metrics(activity: DataFrame) -> DataFrame:
    """:func:`activity_metrics` per month and label, with the row-window flag."""
    return activity_metrics(activity, ["yr", "mth"], window_flag="in_window")


def monthly_metrics(tables: Tables, start=DEFAULT_START, end=DEFAULT_END, spine=DEFAULT_SPINE) -> DataFrame:
    """Monthly rows for every label; ``spine=None`` makes the row window the range."""
    rng = DateRange.of(start, end)
    window = rng if spine is None else DateRange.of(*spine)
    members = tier_membership(tables)
    metrics = monthly_activity_metrics(monthly_activity(tables, rng, window))
    return monthly_frame(members, metrics, rng)


def monthly_report(
    tables: Tables, start=DEFAULT_START, end=DEFAULT_END, tier: str | None = "all", spine=DEFAULT_SPINE
) -> DataFrame:
    """The overview's range metrics per calendar month and tier, ordered by yr, mth, label."""
    out = tier_selection(monthly_metrics(tables, start, end, spine), resolve_tiers(tier))
    return out.orderBy("yr", "mth", F.lower("tier"), "tier")


def report_ordering(report: DataFrame, keys: Sequence[str] = ("yr", "mth")) -> DataFrame:
    """Report keys with their presentation position ``pos`` (1-based).

    The report has one row per key and label (at most a few hundred rows), so
    numbering them in one window is cheap.
    """
    w = Window.orderBy(*[F.col(k) for k in keys], F.lower("tier"), F.col("tier"))
    return report.select(*keys, "tier").withColumn("pos", F.row_number().over(w).cast("int"))


@dataclass(frozen=True)
class RangeSet:
    """Non-overlapping date ranges, each known by its start date."""

    ranges: tuple[DateRange, ...]

    @classmethod
    def of(cls, pairs: Sequence[tuple]) -> "RangeSet":
        rs = tuple(sorted((DateRange.of(s, e) for s, e in pairs), key=lambda r: r.start))
        for a, b in zip(rs, rs[1:]):
            if b.start <= a.end:
                raise ValueError(f"ranges {a.start}..{a.end} and {b.start}..{b.end} overlap")
        return cls(rs)

    @classmethod
    def months_of(cls, year: int) -> "RangeSet":
        pairs = []
        for m in range(1, 13):
            first = dt.date(year, m, 1)
            nxt = dt.date(year + (m == 12), m % 12 + 1, 1)
            pairs.append((first, nxt - dt.timedelta(days=1)))
        return cls.of(pairs)

    def contains(self, ts: Column) -> Column:
        out = self.ranges[0].contains(ts)
        for r in self.ranges[1:]:
            out = out | r.contains(ts)
        return out

    def start_of(self, ts: Column) -> Column:
        """Start date of the range holding ``ts``, else null."""
        expr = None
        for r in self.ranges:
            expr = F.when(r.contains(ts), F.lit(r.start)) if expr is None else expr.when(r.contains(ts), F.lit(r.start))
        return expr

    def starts(self) -> Column:
        return F.array(*[F.lit(r.start) for r in self.ranges])


def overview_sweep(tables: Tables, ranges: RangeSet, tier: str | None = "all") -> DataFrame:
    """The overview for several non-overlapping ranges in one job.

    Each publication is assigned to the range that holds it, so publications
    are scanned once. Members are read once too: one aggregate per label
    counts the range-independent totals and, for each range, the sign-ups and
    losses in it (two conditional counts per range, and the ranges are a
    small parameter), which are then unpacked to one row per range and label.
    """
    ts = F.col("first_online_at")
    members = tier_membership(tables)
    created, deleted = F.col("created_at"), F.col("deleted_at")
    per_range = []
    for i, r in enumerate(ranges.ranges):
        per_range += [
            F.count_if(r.contains(created)).alias(f"_new_{i}"),
            F.count_if(r.contains(deleted)).alias(f"_lost_{i}"),
        ]
    per_tier = members.groupBy("tier").agg(
        F.count(F.lit(1)).alias("historic_total_users"),
        F.count_if(deleted.isNull()).alias("current_total_live_users"),
        F.count_if(deleted.isNotNull()).alias("historic_total_lost_users"),
        *per_range,
    )
    unpacked = F.array(
        *[
            F.struct(
                F.lit(r.start).alias("range_start"),
                F.col(f"_new_{i}").alias("total_users_new_in_range"),
                F.col(f"_lost_{i}").alias("total_users_lost_in_range"),
            )
            for i, r in enumerate(ranges.ranges)
        ]
    )
    life = per_tier.select(
        "tier", "historic_total_users", "current_total_live_users", "historic_total_lost_users", F.inline(unpacked)
    ).withColumn("total_net_new_in_range", F.col("total_users_new_in_range") - F.col("total_users_lost_in_range"))
    activity = account_tier_activity(
        tables, {"publication_count": ranges}, (("range_start", ranges.start_of(ts)),)
    )
    per = activity_metrics(activity, ["range_start"])
    out = life.join(per, ["range_start", "tier"], "left").withColumn(
        "perc_live_user_base", ratio_half_up("active_users_in_range", "current_total_live_users")
    )
    out = tier_selection(out.select("range_start", *OVERVIEW_COLUMNS), resolve_tiers(tier))
    return out.orderBy("range_start", F.lower("tier"), "tier")

"""Account lifecycle: tier membership, sign-ups and losses.

A *member* is a distinct (account, raw tier) pair among contract rows whose
account exists. De-duplication happens on the raw tier, before labelling, so an
account with a null and a literal 'Unknown' contract is two 'Unknown' members.
Total, live and lost counts ignore the report range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.functions.tiers import tier_label
from tierlens.functions.time import DateRange
from tierlens.sources.tables import Tables

# Category tags of the long lifecycle table, in report order, spelled as the
# reports have always spelled them (including the lower-case 'range').
LIFECYCLE_CATEGORIES = (
    ("Total Users", "historic_total_users"),
    ("Total Live Users", "current_total_live_users"),
    ("Total Lost Users", "historic_total_lost_users"),
    ("Total Created Users In Range", "total_users_new_in_range"),
    ("Total Lost Users In range", "total_users_lost_in_range"),
)



def live_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts never deleted."""
    return accounts.where(F.col("deleted_at").isNull())


def lost_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts deleted at some time, even before their sign-up."""
    return accounts.where(F.col("deleted_at").isNotNull())


def tier_membership(tables: Tables) -> DataFrame:
    """Members: ``account_id, raw_tier, tier, created_at, deleted_at``.

    Contract pairs are de-duplicated before the join, so repeated contract
    rows never reach the shuffle with the accounts.
    """
    pairs = (
        tables.contracts.where(F.col("account_id").isNotNull())
        .select("account_id", F.col("tier").alias("raw_tier"))
        .distinct()
    )
    accounts = tables.accounts.select(F.col("id").alias("account_id"), "created_at", "deleted_at")
    return pairs.join(accounts, "account_id", "inner").select(
        "account_id", "raw_tier", tier_label("raw_tier").alias("tier"), "created_at", "deleted_at"
    )


def lifecycle_counts(members: DataFrame, rng: DateRange) -> DataFrame:
    """Per label: all-time, live, lost, new-in-range, lost-in-range and net counts."""
    created = F.col("created_at")
    deleted = F.col("deleted_at")
    return (
        members.groupBy("tier")
        .agg(
            F.count(F.lit(1)).alias("historic_total_users"),
            F.count_if(deleted.isNull()).alias("current_total_live_users"),
            F.count_if(deleted.isNotNull()).alias("historic_total_lost_users"),
            F.count_if(rng.contains(created)).alias("total_users_new_in_range"),
            F.count_if(rng.contains(deleted)).alias("total_users_lost_in_range"),
        )
        .withColumn("total_net_new_in_range", F.col("total_users_new_in_range") - F.col("total_users_lost_in_range"))
    )


def monthly_events(members: DataFrame, rng: DateRange, ts: str) -> DataFrame:
    """Members whose ``ts`` lies in range, per month of ``ts`` and label: ``yr, mth, tier, n``."""
    t = F.col(ts)
    return (
        members.where(rng.contains(t))
        .groupBy(F.year(t).cast("int").alias("yr"), F.month(t).cast("int").alias("mth"), "tier")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def monthly_new_users(members: DataFrame, rng: DateRange) -> DataFrame:
    """Sign-ups in range per month of creation and label."""
    return monthly_events(members, rng, "created_at")


def monthly_lost_users(members: DataFrame, rng: DateRange) -> DataFrame:
    """Losses in range per month of deletion and label."""
    return monthly_events(members, rng, "deleted_at")


def lifecycle_union(counts: DataFrame) -> DataFrame:
    """The five lifecycle counts as tagged rows ``category, tier, count``, zeros left out."""
    long = counts.unpivot(
        "tier",
        [F.col(c).alias(tag) for tag, c in LIFECYCLE_CATEGORIES],
        "category",
        "count",
    )
    return long.where(F.col("count") > 0).select("category", "tier", F.col("count").cast("long").alias("count"))


def category_pivot(tagged: DataFrame, keys: Sequence[str], categories: Sequence[tuple[str, str]]) -> DataFrame:
    """Tagged ``(*keys, category, n)`` rows to one zero-filled row per key.

    ``categories`` lists ``(tag, output column)`` pairs.
    """
    return tagged.groupBy(*keys).agg(
        *[
            F.sum(F.when(F.col("category") == F.lit(tag), F.col("n")).otherwise(F.lit(0))).cast("long").alias(col)
            for tag, col in categories
        ]
    )


def monthly_tagged_events(members: DataFrame, rng: DateRange) -> DataFrame:
    """Monthly sign-up and loss counts as tagged long rows: ``yr, mth, tier, n, category``."""
    new = monthly_new_users(members, rng).withColumn("category", F.lit("new"))
    return new.unionByName(monthly_lost_users(members, rng).withColumn("category", F.lit("lost")))


MONTHLY_CATEGORIES = (("new", "total_users_new_in_range"), ("lost", "total_users_lost_in_range"))


def monthly_lifecycle(members: DataFrame, rng: DateRange) -> DataFrame:
    """Monthly sign-ups and losses in range as zero-filled columns, with their net.

    One pass over the members: each member contributes its creation and its
    deletion as two tagged events, and one aggregate counts both tags per
    month and label. Only members created or deleted in range are read.
    """
    created, deleted = F.col("created_at"), F.col("deleted_at")
    events = F.array(
        F.struct(created.alias("at"), F.lit("new").alias("category")),
        F.struct(deleted.alias("at"), F.lit("lost").alias("category")),
    )
    at, category = F.col("at"), F.col("category")
    tagged = (
        members.where(rng.contains(created) | rng.contains(deleted))
        .select("tier", F.inline(events))
        .where(rng.contains(at))
    )
    wide = tagged.groupBy(F.year(at).cast("int").alias("yr"), F.month(at).cast("int").alias("mth"), "tier").agg(
        F.count_if(category == F.lit("new")).alias("total_users_new_in_range"),
        F.count_if(category == F.lit("lost")).alias("total_users_lost_in_range"),
    )
    return wide.withColumn(
        "total_net_new_in_range", F.col("total_users_new_in_range") - F.col("total_users_lost_in_range")
    )

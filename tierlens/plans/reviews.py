"""Reviews for customer success: plan usage per account, restated months and sign-up cohorts.

Facts, ranges and labels are those of the reports, restricted to the nine
report labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlens.functions.rounding import ratio_half_up
from tierlens.functions.tiers import REPORT_TIERS, tier_label
from tierlens.functions.time import DateRange
from tierlens.operators.activity import account_activity, month_buckets
from tierlens.operators.attribution import static_contracts
from tierlens.operators.lifecycle import live_accounts, tier_membership
from tierlens.operators.quantiles import tier_quartiles
from tierlens.session import shared_root
from tierlens.sources.tables import Tables


EARLIEST = "1000-01-01"  # before any publication


def _reported() -> Column:
    return F.col("tier").isin(*REPORT_TIERS)


def account_usage_review(tables: Tables, rng: DateRange) -> DataFrame:
    """Live accounts per label, to find idle customers and those who outgrow their plan.

    ``account_id, tier, publication_count, last_online_at, upper_bound, usage``:
    usage is ``idle`` without a fact in range, ``heavy`` above the label's
    Tukey fence over all publishing accounts, deleted ones included, else
    ``normal``. Repeated contract rows multiply facts but not result rows.
    """
    shared_root(tables.publications.sparkSession)
    ts = F.col("first_online_at")
    per_group = (
        tables.publications.where(F.col("group_id").isNotNull() & rng.contains(ts))
        .groupBy("group_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max(ts).alias("last"))
    )
    activity = (
        per_group.join(static_contracts(tables), "group_id")
        .groupBy(tier_label("raw_tier").alias("tier"), "account_id")
        .agg(F.sum("n").alias("publication_count"), F.max("last").alias("last_online_at"))
        .checkpoint()  # fences and counts both read it, publications are scanned once
    )
    fences = tier_quartiles(activity).select("tier", "upper_bound")
    live = tier_membership(tables).transform(live_accounts).where(_reported()).select("account_id", "tier").distinct()
    count = F.coalesce("publication_count", F.lit(0))
    return live.join(activity, ["account_id", "tier"], "left").join(fences, "tier", "left").select(
        "account_id",
        "tier",
        count.alias("publication_count"),
        "last_online_at",
        "upper_bound",
        F.when(count == 0, "idle").when(count > F.col("upper_bound"), "heavy").otherwise("normal").alias("usage"),
    )


def monthly_restatement(tables: Tables, rng: DateRange) -> DataFrame:
    """How far each month's counts moved after it closed, by late or corrected publications.

    A publication's current version is its last one; its version at a month's
    close is the last that arrived before the next month began. So a version
    counts at its own month's close if it arrived in time and the next version
    did not. A copy is followed by itself and never counts twice.

    ``yr, mth, tier, publications_at_close, publications_now, added, removed``,
    where ``added`` and ``removed`` sum the differences of single publications.
    """
    ts, close = F.col("first_online_at"), F.add_months(F.trunc("first_online_at", "month"), 1).cast("timestamp_ntz")
    following = F.lead("updated_at").over(Window.partitionBy("id").orderBy("updated_at"))
    versions = tables.publications.select("id", "group_id", "first_online_at", "updated_at", following.alias("following"))
    states = versions.where(F.col("group_id").isNotNull() & rng.contains(ts)).select(
        "id",
        "group_id",
        *[e.alias(b) for b, e in month_buckets()],
        ((F.col("updated_at") < close) & (F.col("following").isNull() | (F.col("following") >= close))).cast("long").alias("then"),
        F.col("following").isNull().cast("long").alias("now"),
    )
    sums = [F.sum("then").alias("then"), F.sum("now").alias("now")]
    # only publications that moved are followed one by one, the others are counted per group
    moved = F.when(F.col("then") != F.col("now"), F.col("id")).alias("moved_id")
    per_group = states.where("then + now > 0").groupBy("group_id", "yr", "mth", moved).agg(*sums)
    facts = per_group.join(static_contracts(tables), "group_id").withColumn("tier", tier_label("raw_tier")).where(_reported())
    change = F.col("now") - F.col("then")
    return facts.groupBy("yr", "mth", "tier", "moved_id").agg(*sums).groupBy("yr", "mth", "tier").agg(
        F.sum("then").alias("publications_at_close"),
        F.sum("now").alias("publications_now"),
        F.sum(F.greatest(change, F.lit(0))).alias("added"),
        F.sum(F.greatest(-change, F.lit(0))).alias("removed"),
    )


def _month_number(ts: Column | str) -> Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def signup_cohort_retention(tables: Tables, rng: DateRange) -> DataFrame:
    """How many of each month's new accounts are still live and still publishing later.

    One row per sign-up month, label and month since, up to the last month of
    the range. An account is live in a month unless it was deleted before the
    month's end, and active if it has a fact under the label in that month.
    Accounts are counted by the month they left, never repeated per month.
    """
    keys = ["signup", "tier"]
    cohort = (
        tier_membership(tables).where(rng.contains("created_at") & _reported())
        .select("account_id", "tier", _month_number("created_at").alias("signup"), _month_number("deleted_at").alias("deletion"))
        .distinct()
    )
    active = account_activity(tables, rng, month_buckets()).select("account_id", "tier", (F.col("yr") * 12 + F.col("mth") - 1).alias("month"))
    left = cohort.where("deletion is not null").select(*keys, F.greatest(F.col("deletion") - F.col("signup"), F.lit(0)).alias("since"), F.lit(1).alias("lost"), F.lit(0).alias("active"))
    seen = cohort.join(active, ["account_id", "tier"]).select(*keys, (F.col("month") - F.col("signup")).alias("since"), F.lit(0).alias("lost"), F.lit(1).alias("active"))
    events = left.unionByName(seen).groupBy(*keys, "since").agg(F.sum("lost").alias("lost"), F.sum("active").alias("active"))

    last = rng.end.year * 12 + rng.end.month - 1
    spine = cohort.groupBy(*keys).agg(F.count(F.lit(1)).alias("cohort_users")).withColumn("since", F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("signup"))))
    lost = F.sum(F.coalesce("lost", F.lit(0))).over(Window.partitionBy(*keys).orderBy("since"))
    rows = spine.join(events, [*keys, "since"], "left").select(
        *keys, "since", "cohort_users", (F.col("cohort_users") - lost).alias("live_users"), F.coalesce("active", F.lit(0)).cast("long").alias("active_users")
    )
    return rows.select(
        F.floor(F.col("signup") / 12).cast("int").alias("cohort_yr"),
        (F.col("signup") % 12 + 1).cast("int").alias("cohort_mth"),
        "tier",
        F.col("since").cast("int").alias("months_since_signup"),
        "cohort_users",
        "live_users",
        "active_users",
        ratio_half_up("live_users", "cohort_users").alias("perc_live_users"),
        ratio_half_up("active_users", "cohort_users").alias("perc_active_users"),
    )


def active_user_flow(tables: Tables, rng: DateRange) -> DataFrame:
    """Why the number of publishing accounts changed from month to month, per label.

    One row per month of the range and label with any fact up to its end. Active
    accounts published for the first time under the label, stayed from the month
    before or came back after a pause; ``stopped_users`` were active in the month
    before only. Facts before the range count as history.
    """
    history = account_activity(tables, DateRange.of(EARLIEST, rng.end), month_buckets()).where(_reported())
    own = Window.partitionBy("tier", "account_id").orderBy("month")
    active = history.select("tier", "account_id", (F.col("yr") * 12 + F.col("mth") - 1).alias("month"))
    active = active.select("tier", "month", F.lag("month").over(own).alias("before"), F.lead("month").over(own).alias("after"))
    change = {
        "active_users": F.lit(True),
        "first_time_users": F.col("before").isNull(),
        "retained_users": F.col("before") == F.col("month") - 1,
        "returned_users": F.col("before") < F.col("month") - 1,
        "leaving": F.col("after").isNull() | (F.col("after") > F.col("month") + 1),
    }
    counts = active.groupBy("tier", "month").agg(*(F.count_if(c).alias(name) for name, c in change.items()))
    # who leaves after a month is missed in the next one
    flow = counts.drop("leaving").withColumn("stopped_users", F.lit(0).cast("long")).unionByName(
        counts.select("tier", (F.col("month") + 1).alias("month"), F.col("leaving").alias("stopped_users")), allowMissingColumns=True
    )
    first, last = (d.year * 12 + d.month - 1 for d in (rng.start, rng.end))
    spine = counts.select("tier").distinct().withColumn("month", F.explode(F.sequence(F.lit(first), F.lit(last))))
    names = [*list(change)[:4], "stopped_users"]
    rows = spine.join(flow, ["tier", "month"], "left").groupBy("tier", "month").agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in names))
    return rows.select(F.floor(F.col("month") / 12).cast("int").alias("yr"), (F.col("month") % 12 + 1).cast("int").alias("mth"), "tier", *names)

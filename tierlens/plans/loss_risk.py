"""How likely each live account is to leave soon, learnt from earlier losses.

The period to predict is laid over the past several times, end to end. At the
start of each earlier period the accounts then live are described by what was
known then, and their losses within the period teach a logistic regression.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.functions.tiers import REPORT_TIERS, tier_label
from tierlens.functions.time import DateRange
from tierlens.session import shared_root
from tierlens.sources.tables import Tables

QUARTER_DAYS = 91
TIER_FEATURES = [f"tier_{i}" for i in range(len(REPORT_TIERS))]
FEATURES = ["quarters", "signup_unknown", "recent", "earlier", *TIER_FEATURES]


def _level(count: Column) -> Column:
    """Size class of a count: 0, 1, 2-3, 4-7, ..."""
    return F.ceil(F.log2(count + 1)).cast("int")


def _first_instant(day: dt.date) -> Column:
    return F.lit(day).cast("timestamp_ntz")


def _publishing(tables: Tables, starts: list[dt.date], days: int) -> DataFrame:
    """Publications per account in the period before each start and in the one before that, as known at the start."""
    online, arrived = F.col("first_online_at"), F.col("updated_at")
    counts = []
    for i, start in enumerate(starts):
        at, before, long_before = (_first_instant(start - dt.timedelta(days=days * k)) for k in range(3))
        counts.append(F.count_if((arrived < at) & (online >= before) & (online < at)).alias(f"recent_{i}"))
        counts.append(F.count_if((arrived < at) & (online >= long_before) & (online < before)).alias(f"earlier_{i}"))
    oldest = _first_instant(starts[-1] - dt.timedelta(days=2 * days))
    known = (arrived < _first_instant(starts[0])) & (online >= oldest) & (online < _first_instant(starts[0]))
    per_group = tables.publications.where(F.col("group_id").isNotNull() & known).groupBy("group_id").agg(*counts)
    groups = tables.groups.where("account_id is not null").select(F.col("id").alias("group_id"), F.col("account_id").alias("id"))
    names = [c for c in per_group.columns if c != "group_id"]
    return per_group.join(groups, "group_id").groupBy("id").agg(*(F.sum(c).alias(c) for c in names))


def account_snapshots(tables: Tables, rng: DateRange, periods: int) -> DataFrame:
    """Accounts live at the start of ``rng`` and of the ``periods`` periods of its length before it.

    ``account_id, period, lost`` and :data:`FEATURES`; period 0 is ``rng`` itself.
    """
    days = (rng.end - rng.start).days
    starts = [rng.start - dt.timedelta(days=days * k) for k in range(periods + 1)]
    has_tier = [F.max((tier_label("tier") == t).cast("int")).alias(f) for t, f in zip(REPORT_TIERS, TIER_FEATURES)]
    tiers = tables.contracts.where("account_id is not null").groupBy(F.col("account_id").alias("id")).agg(*has_tier)
    accounts = tables.accounts.join(tiers, "id", "left").join(_publishing(tables, starts, days), "id", "left")

    created, deleted = F.col("created_at"), F.col("deleted_at")
    snapshots = []
    for i, start in enumerate(starts):
        at = _first_instant(start)
        # earlier periods end where the next begins, so none looks past the start of rng
        leaves = rng.contains(deleted) if i == 0 else (deleted >= at) & (deleted < _first_instant(starts[i - 1]))
        snapshots.append(
            F.struct(
                F.lit(i).alias("period"),
                ((created.isNull() | (created < at)) & (deleted.isNull() | (deleted >= at))).alias("live"),
                F.coalesce(leaves, F.lit(False)).alias("lost"),
                F.coalesce(F.floor(F.date_diff(F.lit(start), F.to_date(created)) / QUARTER_DAYS), F.lit(0)).cast("int").alias("quarters"),
                _level(F.coalesce(f"recent_{i}", F.lit(0))).alias("recent"),
                _level(F.coalesce(f"earlier_{i}", F.lit(0))).alias("earlier"),
            )
        )
    rows = accounts.select(
        F.col("id").alias("account_id"),
        created.isNull().cast("int").alias("signup_unknown"),
        *(F.coalesce(f, F.lit(0)).alias(f) for f in TIER_FEATURES),
        F.inline(F.array(*snapshots)),
    )
    return rows.where("live").select("account_id", "period", "lost", *FEATURES)


def _training_cells(snapshots: DataFrame) -> DataFrame:
    """Earlier accounts, counted per combination of features and outcome.

    Features are few and coarse, so there are some thousand combinations however
    many accounts there are. One made-up account, half lost and half kept, lets
    the model answer if history holds no loss or no account at all. The order is
    fixed, so equal tables give equal models.
    """
    cells = snapshots.where("period > 0").groupBy("lost", *FEATURES).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    zeros = [F.lit(0).alias(f) for f in FEATURES]
    made_up = snapshots.sparkSession.range(2).select((F.col("id") == 1).alias("lost"), *zeros, F.lit(0.5).alias("weight"))
    return cells.unionByName(made_up).repartition(1).sortWithinPartitions("lost", *FEATURES, "weight")


def account_loss_risk(tables: Tables, rng: DateRange, periods: int = 4) -> DataFrame:
    """Every account live at the start of ``rng`` with its risk of leaving within it: ``account_id, risk, lost``.

    ``risk`` rests on what was known at the start: time since sign-up, tiers, and
    publications of the two periods before. ``lost`` says what happened.
    """
    shared_root(tables.accounts.sparkSession)
    snapshots = account_snapshots(tables, rng, periods).checkpoint()  # read to learn and to score
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    learner = LogisticRegression(labelCol="label", weightCol="weight", regParam=0.001, maxIter=100)
    cells = _training_cells(snapshots).withColumn("label", F.col("lost").cast("double"))
    model = learner.fit(vectors.transform(cells))
    scored = model.transform(vectors.transform(snapshots.where("period = 0")))
    return scored.select("account_id", vector_to_array("probability")[1].alias("risk"), "lost")

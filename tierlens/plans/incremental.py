"""An all-time daily count table kept current batch by batch.

Publications are taken in batches of ascending ``updated_at`` (their arrival
time). Each batch's per-(day, code) fact counts are added to the previous
table version, written as a new version folder, and then committed with the
batch's highest ``updated_at``. A commit record is written only after its
version is complete, so a stop at any point leaves the last committed version
intact; the next run reads the last commit and continues with the rows that
arrived after its high-water mark. Groups, contracts and accounts are treated
as unchanging.

Batch bounds are approximate quantiles of the remaining ``updated_at``
values, so batches have similar sizes, and every row with a given
``updated_at`` falls into exactly one batch. The count table has one row per
day and code, so rewriting it per batch is cheap.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlens.functions.tiers import tier_code
from tierlens.functions.time import AllTime, day_bucket, ntz_literal
from tierlens.operators.attribution import contract_activity
from tierlens.sources.tables import Tables

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("high_water", T.StringType()),
        T.StructField("version", T.StringType()),
    ]
)

COUNTS_SCHEMA = "timestamp DATE, tier INT, publication_count BIGINT"


@dataclass(frozen=True)
class Commit:
    batch: int
    high_water: dt.datetime | None
    version: str | None


def _commits_dir(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/commits"


def _versions_dir(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/counts"


def last_commit(spark: SparkSession, state_dir: str) -> Commit:
    """The last committed batch, or batch 0 with no high-water mark."""
    path = _commits_dir(state_dir)
    try:
        rows = spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").json(path).orderBy(F.desc("batch")).limit(1).collect()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return Commit(0, None, None)
        raise
    if not rows:
        return Commit(0, None, None)
    r = rows[0]
    return Commit(int(r["batch"]), dt.datetime.fromisoformat(r["high_water"]), r["version"])


def daily_counts_of(tables: Tables) -> DataFrame:
    """All-time facts per day and code of the given publications."""
    act = contract_activity(tables, {"publication_count": AllTime()}, (("timestamp", day_bucket("first_online_at")),))
    return act.groupBy("timestamp", tier_code("raw_tier").alias("tier")).agg(
        F.sum("publication_count").cast("long").alias("publication_count")
    )


def current_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The committed daily count table (empty before the first commit)."""
    c = last_commit(spark, state_dir)
    if c.version is None:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.parquet(c.version)


def _batch_bounds(pending: DataFrame, batches: int) -> list[dt.datetime]:
    probs = [i / batches for i in range(1, batches)] + [1.0]
    row = pending.agg(F.percentile_approx("updated_at", probs, 10000).alias("b")).collect()[0]
    bounds = row["b"] or []
    out: list[dt.datetime] = []
    for b in bounds:
        if b is not None and (not out or b > out[-1]):
            out.append(b)
    return out


def update_daily_counts(
    spark: SparkSession,
    tables: Tables,
    state_dir: str,
    batches: int = 8,
    max_batches: int | None = None,
) -> DataFrame:
    """Process the publications that arrived after the last commit; return the table.

    ``batches`` sets how many batches the pending rows are cut into;
    ``max_batches`` stops after that many committed batches, as a stop
    would. Calling again resumes after the last commit.
    """
    commit = last_commit(spark, state_dir)
    pubs = tables.publications
    pending = pubs if commit.high_water is None else pubs.where(F.col("updated_at") > ntz_literal(commit.high_water))
    bounds = _batch_bounds(pending, batches)
    done = 0
    lower = commit.high_water
    for bound in bounds:
        if max_batches is not None and done >= max_batches:
            break
        cond = F.col("updated_at") <= ntz_literal(bound)
        if lower is not None:
            cond = cond & (F.col("updated_at") > ntz_literal(lower))
        batch_tables = replace(tables, publications=pubs.where(cond))
        new = daily_counts_of(batch_tables)
        previous = current_counts(spark, state_dir)
        merged = (
            previous.unionByName(new)
            .groupBy("timestamp", "tier")
            .agg(F.sum("publication_count").cast("long").alias("publication_count"))
        )
        batch_no = commit.batch + 1
        version = f"{_versions_dir(state_dir)}/v{batch_no:06d}-{uuid.uuid4().hex}"
        merged.write.parquet(version)
        record = spark.createDataFrame([(batch_no, bound.isoformat(sep=" "), version)], COMMIT_SCHEMA)
        record.coalesce(1).write.json(f"{_commits_dir(state_dir)}/c{batch_no:06d}-{uuid.uuid4().hex}")
        commit = Commit(batch_no, bound, version)
        lower = bound
        done += 1
    return current_counts(spark, state_dir)

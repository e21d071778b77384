"""Running activity counts over a stream of publication rows.

Publications arrive as files in a landing folder, in arrival order. Each
micro-batch is counted like a small publications table: per group first, so
the busiest group is a few rows before it meets its contracts. The counts are
added to the table that the batch before left and written as a new folder, so
a reader needs the newest folder only, and older ones can be deleted.

Progress lives in the query's checkpoint folder. A batch replayed after a
failure starts from the same earlier folder and writes the same rows again,
in a folder of its own, of which the last one counts.

Counts with very many keys, such as those per account, are kept in buckets of
keys. A batch then reads and writes only the buckets it touches, and the newest
folder of each bucket counts. What a batch counted itself is first written under
``_own_counts``; those folders can be deleted once their batch is done.

With a lateness allowance, a day closes that many days after it ends. Only
arrival times move time, and whether a row is too late depends on the row
alone, so results don't depend on how rows were cut into batches.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierlens.functions.time import ntz_literal
from tierlens.sources.tables import Tables, conform, declared_schema

COUNT = "publication_count"
OWN_COUNTS = "_own_counts"  # Spark's readers pass over names that begin with an underscore


def publication_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Publications rows read as a stream from Parquet files in ``landing_dir``."""
    stream = (
        spark.readStream.schema(declared_schema("publications"))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    return conform(stream, "publications")


def _closing_time(day: Column | str, lateness_days: int) -> Column:
    return F.date_add(F.to_date(day), 1 + lateness_days).cast("timestamp_ntz")


def _written_by(spark: SparkSession, sink_dir: str, batch_id: int) -> DataFrame:
    """What the last complete run of a batch wrote."""
    rows = spark.read.parquet(f"{sink_dir}/batch_id={batch_id}")
    return rows.where(F.col("run") == F.lit(rows.agg(F.max("run")).first()[0])).drop("run")


def with_batch(tables: Tables, publications: DataFrame) -> Tables:
    """The tables with a batch as their publications, to be joined by sorting.

    A broadcast would take the other tables through Spark's driver in every batch.
    """
    return Tables(
        tables.accounts.hint("merge"), tables.contracts.hint("merge"), tables.groups.hint("merge"), publications.hint("merge")
    )


def _batch_writer(counts: Callable[[Tables], DataFrame], tables: Tables, sink_dir: str, lateness_days: int | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        in_time = batch if lateness_days is None else batch.where(F.col("updated_at") < _closing_time("first_online_at", lateness_days))
        total = counts(with_batch(tables, in_time))
        if batch_id > 0:
            before = _written_by(batch.sparkSession, sink_dir, batch_id - 1)
            if lateness_days is not None:
                before = before.where("not closed").drop("closed")
            keys = [c for c in total.columns if c != COUNT]
            total = total.unionByName(before).groupBy(*keys).agg(F.sum(COUNT).alias(COUNT))
        if lateness_days is not None:
            now = batch.agg(F.max("updated_at")).first()[0]
            closed = F.lit(False) if now is None else _closing_time("timestamp", lateness_days) <= ntz_literal(now)
            total = total.withColumn("closed", closed)
        total.write.parquet(f"{sink_dir}/batch_id={batch_id}/run={time.time_ns()}")

    return write


def _newest_buckets(spark: SparkSession, sink_dir: str, before: int | None = None) -> DataFrame:
    """The newest counts of every bucket, or those that stood before the batch ``before``."""
    rows = spark.read.parquet(sink_dir)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    # folder names only, and one row per bucket
    newest = rows.select("bucket", "batch_id", "run").distinct().groupBy("bucket").agg(F.max(F.struct("batch_id", "run")).alias("at")).collect()
    wanted = [f"(bucket = {r['bucket']} and batch_id = {r['at']['batch_id']} and run = {r['at']['run']})" for r in newest]
    return rows.where(" or ".join(wanted) or "false").drop("batch_id", "run")


def _bucket_writer(counts: Callable[[Tables], DataFrame], tables: Tables, sink_dir: str, key: str, buckets: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run = f"batch_id={batch_id}/run={time.time_ns()}"
        # written, not cached: a cached plan keeps every shuffle partition as a task, however small
        own = f"{sink_dir}/{OWN_COUNTS}/{run}"
        counts(with_batch(tables, batch)).withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")).write.parquet(own)
        total = spark.read.parquet(own)
        touched = [r["bucket"] for r in total.select("bucket").distinct().collect()]
        if batch_id > 0 and touched:
            before = _newest_buckets(spark, sink_dir, batch_id).where(F.col("bucket").isin(touched))
            keys = [c for c in total.columns if c != COUNT]
            new = total.unionByName(before).groupBy(*keys).agg(F.sum(COUNT).alias(COUNT))
        else:
            new = total
        if touched:
            new.repartition("bucket").write.partitionBy("bucket").parquet(f"{sink_dir}/{run}")
        elif batch_id == 0:
            total.drop("bucket").coalesce(1).write.parquet(f"{sink_dir}/{run}/bucket=-1")  # no rows, but their columns

    return write


def run_stream(
    stream: DataFrame,
    counts: Callable[[Tables], DataFrame],
    tables: Tables,
    sink_dir: str,
    checkpoint_dir: str,
    lateness_days: int | None = None,
    available_now: bool = True,
    bucket_key: str | None = None,
    buckets: int = 64,
) -> StreamingQuery:
    """Keep ``counts`` of all publications that arrived current under ``sink_dir``.

    ``counts`` turns tables into keys and a ``publication_count`` that may be
    summed over parts of the publications. With ``lateness_days`` its keys
    include the day as ``timestamp``; each day is published, marked ``closed``,
    by the batch that closes it, and rows arriving later are dropped. With
    ``bucket_key``, one of the keys, counts are kept in ``buckets`` and read with
    :func:`bucketed_table`; it can't be combined with a lateness allowance.

    With ``available_now`` the query processes everything already landed, in
    as many micro-batches as the source allows, and then stops.
    """
    if bucket_key is None:
        write = _batch_writer(counts, tables, sink_dir, lateness_days)
    elif lateness_days is None:
        write = _bucket_writer(counts, tables, sink_dir, bucket_key, buckets)
    else:
        raise ValueError("counts in buckets don't close")
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _newest_batch(rows: DataFrame) -> Column:
    return F.col("batch_id") == F.lit(rows.agg(F.max("batch_id")).first()[0])


def current_table(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The counts as of the newest batch with any."""
    newest = spark.read.parquet(sink_dir).agg(F.max("batch_id")).first()[0]
    return _written_by(spark, sink_dir, newest or 0)


def bucketed_table(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The counts as of the newest batch, kept in buckets."""
    return _newest_buckets(spark, sink_dir).drop("bucket")


def closed_days(spark: SparkSession, sink_dir: str, ended: bool = False) -> DataFrame:
    """Final counts of the days that have closed: ``timestamp, tier, publication_count``.

    Once the stream has ``ended``, the days still open close with what has arrived.
    """
    rows = spark.read.parquet(sink_dir)
    final = F.col("closed") | _newest_batch(rows) if ended else F.col("closed")
    return rows.where(final).drop("run").distinct().groupBy("timestamp", "tier").agg(F.sum(COUNT).alias(COUNT))

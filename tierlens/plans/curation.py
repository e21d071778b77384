"""A clean table of publications for reports, and a quarantine for those that can't be used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.functions.tiers import tier_label
from tierlens.operators.versions import PUBLICATION_COLUMNS, latest_versions
from tierlens.sources.sinks import write_parquet
from tierlens.sources.tables import Tables

CURATED_SCHEMA = (
    "id BIGINT, group_id BIGINT, name STRING, created_at TIMESTAMP_NTZ, first_online_at TIMESTAMP_NTZ,"
    " updated_at TIMESTAMP_NTZ, account_id BIGINT, tiers ARRAY<STRING>, reason STRING"
)


def group_owners(tables: Tables) -> DataFrame:
    """Every group once, with its account's labels: ``group_id, account_id, tiers, account_exists``.

    Should a group be stored under several accounts, the smallest counts.
    """
    groups = tables.groups.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("group_id")).agg(F.min("account_id").alias("account_id"))
    tiers = (
        tables.contracts.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.array_sort(F.collect_set(tier_label("tier"))).alias("tiers"))
    )
    accounts = tables.accounts.where(F.col("id").isNotNull()).select(F.col("id").alias("account_id")).distinct()
    return (
        groups.join(accounts.withColumn("account_exists", F.lit(True)), "account_id", "left")
        .join(tiers, "account_id", "left")
        .select("group_id", "account_id", "tiers", F.coalesce("account_exists", F.lit(False)).alias("account_exists"))
    )


def curated_publications(tables: Tables) -> DataFrame:
    """The current version of every publication with its account, labels and fault.

    ``reason`` is the first fault that applies, null for a usable publication:
    ``group_missing``, ``account_missing``, ``contract_missing`` or
    ``online_before_created``. A publication that never went online can be usable.
    """
    # Publications meet their groups first and are then dealt out by id, so the busiest group's
    # rows are never sorted in one task. Hashing the groups spares the sort before the join.
    owners = group_owners(tables).hint("shuffle_hash")
    owned = tables.publications.select(*PUBLICATION_COLUMNS).join(owners, "group_id", "left")
    current = latest_versions(owned.select(*PUBLICATION_COLUMNS, "account_id", "tiers", "account_exists"))
    reason = (
        F.when(F.col("account_exists").isNull(), "group_missing")
        .when(~F.col("account_exists"), "account_missing")
        .when(F.col("tiers").isNull(), "contract_missing")
        .when(F.col("first_online_at") < F.col("created_at"), "online_before_created")
    )
    tiers = F.coalesce("tiers", F.array().cast("array<string>"))
    return current.select(*PUBLICATION_COLUMNS, "account_id", tiers.alias("tiers"), reason.alias("reason"))


def clean_path(path: str) -> str:
    return f"{path}/quarantined=false"


def quarantine_path(path: str) -> str:
    return f"{path}/quarantined=true"


def write_curated(tables: Tables, path: str) -> DataFrame:
    """Write the clean table and the quarantine under the new folder ``path``, check them, and return both.

    One job writes both tables, each to its own folder (:func:`clean_path`,
    :func:`quarantine_path`), so publications are read and joined once. A table
    without rows has no folder. The same input gives the same tables.
    """
    spark = tables.publications.sparkSession
    rows = curated_publications(tables).withColumn("quarantined", F.col("reason").isNotNull())
    write_parquet(rows, path, partition_by=["quarantined"])
    written = read_curated(spark, path)
    misplaced = count_misplaced(tables.publications, written)
    if misplaced:
        raise RuntimeError(f"{misplaced} publications are not in exactly one of the tables under {path}")
    return written


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """Both tables under ``path`` as one."""
    return spark.read.schema(f"{CURATED_SCHEMA}, quarantined BOOLEAN").parquet(path).drop("quarantined")


def count_misplaced(publications: DataFrame, written: DataFrame) -> int:
    """Publication ids that ``written`` lacks, repeats or made up."""
    stored = publications.select("id", F.lit(1).alias("stored"), F.lit(0).alias("written"))
    both = stored.unionByName(written.select("id", F.lit(0).alias("stored"), F.lit(1).alias("written")))
    per_id = both.groupBy("id").agg(F.max("stored").alias("stored"), F.sum("written").alias("written"))
    return per_id.where("stored <> 1 or written <> 1").count()

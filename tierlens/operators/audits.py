"""Data-quality audits of the attribution joins and the tier domain.

The reports silently drop rows with null or dangling keys and multiply counts
by repeated contract rows; these audits make both visible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.functions.tiers import FORECAST_CODES, REPORT_TIERS, tier_code, tier_label
from tierlens.sources.tables import Tables

# Audit checks in report order: (check, table it counts rows of).
CHECKS = (
    ("publication_group_null", "publications"),
    ("publication_group_missing", "publications"),
    ("group_account_null", "publication_groups"),
    ("group_account_missing", "publication_groups"),
    ("contract_account_null", "contracts"),
    ("contract_account_missing", "contracts"),
    ("account_without_contract", "accounts"),
    ("publication_unattributed", "publications"),
)


def _check_rows(values: dict) -> Column:
    """``check, table_name, rows`` structs for the named checks, in report order."""
    return F.array(
        *[
            F.struct(
                F.lit(check).alias("check"),
                F.lit(table).alias("table_name"),
                F.coalesce(values[check], F.lit(0)).cast("long").alias("rows"),
            )
            for check, table in CHECKS
            if check in values
        ]
    )


def dangling_key_audit(tables: Tables) -> DataFrame:
    """One row per check: ``check, table_name, rows`` failing it (copies counted).

    Each table is read once per role. Publications are counted per
    ``group_id`` first (the busiest group collapses map-side), then one full
    outer join with the per-group key status gives every publication and
    group check in a single aggregate. Accounts carry two flags (exists, has
    a contract) that serve the group checks and the account check; contract
    rows are checked against account existence in a second aggregate.
    """
    account_id = F.col("account_id")
    accounts = tables.accounts.select(F.col("id").alias("account_id"), F.lit(True).alias("_exists"))
    contracts = tables.contracts.select("account_id")
    contract_accounts = contracts.where(account_id.isNotNull()).distinct().withColumn("_has_contract", F.lit(True))
    flags = accounts.join(contract_accounts, "account_id", "left")

    status = (
        tables.groups.select(F.col("id").alias("group_id"), "account_id")
        .join(flags, "account_id", "left")
        .select(
            "group_id",
            account_id.isNull().alias("_account_null"),
            F.coalesce(F.col("_exists"), F.lit(False)).alias("_account_exists"),
            F.coalesce(F.col("_has_contract"), F.lit(False)).alias("_attributable"),
            F.lit(True).alias("_group"),
        )
    )
    per_group = tables.publications.groupBy("group_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_group.join(status, "group_id", "full_outer")
    n, is_group, gid = F.col("_n"), F.col("_group").isNotNull(), F.col("group_id")
    pubs_and_groups = joined.agg(
        F.sum(F.when(gid.isNull(), n)).alias("publication_group_null"),
        F.sum(F.when(gid.isNotNull() & ~is_group, n)).alias("publication_group_missing"),
        F.count_if(is_group & F.col("_account_null")).alias("group_account_null"),
        F.count_if(is_group & ~F.col("_account_null") & ~F.col("_account_exists")).alias("group_account_missing"),
        F.sum(F.when(~F.coalesce(F.col("_attributable"), F.lit(False)), n)).alias("publication_unattributed"),
    )
    account_rows = flags.agg(F.count_if(F.col("_has_contract").isNull()).alias("account_without_contract"))
    contract_rows = contracts.join(accounts, "account_id", "left").agg(
        F.count_if(account_id.isNull()).alias("contract_account_null"),
        F.count_if(account_id.isNotNull() & F.col("_exists").isNull()).alias("contract_account_missing"),
    )
    parts = [pubs_and_groups, contract_rows, account_rows]
    out = None
    for part in parts:
        rows = part.select(F.inline(_check_rows({c: F.col(c) for c in part.columns})))
        out = rows if out is None else out.unionByName(rows)
    return out


def contract_anomaly_audit(contracts: DataFrame) -> DataFrame:
    """Accounts with two or more contract rows: ``account_id, contract_rows, distinct_tiers, duplicate_rows``.

    A null tier counts as one distinct value; tiers compare exactly.
    """
    c = contracts.where(F.col("account_id").isNotNull())
    agg = c.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("contract_rows"),
        (F.count_distinct("tier") + F.max(F.col("tier").isNull().cast("int"))).cast("long").alias("distinct_tiers"),
    )
    return agg.where(F.col("contract_rows") >= 2).withColumn(
        "duplicate_rows", F.col("contract_rows") - F.col("distinct_tiers")
    )


def tier_domain_mapping(contracts: DataFrame) -> DataFrame:
    """Every distinct raw tier with its label, code, listing and volume."""
    agg = contracts.groupBy(F.col("tier").alias("raw_tier")).agg(
        F.count(F.lit(1)).alias("contract_rows"),
        F.count_distinct("account_id").alias("accounts"),
    )
    code = tier_code("raw_tier")
    label = tier_label("raw_tier")
    return agg.select(
        "raw_tier",
        label.alias("tier"),
        code.alias("code"),
        label.isin(list(REPORT_TIERS)).alias("listed"),
        F.coalesce(code.isin(list(FORECAST_CODES)), F.lit(False)).alias("forecast"),
        "contract_rows",
        "accounts",
    )

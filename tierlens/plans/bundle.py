"""Writing the overview and breakdown reports as CSV files.

Both reports come from one snapshot: the members, the monthly per-account
activity and the row-window keys are computed in one pass and written as
reliable checkpoints to the shared checkpoint folder, and both reports are
derived from those. An executor lost afterwards recomputes from the
checkpoint, never from a later state of the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.functions.tiers import REPORT_TIERS, resolve_tiers
from tierlens.functions.time import DateRange
from tierlens.operators.lifecycle import tier_membership
from tierlens.operators.shares import tier_selection
from tierlens.plans.reports import (
    DEFAULT_END,
    DEFAULT_SPINE,
    DEFAULT_START,
    monthly_activity,
    monthly_activity_metrics,
    monthly_frame,
    overview_frame,
)
from tierlens.session import shared_root
from tierlens.sources.sinks import write_csv
from tierlens.sources.tables import Tables


def report_names(tier: str, start, end) -> tuple[str, str]:
    """File names of the overview and breakdown reports for one choice."""
    rng = DateRange.of(start, end)
    suffix = f"{tier}_{rng.start.isoformat()}_{rng.end.isoformat()}.csv"
    return f"range_overview_report_{suffix}", f"range_breakdown_report_{suffix}"


def report_snapshot(tables: Tables, start=DEFAULT_START, end=DEFAULT_END, spine=DEFAULT_SPINE):
    """Overview and monthly rows for every label, from one checkpointed snapshot."""
    rng = DateRange.of(start, end)
    window = rng if spine is None else DateRange.of(*spine)
    shared_root(tables.accounts.sparkSession)
    members = tier_membership(tables).checkpoint(eager=True)
    monthly_act = monthly_activity(tables, rng, window).checkpoint(eager=True)
    overview_act = (
        monthly_act.where(F.col("publication_count") > 0)
        .groupBy("tier", "account_id")
        .agg(F.sum("publication_count").cast("long").alias("publication_count"))
    )
    overview = overview_frame(members, overview_act, rng)
    monthly = monthly_frame(members, monthly_activity_metrics(monthly_act), rng)
    return overview, monthly


def _overview_order():
    return (F.lower("tier"), F.col("tier"))


def _monthly_order():
    return (F.col("yr"), F.col("mth"), F.lower("tier"), F.col("tier"))


def _count_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", True).csv(path).agg(F.count(F.lit(1)).alias("rows"))


def report_bundle(
    spark: SparkSession,
    tables: Tables,
    out_dir: str,
    start=DEFAULT_START,
    end=DEFAULT_END,
    tier: str = "all",
    spine=DEFAULT_SPINE,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write both reports for one tier choice; returns ``report, path, rows`` read back."""
    overview, monthly = report_snapshot(tables, start, end, spine)
    tiers = resolve_tiers(tier)
    ov_name, br_name = report_names(tier, start, end)
    write_csv(tier_selection(overview, tiers), f"{out_dir}/{ov_name}", _overview_order(), mode)
    write_csv(tier_selection(monthly, tiers), f"{out_dir}/{br_name}", _monthly_order(), mode)
    return _count_lines(spark, f"{out_dir}/{ov_name}").select(
        F.lit("overview").alias("report"), F.lit(ov_name).alias("path"), "rows"
    ).unionByName(
        _count_lines(spark, f"{out_dir}/{br_name}").select(
            F.lit("breakdown").alias("report"), F.lit(br_name).alias("path"), "rows"
        )
    )


def report_bundle_per_tier(
    spark: SparkSession,
    tables: Tables,
    out_dir: str,
    start=DEFAULT_START,
    end=DEFAULT_END,
    tiers=REPORT_TIERS,
    spine=DEFAULT_SPINE,
    mode: str = "errorifexists",
) -> DataFrame:
    """The CSV pair once per label; ``tier, report, path, rows``.

    The all-label reports are computed once and checkpointed; each label's
    pair is a filter of them, which is exact because shares and averages are
    over all labels whatever the choice.
    """
    overview, monthly = report_snapshot(tables, start, end, spine)
    overview = overview.checkpoint(eager=True)
    monthly = monthly.checkpoint(eager=True)
    parts = []
    for tier in tiers:
        ov_name, br_name = report_names(tier, start, end)
        write_csv(tier_selection(overview, [tier]), f"{out_dir}/{ov_name}", _overview_order(), mode)
        write_csv(tier_selection(monthly, [tier]), f"{out_dir}/{br_name}", _monthly_order(), mode)
        for report, name in (("overview", ov_name), ("breakdown", br_name)):
            parts.append(
                _count_lines(spark, f"{out_dir}/{name}").select(
                    F.lit(tier).alias("tier"), F.lit(report).alias("report"), F.lit(name).alias("path"), "rows"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

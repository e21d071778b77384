"""Ready-to-run jobs: each reads the four tables under a folder and returns a DataFrame.

Every job takes ``(spark, root)``, where ``root`` holds ``accounts``,
``contracts``, ``publication_groups`` and ``publications`` as Parquet, and
runs one report or analysis with the standard parameters: the range
2021-01-01 to 2022-12-31, tier choice ``all`` and the monthly row window
2021-01-01 to 2022-12-31. Jobs that write output do so under a fresh folder
in the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.functions.tiers import REPORT_TIERS
from tierlens.functions.time import DateRange
from tierlens.operators import activity as act
from tierlens.operators import audits, lifecycle, quantiles, series, versions
from tierlens.operators.attribution import account_contracts, date_range_filter, publication_facts
from tierlens.operators.forecast import (
    HORIZON,
    SEASON,
    daily_group_series,
    fit_many_models,
    fixed_coefficient_forecast,
    forecast_rows,
)
from tierlens.operators.sarima import PARAM_NAMES
from tierlens.operators.shares import tier_selection, with_share
from tierlens.plans import bundle, curation, forecasting, incremental, loss_risk, reports, reviews
from tierlens.plans.reports import DEFAULT_END, DEFAULT_SPINE, DEFAULT_START
from tierlens.session import fresh_dir
from tierlens.sources.sinks import read_csv, write_csv, write_parquet
from tierlens.sources.tables import load_tables, read_table, table_scan
from tierlens.sources.tables import Tables
from tierlens.operators.versions import PUBLICATION_COLUMNS

RANGE = DateRange.of(DEFAULT_START, DEFAULT_END)
WINDOW = DateRange.of(*DEFAULT_SPINE)
NEXT_HALF_YEAR = DateRange.of("2022-07-01", DEFAULT_END)
LONG_SERIES = 37  # positions of a long group series: three seasons and a day


def _tables(spark: SparkSession, root: str) -> Tables:
    return load_tables(spark, root)


# -- scans and attribution -----------------------------------------------------


def table_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows read from each of the four tables."""
    return table_scan(_tables(spark, root))


def date_range_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """Publications rows whose event time lies in the range, all columns."""
    pubs = read_table(spark, root, "publications").select(*PUBLICATION_COLUMNS)
    return date_range_filter(pubs, RANGE)


def publication_attribution_job(spark: SparkSession, root: str) -> DataFrame:
    """Every in-range publication row with its group, account and tier, once per contract row."""
    return publication_facts(_tables(spark, root), RANGE)


def account_contract_join_job(spark: SparkSession, root: str) -> DataFrame:
    return account_contracts(_tables(spark, root))


def live_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.live_accounts(_tables(spark, root).accounts)


def lost_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.lost_accounts(_tables(spark, root).accounts)


# -- lifecycle -------------------------------------------------------------------


def tier_membership_job(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.tier_membership(_tables(spark, root))


def tier_lifecycle_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.lifecycle_counts(lifecycle.tier_membership(_tables(spark, root)), RANGE)


def monthly_new_users_job(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.monthly_new_users(lifecycle.tier_membership(_tables(spark, root)), RANGE)


def monthly_lost_users_job(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.monthly_lost_users(lifecycle.tier_membership(_tables(spark, root)), RANGE)


def lifecycle_union_job(spark: SparkSession, root: str) -> DataFrame:
    counts = lifecycle.lifecycle_counts(lifecycle.tier_membership(_tables(spark, root)), RANGE)
    return lifecycle.lifecycle_union(counts)


def category_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    """Tagged monthly sign-up and loss rows pivoted to one zero-filled row per month and label."""
    tagged = lifecycle.monthly_tagged_events(lifecycle.tier_membership(_tables(spark, root)), RANGE)
    wide = lifecycle.category_pivot(tagged, ["yr", "mth", "tier"], lifecycle.MONTHLY_CATEGORIES)
    new, lost = F.col("total_users_new_in_range"), F.col("total_users_lost_in_range")
    return wide.withColumn("total_net_new_in_range", new - lost)


# -- activity ----------------------------------------------------------------------


def publications_by_tier_job(spark: SparkSession, root: str) -> DataFrame:
    return act.publications_by_tier(_tables(spark, root), RANGE)


def monthly_publications_job(spark: SparkSession, root: str) -> DataFrame:
    return act.publications_by_tier(_tables(spark, root), RANGE, act.month_buckets())


def account_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return act.account_activity(_tables(spark, root), RANGE).select("tier", "account_id", "publication_count")


def monthly_account_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return act.account_activity(_tables(spark, root), RANGE, act.month_buckets())


def active_users_job(spark: SparkSession, root: str) -> DataFrame:
    return act.active_users(act.account_activity(_tables(spark, root), RANGE))


def monthly_active_users_job(spark: SparkSession, root: str) -> DataFrame:
    return act.active_users(act.account_activity(_tables(spark, root), RANGE, act.month_buckets()), ["yr", "mth"])


def approx_active_users_job(spark: SparkSession, root: str) -> DataFrame:
    return act.approx_active_users(_tables(spark, root), RANGE)


def approx_monthly_active_users_job(spark: SparkSession, root: str) -> DataFrame:
    return act.approx_active_users(_tables(spark, root), RANGE, act.month_buckets())


def monthly_activity_spine_job(spark: SparkSession, root: str) -> DataFrame:
    return act.activity_spine(_tables(spark, root), WINDOW)


def daily_tier_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return act.daily_tier_counts(_tables(spark, root), RANGE)


# -- shares, quartiles, selection ------------------------------------------------


def _share_columns(keys):
    return [
        *keys,
        "tier",
        "total_publications_in_range",
        "active_users_in_range",
        "perc_of_total_publications",
        "perc_active_user_base",
    ]


def share_of_total_job(spark: SparkSession, root: str) -> DataFrame:
    activity = act.account_activity(_tables(spark, root), RANGE)
    return reports.activity_metrics(activity).select(*_share_columns([]))


def share_of_month_job(spark: SparkSession, root: str) -> DataFrame:
    activity = act.account_activity(_tables(spark, root), RANGE, act.month_buckets())
    return reports.activity_metrics(activity, ["yr", "mth"]).select(*_share_columns(["yr", "mth"]))


def tier_selection_job(spark: SparkSession, root: str) -> DataFrame:
    per = act.publications_by_tier(_tables(spark, root), RANGE)
    return tier_selection(with_share(per, "publication_count", "share"), REPORT_TIERS)


def tier_quartiles_job(spark: SparkSession, root: str) -> DataFrame:
    return quantiles.tier_quartiles(act.account_activity(_tables(spark, root), RANGE))


def monthly_tier_quartiles_job(spark: SparkSession, root: str) -> DataFrame:
    activity = act.account_activity(_tables(spark, root), RANGE, act.month_buckets())
    return quantiles.tier_quartiles(activity, ["yr", "mth"])


def approx_tier_quartiles_job(spark: SparkSession, root: str) -> DataFrame:
    return quantiles.approx_tier_quartiles(act.account_activity(_tables(spark, root), RANGE))


def global_quartiles_job(spark: SparkSession, root: str) -> DataFrame:
    return quantiles.global_quartiles(act.daily_tier_counts(_tables(spark, root), RANGE))


def approx_global_quartiles_job(spark: SparkSession, root: str) -> DataFrame:
    return quantiles.approx_global_quartiles(act.daily_tier_counts(_tables(spark, root), RANGE))


def iqr_outlier_filter_job(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.cleaned_daily_counts(_tables(spark, root))


def iqr_outlier_filter_by_tier_job(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.cleaned_daily_counts(_tables(spark, root), by_tier=True)


# -- reports -----------------------------------------------------------------------


def overview_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-tier overview for 2021-01-01 to 2022-12-31, tier choice ``all``."""
    return reports.overview_report(_tables(spark, root))


def overview_single_tier_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.overview_report(_tables(spark, root), tier="basic")


def overview_whole_end_day_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.overview_report(_tables(spark, root), whole_end_day=True)


def tier_metrics_join_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.overview_metrics(_tables(spark, root))


def monthly_report_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_report(_tables(spark, root))


def monthly_report_requested_spine_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_report(_tables(spark, root), "2022-07-01", "2023-06-30", spine=None)


def monthly_metrics_join_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_metrics(_tables(spark, root))


def report_ordering_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.report_ordering(reports.monthly_report(_tables(spark, root)))


def overview_range_sweep_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.overview_sweep(_tables(spark, root), reports.RangeSet.months_of(2022))


def report_bundle_job(spark: SparkSession, root: str) -> DataFrame:
    """Both reports for tier ``all`` written as CSV; one row per file written."""
    return bundle.report_bundle(spark, _tables(spark, root), fresh_dir(spark, "report-bundle"), mode="overwrite")


def report_bundle_per_tier_job(spark: SparkSession, root: str) -> DataFrame:
    return bundle.report_bundle_per_tier(spark, _tables(spark, root), fresh_dir(spark, "report-bundle-per-tier"), mode="overwrite")


# -- sinks, versions, audits -------------------------------------------------------

DAILY_SCHEMA = "timestamp DATE, tier INT, publication_count BIGINT"


def csv_sink_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily tier counts written as one ordered CSV, then read back with types."""
    path = fresh_dir(spark, "daily-tier-counts-csv")
    daily = act.daily_tier_counts(_tables(spark, root), RANGE)
    write_csv(daily, path, (F.col("timestamp"), F.col("tier").asc_nulls_last()), mode="overwrite")
    return read_csv(spark, path, DAILY_SCHEMA)


def publications_latest_version_job(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every publication id, written as a table and read back."""
    pubs = read_table(spark, root, "publications").select(*PUBLICATION_COLUMNS)
    path = fresh_dir(spark, "publications-latest")
    write_parquet(versions.latest_versions(pubs), path)
    return spark.read.parquet(path)


def curated_publications_job(spark: SparkSession, root: str) -> DataFrame:
    """Every publication once, from the clean table and the quarantine that the job writes."""
    return curation.write_curated(_tables(spark, root), fresh_dir(spark, "publications-curated"))


def dangling_key_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return audits.dangling_key_audit(_tables(spark, root))


def contract_anomaly_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return audits.contract_anomaly_audit(_tables(spark, root).contracts)


def tier_domain_mapping_job(spark: SparkSession, root: str) -> DataFrame:
    return audits.tier_domain_mapping(_tables(spark, root).contracts)


def daily_counts_incremental_job(spark: SparkSession, root: str) -> DataFrame:
    """All-time daily counts built in arrival batches, stopped after two batches and resumed."""
    state = fresh_dir(spark, "daily-counts-incremental")
    tables = _tables(spark, root)
    incremental.update_daily_counts(spark, tables, state, max_batches=2)
    return incremental.update_daily_counts(spark, tables, state)


# -- series and forecasts ----------------------------------------------------------


def _kept(spark, root):
    return forecasting.cleaned_daily_counts(_tables(spark, root))


def aligned_series_job(spark: SparkSession, root: str) -> DataFrame:
    return series.aligned_series(_kept(spark, root))


def tier_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    return series.tier_pivot(_kept(spark, root))


def all_tiers_total_job(spark: SparkSession, root: str) -> DataFrame:
    return series.all_tiers_total(_kept(spark, root))


def forecast_tier_subset_job(spark: SparkSession, root: str) -> DataFrame:
    return series.forecast_tier_subset(series.aligned_series(_kept(spark, root)))


def series_tail_job(spark: SparkSession, root: str) -> DataFrame:
    return series.series_tail(series.aligned_series(_kept(spark, root)), HORIZON)


def fixed_coefficient_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return fixed_coefficient_forecast(forecasting.tier_series(_tables(spark, root)))


def forecast_sink_job(spark: SparkSession, root: str) -> DataFrame:
    """Zero-coefficient forecasts written as a Parquet table and read back."""
    path = fresh_dir(spark, "forecast-table")
    write_parquet(fixed_coefficient_forecast(forecasting.tier_series(_tables(spark, root))), path, mode="overwrite")
    return spark.read.parquet(path)


def sarima_fit_job(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.tier_models(forecasting.tier_series(_tables(spark, root))).drop("forecast")


def sarima_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.tier_forecast_unrounded(_tables(spark, root))


def tier_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Rounded 30-step forecasts of tiers 1-7, written as a table and read back."""
    path = fresh_dir(spark, "tier-forecast")
    write_parquet(forecasting.tier_forecast(_tables(spark, root)), path)
    return spark.read.parquet(path)


def history_with_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.tier_history_with_forecast(_tables(spark, root))


def forecast_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.tier_backtest(_tables(spark, root))


def forecast_accuracy_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Backtest error of tiers 1-7 for hold-outs of 7, 14 and 30 positions."""
    return forecasting.tier_forecast_accuracy(_tables(spark, root))


def _group_forecasts(spark, root, **fitting):
    t = _tables(spark, root)
    path = fresh_dir(spark, "group-series")
    write_parquet(daily_group_series(t.publications, t.groups, RANGE), path)
    s = spark.read.parquet(path)  # publications are scanned once; the fits and their dates read the series
    models = fit_many_models(s, ["group_id"], **fitting).withColumn("days", F.col("nobs"))
    path = fresh_dir(spark, "group-models")
    write_parquet(models, path)
    models = spark.read.parquet(path)  # rows and coefficients come from one fit
    return forecast_rows(models, s, ["group_id"], also=["days", *PARAM_NAMES]).withColumn("forecast", F.bround("forecast"))


def group_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Rounded 30-step forecasts of every publication group's daily series, with the fitted coefficients."""
    return _group_forecasts(spark, root)


def long_group_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """The same forecasts for groups with at least 37 days; shorter series are ``too_short``."""
    return _group_forecasts(spark, root, min_obs=LONG_SERIES - SEASON - 1)


# -- reviews --------------------------------------------------------------------


def account_usage_review_job(spark: SparkSession, root: str) -> DataFrame:
    """Idle, normal and heavy use of every live account's plan."""
    return reviews.account_usage_review(_tables(spark, root), RANGE)


def monthly_restatement_job(spark: SparkSession, root: str) -> DataFrame:
    """Each month's counts at its close and now."""
    return reviews.monthly_restatement(_tables(spark, root), RANGE)


def signup_cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """Live and publishing accounts of each sign-up month, month by month."""
    return reviews.signup_cohort_retention(_tables(spark, root), RANGE)


def active_user_flow_job(spark: SparkSession, root: str) -> DataFrame:
    """First-time, staying, returning and stopping publishers of each month and tier."""
    return reviews.active_user_flow(_tables(spark, root), RANGE)


def account_loss_risk_job(spark: SparkSession, root: str) -> DataFrame:
    """Each live account's risk of leaving in the second half of 2022, and whether it left."""
    return loss_risk.account_loss_risk(_tables(spark, root), NEXT_HALF_YEAR)

"""Every job against its reference SQL, on regular tables and on tables with odd rows."""

import pytest

from tierlens import jobs
from tierlens.operators import attribution_sql as a
from tierlens.operators import audits_sql as au
from tierlens.operators import series_sql as s
from tierlens.plans import curation_sql as cu
from tierlens.plans import incremental_sql as inc
from tierlens.plans import reports_sql as r
from tierlens.plans import reviews_sql as rv

from .conftest import assert_same_rows, data_dir, duck

CASES = {
    "publication_attribution": (jobs.publication_attribution_job, a.PUBLICATION_ATTRIBUTION_SQL),
    "date_range_filter": (jobs.date_range_filter_job, a.DATE_RANGE_FILTER_SQL),
    "publications_by_tier": (jobs.publications_by_tier_job, a.PUBLICATIONS_BY_TIER_SQL),
    "monthly_publications": (jobs.monthly_publications_job, a.MONTHLY_PUBLICATIONS_SQL),
    "active_users": (jobs.active_users_job, a.ACTIVE_USERS_SQL),
    "monthly_active_users": (jobs.monthly_active_users_job, a.MONTHLY_ACTIVE_USERS_SQL),
    "account_activity": (jobs.account_activity_job, a.ACCOUNT_ACTIVITY_SQL),
    "monthly_account_activity": (jobs.monthly_account_activity_job, a.MONTHLY_ACCOUNT_ACTIVITY_SQL),
    "monthly_activity_spine": (jobs.monthly_activity_spine_job, a.MONTHLY_ACTIVITY_SPINE_SQL),
    "tier_selection": (jobs.tier_selection_job, a.TIER_SELECTION_SQL),
    "daily_tier_counts": (jobs.daily_tier_counts_job, a.DAILY_TIER_COUNTS_SQL),
    "account_contract_join": (jobs.account_contract_join_job, a.ACCOUNT_CONTRACT_JOIN_SQL),
    "tier_membership": (jobs.tier_membership_job, a.TIER_MEMBERSHIP_SQL),
    "live_accounts": (jobs.live_accounts_job, a.LIVE_ACCOUNTS_SQL),
    "lost_accounts": (jobs.lost_accounts_job, a.LOST_ACCOUNTS_SQL),
    "tier_lifecycle_counts": (jobs.tier_lifecycle_counts_job, a.TIER_LIFECYCLE_COUNTS_SQL),
    "monthly_new_users": (jobs.monthly_new_users_job, a.MONTHLY_NEW_USERS_SQL),
    "monthly_lost_users": (jobs.monthly_lost_users_job, a.MONTHLY_LOST_USERS_SQL),
    "lifecycle_union": (jobs.lifecycle_union_job, a.LIFECYCLE_UNION_SQL),
    "category_pivot": (jobs.category_pivot_job, a.CATEGORY_PIVOT_SQL),
    "overview_report": (jobs.overview_report_job, r.OVERVIEW_REPORT_SQL),
    "overview_single_tier": (jobs.overview_single_tier_job, r.OVERVIEW_SINGLE_TIER_SQL),
    "overview_whole_end_day": (jobs.overview_whole_end_day_job, r.OVERVIEW_WHOLE_END_DAY_SQL),
    "tier_metrics_join": (jobs.tier_metrics_join_job, r.TIER_METRICS_JOIN_SQL),
    "monthly_report": (jobs.monthly_report_job, r.MONTHLY_REPORT_SQL),
    "monthly_report_requested_spine": (jobs.monthly_report_requested_spine_job, r.MONTHLY_REPORT_REQUESTED_SPINE_SQL),
    "monthly_metrics_join": (jobs.monthly_metrics_join_job, r.MONTHLY_METRICS_JOIN_SQL),
    "report_ordering": (jobs.report_ordering_job, r.REPORT_ORDERING_SQL),
    "overview_range_sweep": (jobs.overview_range_sweep_job, r.OVERVIEW_RANGE_SWEEP_SQL),
    "share_of_total": (jobs.share_of_total_job, r.SHARE_OF_TOTAL_SQL),
    "share_of_month": (jobs.share_of_month_job, r.SHARE_OF_MONTH_SQL),
    "tier_quartiles": (jobs.tier_quartiles_job, r.TIER_QUARTILES_SQL),
    "monthly_tier_quartiles": (jobs.monthly_tier_quartiles_job, r.MONTHLY_TIER_QUARTILES_SQL),
    "global_quartiles": (jobs.global_quartiles_job, s.GLOBAL_QUARTILES_SQL),
    "iqr_outlier_filter": (jobs.iqr_outlier_filter_job, s.IQR_OUTLIER_FILTER_SQL),
    "iqr_outlier_filter_by_tier": (jobs.iqr_outlier_filter_by_tier_job, s.IQR_OUTLIER_FILTER_BY_TIER_SQL),
    "aligned_series": (jobs.aligned_series_job, s.ALIGNED_SERIES_SQL),
    "tier_pivot": (jobs.tier_pivot_job, s.TIER_PIVOT_SQL),
    "all_tiers_total": (jobs.all_tiers_total_job, s.ALL_TIERS_TOTAL_SQL),
    "forecast_tier_subset": (jobs.forecast_tier_subset_job, s.FORECAST_TIER_SUBSET_SQL),
    "series_tail": (jobs.series_tail_job, s.SERIES_TAIL_SQL),
    "fixed_coefficient_forecast": (jobs.fixed_coefficient_forecast_job, s.FIXED_COEFFICIENT_FORECAST_SQL),
    "forecast_sink": (jobs.forecast_sink_job, s.FORECAST_SINK_SQL),
    "csv_sink": (jobs.csv_sink_job, a.DAILY_TIER_COUNTS_SQL),
    "dangling_key_audit": (jobs.dangling_key_audit_job, au.DANGLING_KEY_AUDIT_SQL),
    "contract_anomaly_audit": (jobs.contract_anomaly_audit_job, au.CONTRACT_ANOMALY_AUDIT_SQL),
    "tier_domain_mapping": (jobs.tier_domain_mapping_job, au.TIER_DOMAIN_MAPPING_SQL),
    "table_scan": (jobs.table_scan_job, au.TABLE_SCAN_SQL),
    "publications_latest_version": (jobs.publications_latest_version_job, au.PUBLICATIONS_LATEST_VERSION_SQL),
    "daily_counts_incremental": (jobs.daily_counts_incremental_job, inc.DAILY_COUNTS_INCREMENTAL_SQL),
    "account_usage_review": (jobs.account_usage_review_job, rv.ACCOUNT_USAGE_REVIEW_SQL),
    "monthly_restatement": (jobs.monthly_restatement_job, rv.MONTHLY_RESTATEMENT_SQL),
    "active_user_flow": (jobs.active_user_flow_job, rv.ACTIVE_USER_FLOW_SQL),
    "curated_publications": (jobs.curated_publications_job, cu.CURATED_PUBLICATIONS_SQL),
    "signup_cohort_retention": (jobs.signup_cohort_retention_job, rv.SIGNUP_COHORT_RETENTION_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    root = data_dir(folder)
    assert_same_rows(job(spark, root), duck(root), sql)

"""Reference SQL (DuckDB dialect) for the overview and monthly reports.

Written per metric from the report definitions: distinct counts with
``count(DISTINCT ...)``, quartiles with ``quantile_cont``, shares against
explicit totals. The tests compare the Spark reports with these.
"""

from __future__ import annotations

from tierlens.operators.attribution_sql import (
    END,
    MEMBERS_CTE,
    START,
    TIER_LIST,
    facts_cte,
    lifecycle_sql,
    monthly_event_sql,
    share,
)

SPINE_START, SPINE_END = "2021-01-01", "2022-12-31"


def overview_sql(start=START, end=END, tier_filter: str | None = TIER_LIST, whole_end_day: bool = False) -> str:
    where = f"WHERE l.tier IN {tier_filter}" if tier_filter else ""
    return f"""WITH {MEMBERS_CTE}, {facts_cte(start, end, whole_end_day)},
life AS ({lifecycle_sql(start, end, whole_end_day)}),
acct AS (SELECT tier, account_id, count(*) AS n FROM facts GROUP BY ALL),
per AS (
  SELECT f.tier, count(*) AS pubs, count(DISTINCT f.account_id) AS active,
         (SELECT quantile_cont(n, 0.25) FROM acct WHERE acct.tier = f.tier) AS q1,
         (SELECT quantile_cont(n, 0.75) FROM acct WHERE acct.tier = f.tier) AS q3
  FROM facts f GROUP BY f.tier),
tot AS (SELECT sum(pubs) AS tp, sum(active) AS ta FROM per)
SELECT l.tier, l.historic_total_users, l.current_total_live_users, l.historic_total_lost_users,
       l.total_users_new_in_range, l.total_users_lost_in_range, l.total_net_new_in_range,
       p.pubs::BIGINT AS total_publications_in_range,
       CASE WHEN p.pubs IS NOT NULL THEN {share('p.pubs', 't.tp')} END AS perc_of_total_publications,
       p.active::BIGINT AS active_users_in_range,
       CASE WHEN p.active IS NOT NULL THEN {share('p.active', 'l.current_total_live_users')} END AS perc_live_user_base,
       CASE WHEN p.active IS NOT NULL THEN {share('p.active', 't.ta')} END AS perc_active_user_base,
       (p.pubs // p.active)::DOUBLE AS avg_pulications_per_active_user,
       round_even(p.q3 + 1.5 * (p.q3 - p.q1), 0)::DOUBLE AS tier_pc_upper_bound
FROM life l LEFT JOIN per p ON p.tier = l.tier CROSS JOIN tot t
{where}"""


def monthly_sql(start=START, end=END, spine=(SPINE_START, SPINE_END), tier_filter: str | None = TIER_LIST) -> str:
    s0, s1 = spine if spine is not None else (start, end)
    where = f"WHERE r.tier IN {tier_filter}" if tier_filter else ""
    return f"""WITH {MEMBERS_CTE}, {facts_cte(start, end)}, {facts_cte(s0, s1, name='window_facts')},
new AS ({monthly_event_sql('created_at', start, end)}),
lost AS ({monthly_event_sql('deleted_at', start, end)}),
keys AS (
  SELECT yr, mth, tier FROM new UNION SELECT yr, mth, tier FROM lost
  UNION SELECT year(first_online_at)::INTEGER, month(first_online_at)::INTEGER, tier FROM window_facts),
mf AS (SELECT year(first_online_at)::INTEGER AS yr, month(first_online_at)::INTEGER AS mth, tier, account_id FROM facts),
acct AS (SELECT yr, mth, tier, account_id, count(*) AS n FROM mf GROUP BY ALL),
per AS (
  SELECT yr, mth, tier, count(*) AS pubs, count(DISTINCT account_id) AS active FROM mf GROUP BY ALL),
qs AS (SELECT yr, mth, tier, quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.75) AS q3 FROM acct GROUP BY ALL),
tot AS (SELECT yr, mth, sum(pubs) AS tp, sum(active) AS ta FROM per GROUP BY ALL)
SELECT r.yr, r.mth, r.tier,
       coalesce(n.n, 0)::BIGINT AS total_users_new_in_range,
       coalesce(l.n, 0)::BIGINT AS total_users_lost_in_range,
       (coalesce(n.n, 0) - coalesce(l.n, 0))::BIGINT AS total_net_new_in_range,
       p.pubs::BIGINT AS total_publications_in_range,
       CASE WHEN p.pubs IS NOT NULL THEN {share('p.pubs', 't.tp')} END AS perc_of_total_publications,
       p.active::BIGINT AS active_users_in_range,
       CASE WHEN p.active IS NOT NULL THEN {share('p.active', 't.ta')} END AS perc_active_user_base,
       (p.pubs // p.active)::DOUBLE AS avg_pulications_per_active_user,
       round_even(q.q3 + 1.5 * (q.q3 - q.q1), 0)::DOUBLE AS tier_pc_upper_bound
FROM keys r
LEFT JOIN new n ON n.yr = r.yr AND n.mth = r.mth AND n.tier = r.tier
LEFT JOIN lost l ON l.yr = r.yr AND l.mth = r.mth AND l.tier = r.tier
LEFT JOIN per p ON p.yr = r.yr AND p.mth = r.mth AND p.tier = r.tier
LEFT JOIN qs q ON q.yr = r.yr AND q.mth = r.mth AND q.tier = r.tier
LEFT JOIN tot t ON t.yr = r.yr AND t.mth = r.mth
{where}"""


OVERVIEW_REPORT_SQL = overview_sql()
OVERVIEW_SINGLE_TIER_SQL = overview_sql(tier_filter="('basic')")
OVERVIEW_WHOLE_END_DAY_SQL = overview_sql(whole_end_day=True)
TIER_METRICS_JOIN_SQL = overview_sql(tier_filter=None)

MONTHLY_REPORT_SQL = monthly_sql()
MONTHLY_REPORT_REQUESTED_SPINE_SQL = monthly_sql("2022-07-01", "2023-06-30", spine=None)
MONTHLY_METRICS_JOIN_SQL = monthly_sql(tier_filter=None)

REPORT_ORDERING_SQL = f"""WITH report AS ({MONTHLY_REPORT_SQL})
SELECT yr, mth, tier, (row_number() OVER (ORDER BY yr, mth, lower(tier), tier))::INTEGER AS pos FROM report"""


def _month_end(year: int, m: int) -> str:
    import calendar

    return f"{year}-{m:02d}-{calendar.monthrange(year, m)[1]:02d}"


OVERVIEW_RANGE_SWEEP_SQL = "\nUNION ALL\n".join(
    f"SELECT DATE '2022-{m:02d}-01' AS range_start, * FROM ({overview_sql(f'2022-{m:02d}-01', _month_end(2022, m))})"
    for m in range(1, 13)
)

SHARE_OF_TOTAL_SQL = f"""WITH {facts_cte()},
per AS (SELECT tier, count(*) AS pubs, count(DISTINCT account_id) AS active FROM facts GROUP BY tier),
tot AS (SELECT sum(pubs) AS tp, sum(active) AS ta FROM per)
SELECT tier, pubs::BIGINT AS total_publications_in_range, active::BIGINT AS active_users_in_range,
       {share('pubs', 'tp')} AS perc_of_total_publications, {share('active', 'ta')} AS perc_active_user_base
FROM per, tot"""

SHARE_OF_MONTH_SQL = f"""WITH {facts_cte()},
per AS (SELECT year(first_online_at)::INTEGER AS yr, month(first_online_at)::INTEGER AS mth, tier,
               count(*) AS pubs, count(DISTINCT account_id) AS active FROM facts GROUP BY ALL),
tot AS (SELECT yr, mth, sum(pubs) AS tp, sum(active) AS ta FROM per GROUP BY ALL)
SELECT p.yr, p.mth, p.tier, pubs::BIGINT AS total_publications_in_range, active::BIGINT AS active_users_in_range,
       {share('pubs', 'tp')} AS perc_of_total_publications, {share('active', 'ta')} AS perc_active_user_base
FROM per p JOIN tot t ON t.yr = p.yr AND t.mth = p.mth"""


def quartiles_sql(keys: str) -> str:
    sel = f"{keys}, " if keys else ""
    return f"""WITH {facts_cte()},
acct AS (SELECT {sel}tier, account_id, count(*) AS n FROM
  (SELECT year(first_online_at)::INTEGER AS yr, month(first_online_at)::INTEGER AS mth, * FROM facts) GROUP BY ALL),
q AS (SELECT {sel}tier, quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.75) AS q3 FROM acct GROUP BY ALL)
SELECT {sel}tier, q1::DOUBLE AS q1, q3::DOUBLE AS q3, (q3 + 1.5 * (q3 - q1))::DOUBLE AS upper_bound,
       round_even(q3 + 1.5 * (q3 - q1), 0)::DOUBLE AS tier_pc_upper_bound,
       round_even(q3 * 1.5, 0)::DOUBLE AS scaled_q3_bound
FROM q"""


TIER_QUARTILES_SQL = quartiles_sql("")
MONTHLY_TIER_QUARTILES_SQL = quartiles_sql("yr, mth")

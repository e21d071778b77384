"""Reference SQL (DuckDB dialect) for attribution, lifecycle and activity.

Each constant states what one job returns, written directly from its
definition over views named ``accounts``, ``contracts``,
``publication_groups`` and ``publications``. The tests run them with DuckDB
and compare the results with the Spark jobs.
"""

from __future__ import annotations

START = "2021-01-01"
END = "2022-12-31"

TIER_LIST = "('basic','bronze','enterprise','free','gold','gold-2021','professional','silver','Unknown')"

TIER_CODE_CASE = """CASE WHEN {c} IS NULL THEN 9
  WHEN {c} = 'basic' THEN 1 WHEN {c} = 'bronze' THEN 2 WHEN {c} = 'enterprise' THEN 3
  WHEN {c} = 'free' THEN 4 WHEN {c} = 'gold' THEN 5 WHEN {c} = 'gold-2021' THEN 6
  WHEN {c} = 'professional' THEN 7 WHEN {c} = 'silver' THEN 8 END"""


def in_range(col: str, start: str = START, end: str = END, whole_end_day: bool = False) -> str:
    if whole_end_day:
        return f"({col} >= TIMESTAMP '{start} 00:00:00' AND {col} < TIMESTAMP '{end} 00:00:00' + INTERVAL 1 DAY)"
    return f"({col} >= TIMESTAMP '{start} 00:00:00' AND {col} <= TIMESTAMP '{end} 00:00:00')"


def facts_cte(start: str = START, end: str = END, whole_end_day: bool = False, name: str = "facts") -> str:
    """One row per fact, labelled and coded."""
    return f"""{name} AS (
  SELECT p.id, p.group_id, g.account_id, c.tier AS raw_tier, coalesce(c.tier, 'Unknown') AS tier,
         {TIER_CODE_CASE.format(c='c.tier')} AS code, p.first_online_at, p.name
  FROM publications p
  JOIN publication_groups g ON g.id = p.group_id
  JOIN contracts c ON c.account_id = g.account_id
  JOIN accounts a ON a.id = c.account_id
  WHERE {in_range('p.first_online_at', start, end, whole_end_day)}
)"""


MEMBERS_CTE = """members AS (
  SELECT DISTINCT a.id AS account_id, c.tier AS raw_tier, coalesce(c.tier, 'Unknown') AS tier,
         a.created_at, a.deleted_at
  FROM accounts a JOIN contracts c ON c.account_id = a.id
)"""


def share(num: str, den: str) -> str:
    """Exact ``round(num / den, 4)`` with halves up, null for a zero denominator."""
    return f"CASE WHEN {den} > 0 THEN ((20000 * ({num}) + ({den})) // (2 * ({den})))::DOUBLE / 10000 END"


PUBLICATION_ATTRIBUTION_SQL = f"""WITH {facts_cte()}
SELECT id, group_id, account_id, raw_tier, tier, first_online_at FROM facts"""

DATE_RANGE_FILTER_SQL = f"""SELECT id, group_id, name, created_at, first_online_at, updated_at
FROM publications WHERE {in_range('first_online_at')}"""

PUBLICATIONS_BY_TIER_SQL = f"""WITH {facts_cte()}
SELECT tier, count(*)::BIGINT AS publication_count FROM facts GROUP BY tier"""

MONTHLY_PUBLICATIONS_SQL = f"""WITH {facts_cte()}
SELECT year(first_online_at)::INTEGER AS yr, month(first_online_at)::INTEGER AS mth, tier,
       count(*)::BIGINT AS publication_count
FROM facts GROUP BY ALL"""

ACTIVE_USERS_SQL = f"""WITH {facts_cte()}
SELECT tier, count(DISTINCT account_id)::BIGINT AS cnt FROM facts GROUP BY tier"""

MONTHLY_ACTIVE_USERS_SQL = f"""WITH {facts_cte()}
SELECT year(first_online_at)::INTEGER AS yr, month(first_online_at)::INTEGER AS mth, tier,
       count(DISTINCT account_id)::BIGINT AS cnt
FROM facts GROUP BY ALL"""

ACCOUNT_ACTIVITY_SQL = f"""WITH {facts_cte()}
SELECT tier, account_id, count(*)::BIGINT AS publication_count FROM facts GROUP BY ALL"""

MONTHLY_ACCOUNT_ACTIVITY_SQL = f"""WITH {facts_cte()}
SELECT year(first_online_at)::INTEGER AS yr, month(first_online_at)::INTEGER AS mth, tier, account_id,
       count(*)::BIGINT AS publication_count
FROM facts GROUP BY ALL"""

MONTHLY_ACTIVITY_SPINE_SQL = f"""WITH {facts_cte()}
SELECT year(first_online_at)::INTEGER AS yr, month(first_online_at)::INTEGER AS mth, tier,
       count(name)::BIGINT AS named
FROM facts GROUP BY ALL"""

TIER_SELECTION_SQL = f"""WITH {facts_cte()},
per AS (SELECT tier, count(*) AS n FROM facts GROUP BY tier),
tot AS (SELECT sum(n) AS t FROM per)
SELECT tier, n::BIGINT AS publication_count, {share('n', 't')} AS share
FROM per, tot WHERE tier IN {TIER_LIST}"""

DAILY_TIER_COUNTS_SQL = f"""WITH {facts_cte()}
SELECT CAST(first_online_at AS DATE) AS timestamp, code::INTEGER AS tier, count(*)::BIGINT AS publication_count
FROM facts GROUP BY ALL"""


ACCOUNT_CONTRACT_JOIN_SQL = """SELECT a.id, c.tier, a.created_at, a.deleted_at
FROM accounts a JOIN contracts c ON c.account_id = a.id"""

TIER_MEMBERSHIP_SQL = f"""WITH {MEMBERS_CTE}
SELECT account_id, raw_tier, tier, created_at, deleted_at FROM members"""

LIVE_ACCOUNTS_SQL = "SELECT id, created_at, deleted_at FROM accounts WHERE deleted_at IS NULL"

LOST_ACCOUNTS_SQL = "SELECT id, created_at, deleted_at FROM accounts WHERE deleted_at IS NOT NULL"


def lifecycle_sql(start: str = START, end: str = END, whole_end_day: bool = False) -> str:
    return f"""SELECT tier,
  count(*)::BIGINT AS historic_total_users,
  count(*) FILTER (WHERE deleted_at IS NULL)::BIGINT AS current_total_live_users,
  count(*) FILTER (WHERE deleted_at IS NOT NULL)::BIGINT AS historic_total_lost_users,
  count(*) FILTER (WHERE {in_range('created_at', start, end, whole_end_day)})::BIGINT AS total_users_new_in_range,
  count(*) FILTER (WHERE {in_range('deleted_at', start, end, whole_end_day)})::BIGINT AS total_users_lost_in_range,
  (count(*) FILTER (WHERE {in_range('created_at', start, end, whole_end_day)})
   - count(*) FILTER (WHERE {in_range('deleted_at', start, end, whole_end_day)}))::BIGINT AS total_net_new_in_range
FROM members GROUP BY tier"""


TIER_LIFECYCLE_COUNTS_SQL = f"""WITH {MEMBERS_CTE}
{lifecycle_sql()}"""


def monthly_event_sql(col: str, start: str = START, end: str = END) -> str:
    return f"""SELECT year({col})::INTEGER AS yr, month({col})::INTEGER AS mth, tier, count(*)::BIGINT AS n
FROM members WHERE {in_range(col, start, end)} GROUP BY ALL"""


MONTHLY_NEW_USERS_SQL = f"""WITH {MEMBERS_CTE}
{monthly_event_sql('created_at')}"""

MONTHLY_LOST_USERS_SQL = f"""WITH {MEMBERS_CTE}
{monthly_event_sql('deleted_at')}"""

LIFECYCLE_UNION_SQL = f"""WITH {MEMBERS_CTE}, counts AS ({lifecycle_sql()})
SELECT * FROM (
  SELECT 'Total Users' AS category, tier, historic_total_users AS count FROM counts
  UNION ALL SELECT 'Total Live Users', tier, current_total_live_users FROM counts
  UNION ALL SELECT 'Total Lost Users', tier, historic_total_lost_users FROM counts
  UNION ALL SELECT 'Total Created Users In Range', tier, total_users_new_in_range FROM counts
  UNION ALL SELECT 'Total Lost Users In range', tier, total_users_lost_in_range FROM counts
) WHERE count > 0"""

CATEGORY_PIVOT_SQL = f"""WITH {MEMBERS_CTE},
new AS ({monthly_event_sql('created_at')}),
lost AS ({monthly_event_sql('deleted_at')})
SELECT coalesce(n.yr, l.yr) AS yr, coalesce(n.mth, l.mth) AS mth, coalesce(n.tier, l.tier) AS tier,
       coalesce(n.n, 0)::BIGINT AS total_users_new_in_range, coalesce(l.n, 0)::BIGINT AS total_users_lost_in_range,
       (coalesce(n.n, 0) - coalesce(l.n, 0))::BIGINT AS total_net_new_in_range
FROM new n FULL OUTER JOIN lost l ON n.yr = l.yr AND n.mth = l.mth AND n.tier = l.tier"""

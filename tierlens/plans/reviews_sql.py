"""Reference SQL (DuckDB dialect) for the account, restatement and cohort reviews."""

from __future__ import annotations

from tierlens.operators.attribution_sql import MEMBERS_CTE, TIER_LIST, facts_cte, in_range, share

ACCOUNT_USAGE_REVIEW_SQL = f"""WITH {facts_cte()}, {MEMBERS_CTE},
activity AS (SELECT tier, account_id, count(*) AS n, max(first_online_at) AS last_online_at FROM facts GROUP BY ALL),
quartiles AS (SELECT tier, quantile_cont(n::DOUBLE, 0.25) AS q1, quantile_cont(n::DOUBLE, 0.75) AS q3 FROM activity GROUP BY tier),
live AS (SELECT DISTINCT account_id, tier FROM members WHERE deleted_at IS NULL AND tier IN {TIER_LIST})
SELECT account_id, tier, coalesce(n, 0)::BIGINT AS publication_count, last_online_at, q3 + 1.5 * (q3 - q1) AS upper_bound,
  CASE WHEN n IS NULL THEN 'idle' WHEN n > q3 + 1.5 * (q3 - q1) THEN 'heavy' ELSE 'normal' END AS usage
FROM live LEFT JOIN activity USING (account_id, tier) LEFT JOIN quartiles USING (tier)"""

MONTHLY_RESTATEMENT_SQL = f"""WITH months AS (
  SELECT m AS first_day, m + INTERVAL 1 MONTH AS close
  FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2022-12-01', INTERVAL 1 MONTH) t(m)
), versions AS (SELECT DISTINCT id, group_id, first_online_at, updated_at FROM publications),
states AS (
  SELECT first_day, 'then' AS state, v.* FROM months JOIN versions v ON v.updated_at < close
  QUALIFY row_number() OVER (PARTITION BY id, first_day ORDER BY updated_at DESC) = 1
  UNION ALL
  SELECT first_day, 'now', v.* FROM months, versions v
  QUALIFY row_number() OVER (PARTITION BY id, first_day ORDER BY updated_at DESC) = 1
), per_publication AS (
  SELECT s.first_day, s.id, coalesce(c.tier, 'Unknown') AS tier,
         count(*) FILTER (state = 'then') AS n_then, count(*) FILTER (state = 'now') AS n_now
  FROM states s JOIN publication_groups g ON g.id = s.group_id
  JOIN contracts c ON c.account_id = g.account_id JOIN accounts a ON a.id = c.account_id
  WHERE {in_range('s.first_online_at')} AND date_trunc('month', s.first_online_at) = s.first_day
  GROUP BY ALL
)
SELECT year(first_day)::INTEGER AS yr, month(first_day)::INTEGER AS mth, tier,
  sum(n_then)::BIGINT AS publications_at_close, sum(n_now)::BIGINT AS publications_now,
  sum(greatest(n_now - n_then, 0))::BIGINT AS added, sum(greatest(n_then - n_now, 0))::BIGINT AS removed
FROM per_publication WHERE tier IN {TIER_LIST} GROUP BY first_day, tier"""

SIGNUP_COHORT_RETENTION_SQL = f"""WITH {facts_cte()}, {MEMBERS_CTE},
cohort AS (
  SELECT DISTINCT account_id, tier, date_trunc('month', created_at)::TIMESTAMP AS signup, deleted_at
  FROM members WHERE {in_range('created_at')} AND tier IN {TIER_LIST}
), months AS (SELECT m::TIMESTAMP AS m FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2022-12-01', INTERVAL 1 MONTH) t(m)),
active AS (SELECT DISTINCT account_id, tier, date_trunc('month', first_online_at)::TIMESTAMP AS m, true AS published FROM facts),
counted AS (
  SELECT signup, tier, m, count(*) AS users,
    count(*) FILTER (deleted_at IS NULL OR deleted_at >= m + INTERVAL 1 MONTH) AS live, count(published) AS active
  FROM cohort JOIN months ON m >= signup LEFT JOIN active USING (account_id, tier, m)
  GROUP BY signup, tier, m
)
SELECT year(signup)::INTEGER AS cohort_yr, month(signup)::INTEGER AS cohort_mth, tier,
  date_diff('month', signup, m)::INTEGER AS months_since_signup,
  users::BIGINT AS cohort_users, live::BIGINT AS live_users, active::BIGINT AS active_users,
  {share('live', 'users')} AS perc_live_users, {share('active', 'users')} AS perc_active_users
FROM counted"""

ACTIVE_USER_FLOW_SQL = f"""WITH active AS (
  SELECT DISTINCT coalesce(c.tier, 'Unknown') AS tier, a.id, date_trunc('month', p.first_online_at)::TIMESTAMP AS m
  FROM publications p JOIN publication_groups g ON g.id = p.group_id
  JOIN contracts c ON c.account_id = g.account_id JOIN accounts a ON a.id = c.account_id
  WHERE p.first_online_at <= TIMESTAMP '2022-12-31' AND coalesce(c.tier, 'Unknown') IN {TIER_LIST}
), begun AS (SELECT tier, id, min(m) AS first FROM active GROUP BY ALL),
months AS (SELECT m::TIMESTAMP AS m FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2022-12-01', INTERVAL 1 MONTH) t(m)),
state AS (
  SELECT tier, months.m AS m, first, now.id IS NOT NULL AS here, past.id IS NOT NULL AS there
  FROM begun CROSS JOIN months
  LEFT JOIN active now USING (tier, id, m)
  LEFT JOIN (SELECT tier, id, m + INTERVAL 1 MONTH AS m FROM active) past USING (tier, id, m)
)
SELECT year(m)::INTEGER AS yr, month(m)::INTEGER AS mth, tier, count(*) FILTER (here)::BIGINT AS active_users,
  count(*) FILTER (here AND first = m)::BIGINT AS first_time_users, count(*) FILTER (here AND there)::BIGINT AS retained_users,
  count(*) FILTER (here AND NOT there AND first < m)::BIGINT AS returned_users, count(*) FILTER (there AND NOT here)::BIGINT AS stopped_users
FROM state GROUP BY m, tier"""

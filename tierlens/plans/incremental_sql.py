"""Reference SQL (DuckDB dialect) for the all-time daily count table."""

from __future__ import annotations

from tierlens.operators.attribution_sql import TIER_CODE_CASE

DAILY_COUNTS_INCREMENTAL_SQL = f"""
SELECT CAST(p.first_online_at AS DATE) AS timestamp, ({TIER_CODE_CASE.format(c='c.tier')})::INTEGER AS tier,
       count(*)::BIGINT AS publication_count
FROM publications p
JOIN publication_groups g ON g.id = p.group_id
JOIN contracts c ON c.account_id = g.account_id
JOIN accounts a ON a.id = c.account_id
WHERE p.first_online_at IS NOT NULL
GROUP BY ALL
"""

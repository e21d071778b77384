"""Reference SQL (DuckDB dialect) for the audits, the scan summary and current versions."""

from __future__ import annotations

DANGLING_KEY_AUDIT_SQL = """
SELECT 'publication_group_null' AS "check", 'publications' AS table_name,
       (SELECT count(*) FROM publications WHERE group_id IS NULL)::BIGINT AS rows
UNION ALL SELECT 'publication_group_missing', 'publications',
       (SELECT count(*) FROM publications p WHERE p.group_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM publication_groups g WHERE g.id = p.group_id))::BIGINT
UNION ALL SELECT 'group_account_null', 'publication_groups',
       (SELECT count(*) FROM publication_groups WHERE account_id IS NULL)::BIGINT
UNION ALL SELECT 'group_account_missing', 'publication_groups',
       (SELECT count(*) FROM publication_groups g WHERE g.account_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = g.account_id))::BIGINT
UNION ALL SELECT 'contract_account_null', 'contracts',
       (SELECT count(*) FROM contracts WHERE account_id IS NULL)::BIGINT
UNION ALL SELECT 'contract_account_missing', 'contracts',
       (SELECT count(*) FROM contracts c WHERE c.account_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = c.account_id))::BIGINT
UNION ALL SELECT 'account_without_contract', 'accounts',
       (SELECT count(*) FROM accounts a WHERE NOT EXISTS (SELECT 1 FROM contracts c WHERE c.account_id = a.id))::BIGINT
UNION ALL SELECT 'publication_unattributed', 'publications',
       (SELECT count(*) FROM publications p WHERE NOT EXISTS (
          SELECT 1 FROM publication_groups g JOIN contracts c ON c.account_id = g.account_id
          JOIN accounts a ON a.id = c.account_id WHERE g.id = p.group_id))::BIGINT
"""

CONTRACT_ANOMALY_AUDIT_SQL = """
SELECT account_id, count(*)::BIGINT AS contract_rows,
       count(DISTINCT coalesce(tier, chr(0) || 'null'))::BIGINT AS distinct_tiers,
       (count(*) - count(DISTINCT coalesce(tier, chr(0) || 'null')))::BIGINT AS duplicate_rows
FROM contracts WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) >= 2
"""

TIER_DOMAIN_MAPPING_SQL = """
SELECT tier AS raw_tier, coalesce(tier, 'Unknown') AS tier,
  (CASE WHEN tier IS NULL THEN 9 WHEN tier = 'basic' THEN 1 WHEN tier = 'bronze' THEN 2
        WHEN tier = 'enterprise' THEN 3 WHEN tier = 'free' THEN 4 WHEN tier = 'gold' THEN 5
        WHEN tier = 'gold-2021' THEN 6 WHEN tier = 'professional' THEN 7 WHEN tier = 'silver' THEN 8 END)::INTEGER AS code,
  coalesce(tier, 'Unknown') IN ('basic','bronze','enterprise','free','gold','gold-2021','professional','silver','Unknown')
    AS listed,
  coalesce(tier IN ('basic','bronze','enterprise','free','gold','gold-2021','professional'), false) AS forecast,
  count(*)::BIGINT AS contract_rows, count(DISTINCT account_id)::BIGINT AS accounts
FROM contracts GROUP BY tier
"""

TABLE_SCAN_SQL = """
SELECT 'accounts' AS table_name, count(*)::BIGINT AS rows FROM accounts
UNION ALL SELECT 'contracts', count(*) FROM contracts
UNION ALL SELECT 'publication_groups', count(*) FROM publication_groups
UNION ALL SELECT 'publications', count(*) FROM publications
"""

PUBLICATIONS_LATEST_VERSION_SQL = """
SELECT DISTINCT id, group_id, name, created_at, first_online_at, updated_at FROM (
  SELECT *, max(updated_at) OVER (PARTITION BY id) AS latest FROM publications
) WHERE updated_at = latest
"""

"""Reference SQL (DuckDB dialect) for the clean table of publications and its quarantine."""

from __future__ import annotations

CURATED_PUBLICATIONS_SQL = """WITH latest AS (
  SELECT DISTINCT id, group_id, name, created_at, first_online_at, updated_at FROM publications
  QUALIFY rank() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), labels AS (
  SELECT account_id, list_sort(list(DISTINCT coalesce(tier, 'Unknown'))) AS tiers FROM contracts WHERE account_id IS NOT NULL GROUP BY account_id
)
SELECT p.*, g.account_id, coalesce(l.tiers, []) AS tiers,
  CASE WHEN g.id IS NULL THEN 'group_missing'
       WHEN g.account_id IS NULL OR g.account_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL) THEN 'account_missing'
       WHEN l.tiers IS NULL THEN 'contract_missing'
       WHEN p.first_online_at < p.created_at THEN 'online_before_created' END AS reason
FROM latest p LEFT JOIN publication_groups g ON g.id = p.group_id LEFT JOIN labels l ON l.account_id = g.account_id"""

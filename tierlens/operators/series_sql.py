"""Reference SQL (DuckDB dialect) for daily series, outlier removal and the zero-coefficient forecast."""

from __future__ import annotations

from tierlens.operators.attribution_sql import facts_cte

DAILY_CTE = f"""{facts_cte()},
daily AS (SELECT CAST(first_online_at AS DATE) AS timestamp, code AS tier, count(*) AS c FROM facts GROUP BY ALL)"""

FENCES_CTE = """q AS (SELECT quantile_cont(c, 0.25) AS q1, quantile_cont(c, 0.75) AS q3, count(*) AS n FROM daily),
fences AS (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi, n FROM q)"""

KEPT_CTE = f"""{DAILY_CTE},
{FENCES_CTE},
kept AS (SELECT d.* FROM daily d, fences f WHERE d.c >= f.lo AND d.c <= f.hi)"""

ALIGNED_CTE = f"""{KEPT_CTE},
idx AS (SELECT timestamp, row_number() OVER (ORDER BY timestamp) AS pos FROM (SELECT DISTINCT timestamp FROM kept)),
codes AS (SELECT DISTINCT tier FROM kept),
aligned AS (
  SELECT codes.tier::INTEGER AS tier, idx.timestamp::TIMESTAMP AS timestamp, idx.pos::INTEGER AS pos,
         k.c::DOUBLE AS value
  FROM idx CROSS JOIN codes
  LEFT JOIN kept k ON k.timestamp = idx.timestamp AND k.tier IS NOT DISTINCT FROM codes.tier)"""

GLOBAL_QUARTILES_SQL = f"""WITH {DAILY_CTE},
{FENCES_CTE}
SELECT q1::DOUBLE AS q1, q3::DOUBLE AS q3, iqr::DOUBLE AS iqr, lo::DOUBLE AS lower_fence,
       hi::DOUBLE AS upper_fence, n::BIGINT AS rows FROM fences"""


IQR_OUTLIER_FILTER_SQL = f"""WITH {KEPT_CTE}
SELECT timestamp, tier::INTEGER AS tier, c::BIGINT AS publication_count FROM kept"""

IQR_OUTLIER_FILTER_BY_TIER_SQL = f"""WITH {DAILY_CTE},
q AS (SELECT tier, quantile_cont(c, 0.25) AS q1, quantile_cont(c, 0.75) AS q3 FROM daily GROUP BY tier)
SELECT d.timestamp, d.tier::INTEGER AS tier, d.c::BIGINT AS publication_count
FROM daily d JOIN q ON q.tier IS NOT DISTINCT FROM d.tier
WHERE d.c >= q.q1 - 1.5 * (q.q3 - q.q1) AND d.c <= q.q3 + 1.5 * (q.q3 - q.q1)"""

ALIGNED_SERIES_SQL = f"""WITH {ALIGNED_CTE}
SELECT tier, timestamp, pos, value FROM aligned"""

TIER_PIVOT_SQL = f"""WITH {ALIGNED_CTE}
SELECT idx.timestamp::TIMESTAMP AS timestamp,
  max(k.c) FILTER (WHERE k.tier = 1)::BIGINT AS tier_1, max(k.c) FILTER (WHERE k.tier = 2)::BIGINT AS tier_2,
  max(k.c) FILTER (WHERE k.tier = 3)::BIGINT AS tier_3, max(k.c) FILTER (WHERE k.tier = 4)::BIGINT AS tier_4,
  max(k.c) FILTER (WHERE k.tier = 5)::BIGINT AS tier_5, max(k.c) FILTER (WHERE k.tier = 6)::BIGINT AS tier_6,
  max(k.c) FILTER (WHERE k.tier = 7)::BIGINT AS tier_7, max(k.c) FILTER (WHERE k.tier = 8)::BIGINT AS tier_8,
  max(k.c) FILTER (WHERE k.tier = 9)::BIGINT AS tier_9, max(k.c) FILTER (WHERE k.tier IS NULL)::BIGINT AS tier_null
FROM idx JOIN kept k ON k.timestamp = idx.timestamp GROUP BY idx.timestamp"""

ALL_TIERS_TOTAL_SQL = f"""WITH {KEPT_CTE}
SELECT timestamp::TIMESTAMP AS timestamp, sum(c)::BIGINT AS total FROM kept GROUP BY timestamp"""

FORECAST_TIER_SUBSET_SQL = f"""WITH {ALIGNED_CTE}
SELECT tier, timestamp, pos, value FROM aligned WHERE tier BETWEEN 1 AND 7"""

SERIES_TAIL_SQL = f"""WITH {ALIGNED_CTE}
SELECT tier, timestamp, pos, value FROM aligned
WHERE tier BETWEEN 1 AND 7 AND pos > (SELECT max(pos) FROM idx) - 30"""

FIXED_COEFFICIENT_FORECAST_SQL = f"""WITH {ALIGNED_CTE},
sub AS (SELECT tier, pos, coalesce(value, 0) AS v FROM aligned WHERE tier BETWEEN 1 AND 7),
info AS (SELECT max(pos) AS n, max(timestamp) AS last_day,
                (date_diff('day', min(timestamp), max(timestamp)) = count(*) - 1) AS consecutive FROM idx),
steps AS (SELECT h::INTEGER AS h, ceil(h / 12.0)::INTEGER AS k FROM range(1, 31) t(h))
SELECT s.tier, steps.h AS step,
       CASE WHEN info.consecutive THEN info.last_day + INTERVAL 1 DAY * steps.h END::TIMESTAMP AS timestamp,
       round_even(b.v + steps.k * (e.v - f.v), 0)::DOUBLE AS forecast
FROM (SELECT DISTINCT tier FROM sub) s CROSS JOIN steps CROSS JOIN info
JOIN sub b ON b.tier = s.tier AND b.pos = info.n + steps.h - 12 * steps.k
JOIN sub e ON e.tier = s.tier AND e.pos = info.n
JOIN sub f ON f.tier = s.tier AND f.pos = info.n - 12
WHERE info.n >= 13"""

FORECAST_SINK_SQL = FIXED_COEFFICIENT_FORECAST_SQL

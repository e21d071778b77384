"""Tier labels and numeric tier codes.

Raw tier values are free text typed by staff; they are compared exactly, so
case, space and hyphen variants are distinct tiers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine report labels, in the order the report form lists them.
REPORT_TIERS = (
    "basic",
    "bronze",
    "enterprise",
    "free",
    "gold",
    "gold-2021",
    "professional",
    "silver",
    "Unknown",
)

# Forecast codes of raw tier values; a null tier is code 9 and any other
# value (including the literal 'Unknown') has no code.
TIER_CODES = (
    ("basic", 1),
    ("bronze", 2),
    ("enterprise", 3),
    ("free", 4),
    ("gold", 5),
    ("gold-2021", 6),
    ("professional", 7),
    ("silver", 8),
)
NULL_TIER_CODE = 9

# Codes whose series are forecast.
FORECAST_CODES = (1, 2, 3, 4, 5, 6, 7)

UNKNOWN = "Unknown"


def tier_label(raw: Column | str) -> Column:
    """Report label of a raw tier: the value itself, or 'Unknown' when null."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.coalesce(raw, F.lit(UNKNOWN))


def tier_code(raw: Column | str) -> Column:
    """Integer forecast code of a raw tier value (1-8, 9 for null, else null)."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    expr = F.when(raw.isNull(), F.lit(NULL_TIER_CODE))
    for value, code in TIER_CODES:
        expr = expr.when(raw == F.lit(value), F.lit(code))
    return expr.otherwise(F.lit(None)).cast("int")


def resolve_tiers(tier: str | None) -> tuple[str, ...] | None:
    """Labels kept by a report's tier choice.

    ``'all'`` keeps the nine report labels; any other string keeps that one
    label; ``None`` keeps every label, including hidden ones.
    """
    if tier is None:
        return None
    if tier == "all":
        return REPORT_TIERS
    return (tier,)

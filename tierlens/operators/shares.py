"""Shares of a total and the late tier filter.

Shares are taken over every label, hidden ones included, and only then is the
tier choice applied, so a one-tier report shows the same shares as the full
one. The inputs here are per-label summaries (one row per key and distinct
tier value), so a window over the keys touches only those few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlens.functions.rounding import ratio_half_up


def with_share(df: DataFrame, value: str, share: str, keys: Sequence[str] = (), places: int = 4) -> DataFrame:
    """Add ``share = value / sum(value)`` within ``keys``, rounded half away from zero."""
    w = Window.partitionBy(*keys)
    total = F.sum(F.col(value)).over(w)
    return df.withColumn(share, ratio_half_up(F.col(value), total, places))


def tier_selection(df: DataFrame, tiers: Sequence[str] | None, column: str = "tier") -> DataFrame:
    """Keep rows whose label is one of ``tiers`` (exact match); ``None`` keeps all."""
    if tiers is None:
        return df
    return df.where(F.col(column).isin(list(tiers)))

"""Quartiles, Tukey fences and interquartile outlier removal.

Exact quartiles use Spark's ``percentile``: linear interpolation at position
``(n - 1) p`` over the sorted values, repeats counted. Its buffer holds one
entry per distinct value, and per-account or per-day counts have few distinct
values, so it aggregates map-side without holding a group's rows.
Approximate variants use ``percentile_approx``, whose result is always one of
the input values with rank error at most ``1 / accuracy`` of the group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlens.functions.rounding import round_half_even

FENCE_K = 1.5


def _fences(df: DataFrame, k: float) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return df.withColumn("iqr", iqr).withColumn("lower_fence", F.col("q1") - F.lit(k) * F.col("iqr")).withColumn(
        "upper_fence", F.col("q3") + F.lit(k) * F.col("iqr")
    )


def exact_quartiles(df: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """``*keys, q1, q3, rows``: exact interpolated quartiles of ``value``."""
    q = F.percentile(F.col(value).cast("double"), [0.25, 0.75])
    return df.groupBy(*keys).agg(q.alias("_q"), F.count(F.lit(1)).alias("rows")).select(
        *keys, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"), "rows"
    )


def approx_quartiles(df: DataFrame, value: str, keys: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """``*keys, q1, q3, rows``: quartiles within rank error ``rows / accuracy``."""
    q = F.percentile_approx(F.col(value), [0.25, 0.75], accuracy)
    return df.groupBy(*keys).agg(q.alias("_q"), F.count(F.lit(1)).alias("rows")).select(
        *keys,
        F.col("_q")[0].cast("double").alias("q1"),
        F.col("_q")[1].cast("double").alias("q3"),
        "rows",
    )


def tier_quartiles(activity: DataFrame, keys: Sequence[str] = (), k: float = FENCE_K) -> DataFrame:
    """Per key and label quartiles of per-account fact counts, with the fences.

    ``upper_bound = q3 + k (q3 - q1)`` is the reported Tukey fence;
    ``tier_pc_upper_bound`` rounds it half-to-even; ``scaled_q3_bound`` is
    ``q3 * k`` rounded the same way, a threshold no report shows.
    """
    q = exact_quartiles(activity, "publication_count", [*keys, "tier"])
    upper = F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))
    return q.select(
        *keys,
        "tier",
        "q1",
        "q3",
        upper.alias("upper_bound"),
        round_half_even(upper).alias("tier_pc_upper_bound"),
        round_half_even(F.col("q3") * F.lit(k)).alias("scaled_q3_bound"),
    )


def nearest_rank_quartiles(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """Quartiles that are input values: those whose rank is nearest to 0.25 and 0.75 of the row count.

    Works on how often each distinct value occurs, not on single rows.
    """
    often = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(*keys).orderBy(value))
    rows = F.sum("_n").over(Window.partitionBy(*keys))
    ranked = often.select(*keys, value, upto.alias("_upto"), rows.alias("_rows"))
    at = lambda p: F.min(F.when(F.col("_upto") >= F.greatest(F.lit(1), F.round(F.col("_rows") * p)), F.col(value))).cast("double")
    return ranked.groupBy(*keys).agg(at(0.25).alias("q1"), at(0.75).alias("q3"))


def approx_tier_quartiles(activity: DataFrame, keys: Sequence[str] = (), k: float = FENCE_K):
    """Per-label quartiles of per-account counts without interpolation, and their fence."""
    q = nearest_rank_quartiles(activity, "publication_count", [*keys, "tier"])
    upper = F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))
    return q.select(*keys, "tier", "q1", "q3", upper.alias("upper_bound"))


def global_quartiles(daily: DataFrame, value: str = "publication_count", k: float = FENCE_K, by: Sequence[str] = ()):
    """Quartiles, IQR and both Tukey fences of ``value``: ``*by, q1, q3, iqr, lower_fence, upper_fence, rows``."""
    q = _fences(exact_quartiles(daily, value, by), k)
    return q.select(*by, "q1", "q3", "iqr", "lower_fence", "upper_fence", "rows")


def approx_global_quartiles(daily: DataFrame, value: str = "publication_count", k: float = FENCE_K, accuracy=10000):
    """As :func:`global_quartiles` with approximate quartiles; ``rows`` stays exact."""
    q = _fences(approx_quartiles(daily, value, (), accuracy), k)
    return q.select("q1", "q3", "iqr", "lower_fence", "upper_fence", "rows")


def iqr_outlier_filter(daily: DataFrame, value: str = "publication_count", k: float = FENCE_K) -> DataFrame:
    """Rows whose ``value`` lies within the fences of all rows pooled, bounds kept.

    The fences are one global aggregate, evaluated in one job (a single row
    comes back) and applied as constants: no join and no single-partition
    window.
    """
    fences = global_quartiles(daily, value, k).select("lower_fence", "upper_fence").first()
    lo, hi = (None, None) if fences is None else (fences["lower_fence"], fences["upper_fence"])
    v = F.col(value)
    return daily.where((v >= F.lit(lo)) & (v <= F.lit(hi)))


def iqr_outlier_filter_by(daily: DataFrame, by: Sequence[str], value: str = "publication_count", k: float = FENCE_K):
    """Rows within fences computed separately per ``by`` group (null is a group).

    Group fences are one row per group; they are joined back with null-safe
    equality on the group keys.
    """
    fences = global_quartiles(daily, value, k, by).select(
        *[F.col(b).alias(f"_f_{b}") for b in by], "lower_fence", "upper_fence"
    )
    cond = None
    for b in by:
        c = daily[b].eqNullSafe(fences[f"_f_{b}"])
        cond = c if cond is None else cond & c
    v = F.col(value)
    joined = daily.join(fences, cond, "inner")
    return joined.where((v >= F.col("lower_fence")) & (v <= F.col("upper_fence"))).select(*daily.columns)

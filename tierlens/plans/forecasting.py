"""From publications to per-tier forecasts.

daily counts per (day, code) -> pooled interquartile outlier removal -> shared
position index and aligned series -> forecast codes 1-7 -> one grouped fit per
series. Outlier fences pool every code (8, 9 and null too) before any code is
selected, and alignment also happens before selection, so positions where only
other codes kept a row are holes in the forecast series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.functions.rounding import round_half_even
from tierlens.functions.tiers import FORECAST_CODES
from tierlens.functions.time import DateRange
from tierlens.operators.activity import daily_tier_counts
from tierlens.operators.forecast import (
    HORIZON,
    fit_models,
    forecast_accuracy,
    forecast_backtest,
    forecast_rows,
    history_with_forecast,
)
from tierlens.operators.quantiles import iqr_outlier_filter, iqr_outlier_filter_by
from tierlens.operators.series import aligned_series, forecast_tier_subset, series_tail
from tierlens.plans.reports import DEFAULT_END, DEFAULT_START
from tierlens.session import shared_root
from tierlens.sources.tables import Tables


def cleaned_daily_counts(tables: Tables, start=DEFAULT_START, end=DEFAULT_END, by_tier: bool = False) -> DataFrame:
    """Daily per-code counts with outliers removed (pooled fences, or per code).

    The daily counts (at most one row per day and code) are checkpointed to
    the shared checkpoint folder as soon as they are built, so the fences, the
    alignment, the fits and the index metadata all read that small table and
    publications are scanned once per pipeline.
    """
    shared_root(tables.publications.sparkSession)
    daily = daily_tier_counts(tables, DateRange.of(start, end)).checkpoint(eager=True)
    if by_tier:
        return iqr_outlier_filter_by(daily, ["tier"])
    return iqr_outlier_filter(daily)


def tier_series(tables: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Aligned series of the forecast codes: ``tier, timestamp, pos, value``."""
    return forecast_tier_subset(aligned_series(cleaned_daily_counts(tables, start, end)))


def tier_models(series: DataFrame, **kw) -> DataFrame:
    """One fitted model per forecast code, each in its own partition."""
    return fit_models(series, ["tier"], partitions=len(FORECAST_CODES), **kw)


def tier_forecast(tables: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Rounded 30-step forecasts of codes 1-7: ``tier, step, timestamp, forecast, status``."""
    series = tier_series(tables, start, end)
    rows = forecast_rows(tier_models(series), series, ["tier"])
    return rows.withColumn("forecast", round_half_even("forecast"))


def tier_forecast_unrounded(tables: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    series = tier_series(tables, start, end)
    rows = forecast_rows(tier_models(series), series, ["tier"])
    return rows.where(F.col("status").isin("ok", "not_converged", "constant")).select(
        "tier", "step", "timestamp", "forecast"
    )


def tier_history_with_forecast(tables: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The last 30 positions of each series followed by its rounded forecast."""
    aligned = aligned_series(cleaned_daily_counts(tables, start, end))
    series = forecast_tier_subset(aligned)
    tail = series_tail(aligned, HORIZON)
    rows = forecast_rows(tier_models(series), series, ["tier"]).withColumn("forecast", round_half_even("forecast"))
    return history_with_forecast(tail, rows, series, ["tier"])


def tier_backtest(tables: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    series = tier_series(tables, start, end)
    return forecast_backtest(series, ["tier"], partitions=len(FORECAST_CODES))


def tier_forecast_accuracy(tables: Tables, start=DEFAULT_START, end=DEFAULT_END, holdouts=(7, 14, HORIZON)) -> DataFrame:
    """Backtest error of codes 1-7 at each hold-out length, against the naive seasonal forecast.

    Shows how far ahead the fitted forecasts stay better than repeating last
    season's change, which is the horizon a forecast report can support.
    """
    series = tier_series(tables, start, end)
    return forecast_accuracy(series, ["tier"], holdouts, partitions=len(FORECAST_CODES))

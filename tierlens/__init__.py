"""Subscription-tier analytics on Spark.

From four operational tables (accounts, contracts, publication groups and
publications) the package computes per-tier overview and monthly reports,
daily activity series per tier code, outlier-cleaned aligned series and
seasonal ARIMA forecasts, plus audits, incremental and streaming variants.

Every public function maps DataFrames to DataFrames; nothing is collected to
the driver except bounded control values (a handful of batch bounds).
"""

from tierlens.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]

"""End-to-end plans: reports, report bundles, incremental counts, forecasts."""

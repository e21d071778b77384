"""Column expressions shared by the operators: tiers, time buckets, rounding."""

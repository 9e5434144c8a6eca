"""Allocation analytics: time series, per-fund metrics, market-wide statistics and fund comparisons."""

"""Readers for the Parquet feeds and for delivered CSV files and ZIP archives."""

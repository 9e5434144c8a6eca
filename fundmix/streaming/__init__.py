"""Structured Streaming jobs that incrementally update warehouse tables.

Filings can arrive months late and late data must not be dropped, so no stream uses a watermark. Small
state (one row per week or per delivery) is kept in Spark's state store. When state grows with the data,
the target table serves as the state: each micro-batch is merged into only the affected partitions, and
executors hold no state between batches.
"""

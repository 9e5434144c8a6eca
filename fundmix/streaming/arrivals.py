"""Streaming jobs based on arrival time: weekly counts, filing sessions and matching to net asset declarations."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundmix.columns import FUND, MONTH, NET_ASSETS, RECEIVED_AT, TYPE, VALUE
from fundmix.functions.amounts import sum_money
from fundmix.functions.months import month_to_date, epoch_micros
from fundmix.operators.ordering import large_keys, running_totals
from fundmix.operators.positions import drop_null_keys
from fundmix.storage.warehouse import Release, Warehouse
from fundmix.streaming.runner import (
    merge_batches,
    merge_updates,
    union_with_stored_rows,
)

WEEKLY_ARRIVALS = "weekly_arrivals"
SESSIONS = "filing_sessions"
ARRIVAL_LOG = "arrival_log"
NET_ASSET_MATCHES = "net_asset_matches"

# Rows are overdue if received on or after this day of the month following their reference month.
OVERDUE_FROM_DAY = 11

_PORTFOLIO_KEYS = [FUND, MONTH]
_MICROSECOND = timedelta(microseconds=1)


def count_weekly_arrivals(
    positions: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Sum value and count total, overdue and null-key rows per arrival week (starting Monday) and reference month."""
    received_date = F.col(RECEIVED_AT).cast("date")
    weekly_df = positions.groupBy(
        F.trunc(received_date, "week").alias("week_start"), MONTH
    ).agg(
        F.count("*").alias("position_rows"),
        sum_money(VALUE).alias("total_value"),
        F.count_if(
            received_date
            >= F.add_months(month_to_date(F.col(MONTH), OVERDUE_FROM_DAY), 1)
        ).alias("overdue_rows"),
        F.count_if(F.col(FUND).isNull() | F.col(TYPE).isNull()).alias("keyless_rows"),
    )

    def merge_batch(updates_df: DataFrame, release: Release) -> None:
        release.upsert(WEEKLY_ARRIVALS, updates_df, ["week_start", MONTH])

    return merge_updates(weekly_df, warehouse, "weekly_arrivals", merge_batch, every)


def track_filing_sessions(
    positions: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    gap_hours: int = 6,
) -> StreamingQuery:
    """Sessionize each portfolio's rows, ending a session after more than ``gap_hours`` of inactivity.

    Rows are pre-aggregated into time buckets no longer than the gap, so no bucket can span two sessions.
    This leaves only a few rows per fund per day for the window that merges buckets with each other and with
    the stored sessions. A late row can merge two existing sessions.
    """

    def merge_batch(batch_df: DataFrame, release: Release) -> None:
        bucket_cols = [
            F.col(RECEIVED_AT).cast("date").alias("day"),
            F.floor(F.hour(RECEIVED_AT) / gap_hours).alias("slot"),
        ]
        buckets_df = batch_df.groupBy(*_PORTFOLIO_KEYS, *bucket_cols).agg(
            F.min(RECEIVED_AT).alias("session_start"),
            F.max(RECEIVED_AT).alias("session_end"),
            F.count("*").alias("position_rows"),
            sum_money(VALUE).alias("total_value"),
        )
        intervals_df = union_with_stored_rows(
            buckets_df.drop("day", "slot"), release, SESSIONS, _PORTFOLIO_KEYS, MONTH
        )
        release.upsert(
            SESSIONS,
            _merge_sessions(intervals_df, timedelta(hours=gap_hours)),
            _PORTFOLIO_KEYS,
            MONTH,
        )

    input_df = drop_null_keys(positions).select(*_PORTFOLIO_KEYS, RECEIVED_AT, VALUE)
    return merge_batches(input_df, warehouse, "filing_sessions", merge_batch, every)


def _merge_sessions(intervals_df: DataFrame, gap: timedelta) -> DataFrame:
    portfolio_window = Window.partitionBy(*_PORTFOLIO_KEYS).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        portfolio_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "after_silence", F.col("session_start") > max_previous_end + F.lit(gap)
        )
        .withColumn("session_no", F.count_if("after_silence").over(portfolio_window))
        .groupBy(*_PORTFOLIO_KEYS, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("position_rows").alias("position_rows"),
            sum_money("total_value").alias("total_value"),
        )
        .drop("session_no")
    )


def match_net_assets(
    positions: DataFrame,
    declarations: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    within: timedelta = timedelta(hours=72),
) -> StreamingQuery:
    """For each declaration, count and sum its portfolio's positions received up to ``within`` before or after it.

    A stream-stream outer join requires a watermark and would pair every position with every declaration.
    Instead, both streams are aggregated by timestamp into one log, from which the affected portfolios are matched.
    """
    positions_df = drop_null_keys(positions).select(
        *_PORTFOLIO_KEYS, RECEIVED_AT, VALUE
    )
    declarations_df = drop_null_keys(declarations, [FUND, NET_ASSETS]).select(
        *_PORTFOLIO_KEYS, RECEIVED_AT, NET_ASSETS
    )

    def merge_batch(batch_df: DataFrame, release: Release) -> None:
        events_df = batch_df.groupBy(*_PORTFOLIO_KEYS, RECEIVED_AT, NET_ASSETS).agg(
            F.count_if(F.col(NET_ASSETS).isNull()).alias("rows"),
            sum_money(VALUE).alias("value"),
        )
        events_df = release.shared(events_df)
        log_df = union_with_stored_rows(
            events_df, release, ARRIVAL_LOG, _PORTFOLIO_KEYS, MONTH
        )
        skewed_keys_df = release.staged(large_keys(log_df, _PORTFOLIO_KEYS))
        release.append(ARRIVAL_LOG, events_df, MONTH)
        release.upsert(
            NET_ASSET_MATCHES,
            _matches(log_df, skewed_keys_df, within),
            _PORTFOLIO_KEYS,
            MONTH,
        )

    combined_df = positions_df.unionByName(declarations_df, allowMissingColumns=True)
    return merge_batches(
        combined_df, warehouse, "net_asset_matches", merge_batch, every
    )


def _matches(
    log_df: DataFrame, skewed_keys_df: DataFrame, within: timedelta
) -> DataFrame:
    """Compute each declaration's matched totals as the running totals at its window's end minus those at its start.

    Portfolios in ``skewed_keys_df`` are summed in time buckets so that none is processed by a single task.
    """
    bucket_micros = timedelta(minutes=10) // _MICROSECOND
    running_totals_df = running_totals(
        _build_event_timeline(log_df, within),
        _PORTFOLIO_KEYS,
        "instant",
        bucket_micros,
        ["rows", "value"],
        skewed_keys_df,
    )

    def sum_between_bounds(measure_col: str) -> Column:
        # A declaration received in multiple batches has duplicate boundary rows, which share the same running total.
        is_end = F.col("is_end")
        total = F.col(measure_col)
        return F.max(F.when(is_end, total)) - F.max(F.when(~is_end, total))

    by_declaration = drop_null_keys(running_totals_df, [NET_ASSETS]).groupBy(
        *_PORTFOLIO_KEYS, "declared_at", NET_ASSETS
    )
    return by_declaration.agg(
        sum_between_bounds("rows").alias("matched_rows"),
        sum_between_bounds("value").alias("matched_value"),
    )


def _build_event_timeline(log_df: DataFrame, within: timedelta) -> DataFrame:
    """Emit each arrival at its ``instant`` and each declaration at both window bounds, in one pass over the log.

    ``is_end`` distinguishes the two bounds and is null for arrivals. Declarations add no rows or value to the totals.
    """
    is_declaration = F.col(NET_ASSETS).isNotNull()
    is_end = F.col("is_end")
    tolerance_micros = within // _MICROSECOND
    return (
        log_df.withColumn("instant", epoch_micros(F.col(RECEIVED_AT)))
        .withColumn("declared_at", F.when(is_declaration, F.col(RECEIVED_AT)))
        .withColumn(
            "is_end", F.explode_outer(F.when(is_declaration, F.lit([False, True])))
        )
        .withColumn(
            "instant",
            F.col("instant")
            + F.when(is_end, tolerance_micros)
            .when(~is_end, -tolerance_micros - 1)
            .otherwise(0),
        )
        .drop(RECEIVED_AT)
    )

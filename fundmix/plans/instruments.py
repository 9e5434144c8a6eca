"""Build an instrument directory from the attribute values most frequently reported by funds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmix.columns import DESCRIPTION, FUND, INSTRUMENT, ISSUER, MONTH, TYPE
from fundmix.operators.positions import drop_null_keys
from fundmix.operators.skew import join_summary
from fundmix.storage.scratch import Saved, scratch_scope
from fundmix.storage.target import Mode, Target

INSTRUMENTS = "instrument_directory"
CONFLICTS = "instrument_conflicts"

_CONSENSUS_COLUMNS = [TYPE, ISSUER, DESCRIPTION]


def publish_instruments(
    positions: DataFrame, target: Target, mode: Mode = "error"
) -> DataFrame:
    """Publish each instrument's consensus type, issuer and description, along with any conflicting positions.

    Each attribute takes the value reported in the most fund-months (the smallest on ties), so duplicate rows and
    large funds carry no extra weight. A position conflicts if its type or issuer differs. Returns the directory.
    """
    holdings = drop_null_keys(positions, [FUND, INSTRUMENT])
    with scratch_scope():
        consensus = Saved(
            _resolve_consensus(
                Saved(
                    holdings.groupBy(
                        INSTRUMENT, FUND, MONTH, *_CONSENSUS_COLUMNS
                    ).count()
                ).rows
            )
        ).rows
        lookup = consensus.selectExpr(
            INSTRUMENT, f"{TYPE} AS agreed_type", f"{ISSUER} AS agreed_issuer", "rows"
        )
        is_conflict = (F.col(TYPE) != F.col("agreed_type")) | (
            F.col(ISSUER) != F.col("agreed_issuer")
        )
        conflicts = Saved(
            join_summary(holdings, lookup, [INSTRUMENT], "rows")
            .filter(is_conflict)
            .drop("rows")
        ).rows
        with_counts = consensus.join(
            conflicts.groupBy(INSTRUMENT).count(), INSTRUMENT, "left"
        )
        directory = with_counts.withColumn(
            "conflicting_rows", F.zeroifnull("count")
        ).drop("count", "rows")
        target.publish({INSTRUMENTS: directory, CONFLICTS: conflicts}, mode)
    return target.read(INSTRUMENTS)


def _resolve_consensus(reports: DataFrame) -> DataFrame:
    def most_frequent(name: str) -> Column:
        return F.min_by(
            "text", F.when(F.col("field") == name, F.struct(-F.col("count"), "text"))
        ).alias(name)

    votes = drop_null_keys(
        reports.unpivot([INSTRUMENT, FUND, MONTH], _CONSENSUS_COLUMNS, "field", "text"),
        ["text"],
    ).distinct()
    consensus = (
        votes.groupBy(INSTRUMENT, "field", "text")
        .count()
        .groupBy(INSTRUMENT)
        .agg(*map(most_frequent, _CONSENSUS_COLUMNS))
    )
    instrument_stats = reports.groupBy(INSTRUMENT).agg(
        F.min(MONTH).alias("first_month"),
        F.max(MONTH).alias("last_month"),
        F.count_distinct(FUND).alias("funds"),
        F.sum("count").alias("rows"),
    )
    return consensus.join(instrument_stats, INSTRUMENT, "right")

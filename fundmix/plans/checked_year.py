"""Run a year of loads with key validation and log each run's effect on the published outputs."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmix.columns import BLOCK, MONTH
from fundmix.functions.months import list_months
from fundmix.operators.integrity import PRIMARY_KEY, KeyViolationError
from fundmix.plans.etl import EXTRACT, EtlOptions, run_annual, run_monthly
from fundmix.plans.publish import TABLE_NAMES
from fundmix.sources.deliveries import DecodedMonths, DeliveryError
from fundmix.storage.directory import Directory
from fundmix.storage.scratch import scratch_scope

_RUN_LOG_SCHEMA = pa.schema(
    {
        "period": pa.int32(),
        "status": pa.string(),
        "records": pa.int64(),
        "offending_funds": pa.int64(),
        "extract_rows": pa.int64(),
        "long_rows": pa.int64(),
        "extract_columns": pa.string(),
    }
)


def run_checked_year(
    spark: SparkSession, year: int, source: DataFrame | str, output: str
) -> DataFrame:
    """Run each monthly load and then the annual load into the same ``output``, and return one log row per run.

    ``status`` is 'published', or 'bad_input' or 'key_violation' for a rejected run, which leaves the output
    unchanged. The last three columns describe the output after the run, and are null while it is empty.
    """
    with scratch_scope():
        log = _run_periods(
            spark, year, DecodedMonths(spark, source, list_months(year)), output
        )
    return spark.createDataFrame(pa.Table.from_pylist(log, _RUN_LOG_SCHEMA))


def _run_periods(
    spark: SparkSession, year: int, source: DecodedMonths, output: str
) -> list[dict]:
    record_counts = dict(source.deliveries.groupBy(MONTH).sum("good_records").collect())
    record_counts[year], log = sum(record_counts.values()), []
    for period in [*list_months(year), year]:
        job, period_args = (
            (run_annual, [year])
            if period == year
            else (run_monthly, divmod(period, 100))
        )
        try:
            job(
                spark,
                *period_args,
                source,
                output,
                "overwrite",
                EtlOptions(validate=True)
            )
            outcome = {
                "status": "published",
                "records": record_counts[period],
                "offending_funds": 0,
            }
        except DeliveryError:
            outcome = {"status": "bad_input"}
        except KeyViolationError as error:
            violation_count = (
                error.findings(spark).filter(F.col("key") == PRIMARY_KEY).count()
            )
            outcome = {
                "status": "key_violation",
                "records": record_counts[period],
                "offending_funds": violation_count,
            }
        log.append(
            {"period": period, **outcome, **_summarize_output(Directory(spark, output))}
        )
    return log


def _summarize_output(directory: Directory) -> dict:
    if not directory.has(EXTRACT):
        return {}
    extract = directory.read_csv(EXTRACT)
    return {
        "extract_rows": extract.count(),
        "long_rows": directory.read(TABLE_NAMES.long).count(),
        "extract_columns": ",".join(sorted(set(extract.columns) - {MONTH, BLOCK})),
    }

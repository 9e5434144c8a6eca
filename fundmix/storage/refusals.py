"""Fail a job on invalid input and save a report of all validation findings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from fundmix.storage.scratch import Saved, new_scratch_path, scratch_scope

_MAX_FINDINGS_IN_MESSAGE = 20


class RefusalError(Exception):
    """Raised when validation fails, before the job writes any output.

    The message lists the first findings; ``report`` is the path to a Parquet table containing all of them.
    """

    report: str

    def findings(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.report)

    @classmethod
    def raise_for(
        cls,
        findings_df: DataFrame,
        heading: str,
        order_by: Sequence[str],
        message_col: Column,
    ) -> None:
        """If there are any findings, write them to the shared scratch directory and raise."""
        with scratch_scope():
            saved_findings = Saved(findings_df)
            if not saved_findings.count:
                return
            messages = [
                row[0]
                for row in saved_findings.rows.orderBy(*order_by)
                .limit(_MAX_FINDINGS_IN_MESSAGE)
                .select(message_col)
                .collect()
            ]
            report_path = new_scratch_path(findings_df.sparkSession, "refusal")
            saved_findings.rows.write.parquet(report_path)
            error = cls(
                "\n  ".join(
                    [f"{heading}; the full list is in {report_path}", *messages]
                )
            )
            error.report = report_path
            raise error

"""Rejected row handling: fail the job unless a quarantine directory is configured."""

from pyspark.sql import DataFrame

MAX_ERROR_EXAMPLES = 3


class RejectedRowsError(ValueError):
    """The input contains rows that fail validation. This error is not retryable."""


def quarantine_rows(
    rejected_df: DataFrame, name: str, quarantine_dir: str | None, shown: list[str]
) -> DataFrame:
    """Write ``rejected_df`` to ``<quarantine_dir>/<name>.parquet`` and read it back.

    Without a quarantine directory, any rejected row raises an error listing the ``shown`` columns
    of a few sample rows. Full rows are kept out of logs because they contain card numbers.
    """
    if quarantine_dir is None:
        examples = [
            row.asDict() for row in rejected_df.select(*shown).take(MAX_ERROR_EXAMPLES)
        ]
        if examples:
            raise RejectedRowsError(
                f"{name} has rows that cannot be accepted, such as {examples}"
            )
        return rejected_df.limit(0)
    path = f"{quarantine_dir}/{name}.parquet"
    rejected_df.write.mode("overwrite").parquet(path)
    return rejected_df.sparkSession.read.schema(rejected_df.schema).parquet(path)


def set_aside(
    rejected_df: DataFrame, name: str, quarantine_dir: str | None, shown: list[str]
) -> int:
    """Call ``quarantine_rows`` and return the number of quarantined rows."""
    return quarantine_rows(rejected_df, name, quarantine_dir, shown).count()

"""Ingest job: load five CSV inputs into typed staging tables."""

from collections import ChainMap
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from fareflow.jobs.runs import Metrics
from fareflow.operators.combine import count_rows_by_label, union_with_label
from fareflow.plans.deliveries import (
    Delivery,
    split_valid_invalid,
    validate_rows,
    cast_fields,
)
from fareflow.plans.lookups import parse_assignments
from fareflow.schemas import ASSIGNMENTS, FEEDS, LOOKUPS, TABLES, Feed, to_string_schema
from fareflow.scratch import Scratch
from fareflow.session import run_concurrently
from fareflow.sources.csv import read_records
from fareflow.sources.files import exists
from fareflow.sources.quarantine import quarantine_rows
from fareflow.sources.spelling import ParseOptions
from fareflow.sources.tables import TableStore, create_empty_dataframe

INPUTS = {**{feed.table: feed.fields for feed in FEEDS}, **LOOKUPS}


@dataclass(frozen=True)
class InputFiles:
    """Reader for inputs stored at ``<root>/<prefix><name>.csv``, each a file or a directory.

    Tap records include ``line_no``, their position in the feed.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    spelling: ParseOptions = ParseOptions()

    def text(self, name: str) -> DataFrame:
        """Read an input as string columns, converting all missing-value markers to null."""
        return cast_fields(
            self._records(name, lenient=False), to_string_schema(INPUTS[name])
        )

    def triaged(self, name: str) -> DataFrame:
        """Read and cast an input, keeping the raw text of invalid rows in ``rejected``."""
        return validate_rows(self._records(name, lenient=True), INPUTS[name])

    def typed(self, name: str, scratch: Scratch | None = None) -> Delivery:
        """Parse an input once and split it into typed valid rows and invalid rows."""
        return split_valid_invalid(
            (scratch or Scratch(self.spark)).materialize(self.triaged(name))
        )

    def deliveries(self, scratch: Scratch) -> dict[Feed, Delivery]:
        """Read both tap feeds as typed deliveries."""
        return run_concurrently(
            self.spark, lambda feed: self.typed(feed.table, scratch), FEEDS
        )

    def lookups(self) -> DataFrame:
        """Union the valid rows of the three lookups, labeled by a ``lookup`` column."""
        return union_with_label(
            "lookup", {name: self.typed(name).readable for name in LOOKUPS}
        )

    def assignments(self, strict: bool = True) -> DataFrame:
        """Read the assignments with parsed dates and normalized vehicle ids."""
        return parse_assignments(self.text(ASSIGNMENTS), strict)

    def _records(self, name: str, lenient: bool) -> DataFrame:
        path = f"{self.root}/{self.prefix}{name}.csv"
        schema = INPUTS[name]
        records_df = read_records(self.spark, path, schema.names, lenient=lenient)
        if name in LOOKUPS:
            records_df = records_df.drop("line_no")
        return self.spelling.to_standard(records_df, schema)


def ingest(
    inputs: InputFiles, staging: TableStore, quarantine_dir: str | None = None
) -> Metrics:
    """Overwrite the five staging tables with the typed inputs and return their row counts.

    Rows are written once to a temporary directory next to the tables and swapped in after all
    inputs are validated. Staging is therefore left unchanged if a file is missing, or if a row
    is invalid and no quarantine is configured.
    """
    spark = inputs.spark
    with Scratch(spark) as scratch:
        temp_dir = staging.draft_folder(scratch)
        valid_paths = {name: f"{temp_dir}/{name}/readable=true" for name in INPUTS}

        def stage_input(name: str) -> dict[tuple[str, str], DataFrame]:
            parsed_df = inputs.triaged(name).withColumn("readable", isnull("rejected"))
            writer = parsed_df.write.partitionBy("readable").mode("overwrite")
            writer.option("partitionOverwriteMode", "static").parquet(
                f"{temp_dir}/{name}"
            )
            if not exists(spark, valid_paths[name]):
                create_empty_dataframe(spark, TABLES[name]).write.parquet(
                    valid_paths[name]
                )
            written_df = spark.read.schema(parsed_df.schema).parquet(
                f"{temp_dir}/{name}"
            )
            invalid_df = split_valid_invalid(
                written_df.filter(~col("readable")).drop("readable")
            ).unreadable
            rejected_df = quarantine_rows(
                invalid_df, name, quarantine_dir, invalid_df.columns[:2]
            )
            return {(name, "input"): written_df, (name, "set_aside"): rejected_df}

        counts = count_rows_by_label(
            ChainMap(*run_concurrently(spark, stage_input, INPUTS).values())
        )
        staging.switch_to(valid_paths)
    return {
        name: {metric: counts[name, metric] for metric in ("input", "set_aside")}
        for name in INPUTS
    }


def read_staged_inputs(staging: TableStore) -> dict[str, DataFrame]:
    """Read all five staging tables, keyed by input name."""
    return {name: staging.read(name) for name in INPUTS}

"""Streaming ingestion: parse tap files as they land and append them to staging exactly once."""

import re
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, when
from pyspark.sql.streaming import StreamingQuery

from fareflow.plans.deliveries import split_valid_invalid, validate_rows
from fareflow.schemas import MALFORMED_COLUMN, Feed
from fareflow.scratch import Scratch
from fareflow.sources.batches import AppendTable
from fareflow.sources.csv import read_records, with_malformed_column
from fareflow.streaming.runner import start_foreach_batch

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")


@dataclass
class IngestStream:
    """Ingests one feed into ``root``, a directory that downstream streams can read taps from."""

    spark: SparkSession
    root: str
    feed: Feed

    @property
    def staged(self) -> AppendTable:
        """The staging table of valid, typed rows, including duplicates and failed taps."""
        return AppendTable(
            self.spark, f"{self.root}/{self.feed.table}", self.feed.table_schema
        )

    @property
    def quarantine(self) -> AppendTable:
        """The quarantine table of invalid rows, stored as raw strings."""
        path = f"{self.root}/quarantine/{self.feed.delivery}"
        return AppendTable(
            self.spark, path, with_malformed_column(self.feed.delivery_schema)
        )

    def start(
        self, landing_dir: str, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Watch ``<landing_dir>/<delivery>`` for CSV files with ``line_no`` and the tap fields.

        The stream contains only file paths. Each micro-batch reads the files the same way as the
        daily job, so a large file is split across many tasks.
        """
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        files_df = reader.load(f"{landing_dir}/{self.feed.delivery}").filter(
            "length > 0"
        )
        checkpoint_dir = f"{self.root}/_checkpoint/{self.feed.name}"
        return start_foreach_batch(
            files_df.select("path"), self.absorb, checkpoint_dir, interval
        )

    def absorb(self, files_df: DataFrame, batch: int) -> None:
        """Append each row of a micro-batch's files to either staging or quarantine."""
        paths = [
            _GLOB_CHARACTER.sub(r"\\\g<0>", row.path) for row in files_df.collect()
        ]
        columns = self.feed.delivery_schema.names
        raw_df = read_records(self.spark, paths, columns, lenient=True, place="place")
        with Scratch(self.spark) as scratch:
            validated_df = scratch.materialize(
                validate_rows(_parse_line_no(raw_df), self.feed.fields)
            )
            valid_df, invalid_df = split_valid_invalid(validated_df)
            self.staged.append(valid_df, batch)
            self.quarantine.append(invalid_df, batch)


def _parse_line_no(raw_df: DataFrame) -> DataFrame:
    """Cast ``line_no`` to long, marking the record as malformed if it is missing or invalid."""
    fields_df = raw_df.drop("place")
    line_no = col("line_no").try_cast("long")
    record_text = concat_ws(",", *fields_df.drop(MALFORMED_COLUMN).columns)
    malformed = coalesce(MALFORMED_COLUMN, when(line_no.isNull(), record_text))
    return fields_df.withColumns({"line_no": line_no, MALFORMED_COLUMN: malformed})

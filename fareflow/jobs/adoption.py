"""Build reports from staging tables populated by an external system."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from fareflow.jobs.runs import Metrics
from fareflow.jobs.transform import transform_feeds
from fareflow.schemas import Feed
from fareflow.sources.tables import TableStore, require_columns


@dataclass(frozen=True)
class ExternalTable:
    """An external table containing a feed's sixteen columns.

    ``order`` lists the sort columns that determine which duplicate comes first. They are compared
    as stored, ascending with nulls last, and do not have to be part of the tap schema.
    """

    name: str
    order: Sequence[str]

    def read(self, source: TableStore, feed: Feed) -> DataFrame:
        """Read the tap columns, using a composite sort key as ``line_no``.

        Deduplication only needs relative order, so this avoids sorting and numbering the table.
        """
        if not self.order:
            raise ValueError(f"{self.name} needs at least one order column")
        df = source.load(self.name)
        require_columns(df.columns, [*feed.fields.names, *self.order], self.name)
        sort_cols = [
            col for name in self.order for col in (df[name].isNull(), df[name])
        ]
        sort_key = struct(*[col.alias(f"part{i}") for i, col in enumerate(sort_cols)])
        tap_cols = [df[f.name].cast(f.dataType).alias(f.name) for f in feed.fields]
        return df.select(struct(sort_key.alias(feed.name)).alias("line_no"), *tap_cols)


def adopt_staging(
    source: TableStore,
    tables: Mapping[Feed, ExternalTable],
    lookups: TableStore,
    results: TableStore,
    quarantine_dir: str | None = None,
) -> Metrics:
    """Run the transform job on external tables without modifying them."""
    staged_dfs = {feed: table.read(source, feed) for feed, table in tables.items()}
    return transform_feeds(staged_dfs, lookups, results, quarantine_dir)

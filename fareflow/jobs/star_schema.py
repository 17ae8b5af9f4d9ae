"""Star schema of tap facts with card, card-type and place dimensions, loaded per delivery.

Reporting tools join on compact, stable surrogate keys. The fact table contains no card numbers.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lit,
    monotonically_increasing_id,
    stack,
    when,
)

from fareflow.jobs.runs import Metrics
from fareflow.operators.combine import union_with_label
from fareflow.operators.dedup import filter_new_rows
from fareflow.plans.deliveries import Delivery, read_deliveries, quarantine_invalid_rows
from fareflow.plans.taps import (
    CARD_COLUMN,
    with_derived_columns,
    column_or_default,
    deduplicate_taps,
    is_feed,
    is_successful,
    read_staged_taps,
    union_by_feed,
)
from fareflow.schemas import BUS, DATE, BOOLEAN, LONG, TEXT, Feed, layout
from fareflow.scratch import Scratch
from fareflow.session import run_concurrently
from fareflow.sources.batches import AppendTable

MISSING_KEY = 0

_TAP_KEY = ["uuid", "feed"]
_FACT_FIELDS = {
    "feed": TEXT,
    "line_no": LONG,
    "tanggal": DATE,
    "gate_in_boo": BOOLEAN,
    "fare_int": LONG,
}


@dataclass(frozen=True)
class Dimension:
    """A dimension with one surrogate key per combination of the ``scope`` and ``value`` columns."""

    name: str
    value: str
    scope: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def columns(self) -> list[str]:
        return [*self.scope, self.value]


DIMENSIONS = (
    Dimension("card", CARD_COLUMN),
    Dimension("card_type", "card_type_var"),
    Dimension("place", "place", scope=("feed",)),
)


@dataclass(frozen=True)
class Warehouse:
    """Append-only fact and dimension tables under ``root``.

    A separate table tracks every delivered tap id, including failed taps, because their later
    duplicates must also be dropped. That table is written last and commits the load. An
    interrupted load leaves at most some unreferenced dimension rows.
    """

    spark: SparkSession
    root: str

    @property
    def ids(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.root}/tap_ids", layout(uuid=TEXT, feed=TEXT)
        )

    @property
    def facts(self) -> AppendTable:
        key_fields = {dimension.key: LONG for dimension in DIMENSIONS}
        return AppendTable(
            self.spark, f"{self.root}/fact_tap", layout(**_FACT_FIELDS, **key_fields)
        )

    def members(self, dimension: Dimension) -> AppendTable:
        """Return a dimension's table. Key 0 is the unknown member, used for null values."""
        schema = layout(
            **{dimension.key: LONG}, **dict.fromkeys(dimension.columns, TEXT)
        )
        return AppendTable(self.spark, f"{self.root}/dim_{dimension.name}", schema)

    def read(self) -> DataFrame:
        """Read the facts from all committed loads, with ``load_no`` and their dimension values."""
        facts_df = self.facts.read(self.ids.batches())
        for dimension in DIMENSIONS:
            dim_df = (
                self.members(dimension).read().select(dimension.key, dimension.value)
            )
            facts_df = facts_df.join(dim_df, dimension.key)
        feed_column, *fact_columns = _FACT_FIELDS
        dim_columns = [name for dim in DIMENSIONS for name in (dim.key, dim.value)]
        return facts_df.select(
            feed_column,
            col("batch").cast("int").alias("load_no"),
            *fact_columns,
            *dim_columns,
        )

    def load(self, taps_df: DataFrame) -> int:
        """Clean and load successful taps with new ids as the next batch, and return their count."""
        load_no = max(self.ids.next_batch(), 1)
        with Scratch(self.spark) as scratch:
            new_df = scratch.materialize(_clean_delivered_taps(taps_df))
            if load_no > 1:
                new_df = scratch.materialize(
                    filter_new_rows(new_df, self.ids.read(), _TAP_KEY, scratch)
                )
                if new_df.isEmpty():
                    return 0
            facts_df = new_df.filter("successful")
            values_df = scratch.materialize(_distinct_dimension_values(facts_df))
            run_concurrently(
                self.spark, lambda dim: self._extend(dim, values_df), DIMENSIONS
            )
            for dimension in DIMENSIONS:
                dim_df = self.members(dimension).read().drop("batch")
                key = when(isnull(dimension.value), MISSING_KEY).otherwise(
                    col(dimension.key)
                )
                facts_df = facts_df.join(dim_df, dimension.columns, "left")
                facts_df = facts_df.withColumn(dimension.key, key)
            self.facts.rewrite(facts_df, load_no)
            inserted_count = self.check_keys(self.facts.read([load_no]))
            self.ids.append(new_df, load_no)
        return inserted_count

    def check_keys(self, facts_df: DataFrame) -> int:
        """Return the fact count. Raise unless each foreign key matches exactly one dimension row."""
        keys_df = facts_df.select(*[col(dim.key).alias(dim.name) for dim in DIMENSIONS])
        dim_key_dfs = {
            dim.name: self.members(dim).read().select(dim.key).toDF("key")
            for dim in DIMENSIONS
        }
        sources = {
            "facts": keys_df.unpivot([], keys_df.columns, "dimension", "key"),
            "members": union_with_label("dimension", dim_key_dfs),
        }
        count_exprs = [count_if(col("source") == name).alias(name) for name in sources]
        key_counts_df = (
            union_with_label("source", sources)
            .groupBy("dimension", "key")
            .agg(*count_exprs)
        )
        totals = (
            key_counts_df.filter("facts > 0")
            .groupBy("dimension", (col("members") != 1).alias("is_faulty"))
            .agg(F.sum("facts").alias("facts"), F.min("key").alias("key"))
            .collect()
        )
        for row in totals:
            if row.is_faulty:
                raise ValueError(
                    f"The {row.dimension} key {row.key} has not exactly one row"
                )
        # When all keys are valid, each dimension's total equals the fact count.
        return totals[0].facts if totals else 0

    def _extend(self, dimension: Dimension, values_df: DataFrame) -> None:
        """Append new dimension values with surrogate keys above the current maximum.

        Keys are generated independently per partition, so they may have gaps.
        """
        table = self.members(dimension)
        null_columns = [lit(None).alias(name) for name in dimension.columns]
        table.append(
            self.spark.range(1).toDF(dimension.key).select("*", *null_columns), 0
        )
        existing_df = table.read()
        key = monotonically_increasing_id() + (
            existing_df.agg(F.max(dimension.key)).first()[0] + 1
        )
        new_df = (
            values_df.select(*dimension.columns)
            .dropna()
            .join(existing_df, dimension.columns, "anti")
        )
        table.append(new_df.withColumn(dimension.key, key), table.next_batch())


def _clean_delivered_taps(taps_df: DataFrame) -> DataFrame:
    place = when(is_feed(BUS), col("vehicle_id")).otherwise(
        column_or_default("shelter_name_var")
    )
    clean_columns = {
        "fare_int": col("fare"),
        "card_type_var": col("card_type"),
        "place": place,
    }
    deduped_df = with_derived_columns(deduplicate_taps(taps_df)).withColumns(
        {**clean_columns, "successful": is_successful()}
    )
    return deduped_df.select(
        "uuid", "successful", *_FACT_FIELDS, *[dim.value for dim in DIMENSIONS]
    )


def _distinct_dimension_values(taps_df: DataFrame) -> DataFrame:
    """Return one row per distinct dimension value, with nulls in the other dimensions' columns."""
    columns = [name for dimension in DIMENSIONS for name in dimension.columns]
    stack_exprs = [
        col(name) if name in dimension.columns else lit(None)
        for dimension in DIMENSIONS
        for name in columns
    ]
    return taps_df.select(
        stack(lit(len(DIMENSIONS)), *stack_exprs).alias(*columns)
    ).distinct()


def load_delivery(
    warehouse: Warehouse,
    deliveries: Mapping[Feed, Delivery],
    quarantine_dir: str | None = None,
) -> Metrics:
    """Load a delivery's valid rows. Without a quarantine, an invalid row fails the load."""
    rejected_counts = quarantine_invalid_rows(deliveries, quarantine_dir)
    inserted_count = warehouse.load(
        union_by_feed(
            {feed: delivery.readable for feed, delivery in deliveries.items()}
        )
    )
    return {
        "fact_tap": {
            "inserted": inserted_count,
            "set_aside": sum(rejected_counts.values()),
        }
    }


def job_load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged taps, then load and replay the delivery, and return the warehouse rows."""
    warehouse = Warehouse(spark, Scratch(spark).path("warehouse"))
    warehouse.load(read_staged_taps(spark, data_dir))
    with Scratch(spark) as scratch:
        deliveries = read_deliveries(spark, data_dir, scratch)
        for _ in range(2):
            load_delivery(warehouse, deliveries, f"{warehouse.root}/quarantine")
    return warehouse.read()

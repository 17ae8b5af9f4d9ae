"""Data quality checks for staged feeds: duplicates, nulls, id spellings and schema limits."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    isnan,
    isnull,
    lit,
    row_number,
    split,
    struct,
    when,
)

from fareflow.functions.clock import service_date
from fareflow.functions.limits import (
    beyond_limit,
    satisfies_limits,
    get_constrained_columns,
)
from fareflow.operators.combine import union_all, union_with_label
from fareflow.operators.dedup import count_duplicates
from fareflow.plans.lookups import get_dated_assignments, uses_assignments
from fareflow.plans.reports import build_reports, pre_aggregate_taps
from fareflow.plans.taps import (
    CARD_COLUMN,
    TIME_COLUMN,
    with_derived_columns,
    deduplicate_taps,
    is_feed,
    is_successful,
    read_staged_taps,
    read_taps,
    union_by_feed,
    with_standardized_vehicle,
)
from fareflow.schemas import (
    ASSIGNMENTS,
    BUS,
    DOUBLE,
    FEEDS,
    BOOLEAN,
    HALTE,
    LOOKUPS,
    ROUTES,
    Feed,
    Report,
)
from fareflow.scratch import materialize
from fareflow.sources.tables import read_table

SPELLING_SAMPLE_SIZE = 10


def count_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that deduplication by tap id removes from each feed."""
    staged = {feed.name: read_table(spark, data_dir, feed.table) for feed in FEEDS}
    duplicate_counts = {
        name: count_duplicates(df, ["uuid"]) for name, df in staged.items()
    }
    return union_with_label("feed", duplicate_counts)


def deduplicate_with_profile(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Deduplicate taps, adding ``missing`` (the names of null columns) and ``successful``.

    The names are recorded before the shuffle, so the columns themselves need not be shuffled.
    Boolean columns are excluded because a null flag means true. NaN coordinates count as missing.
    """

    def with_null_profile(feed: Feed, df: DataFrame) -> DataFrame:
        null_checks = {
            f.name: isnull(f.name) for f in feed.fields if f.dataType != BOOLEAN
        }
        for name in (f.name for f in feed.fields if f.dataType == DOUBLE):
            null_checks[name] |= isnan(name)
        if feed == BUS:
            null_checks["no_body_var_original"] = null_checks["no_body_var"]
        missing_names = [
            when(is_missing, name) for name, is_missing in null_checks.items()
        ]
        return df.withColumn("missing", concat_ws(" ", *missing_names))

    staged_taps = union_by_feed(
        {feed: with_null_profile(feed, df) for feed, df in feeds.items()}
    )
    return deduplicate_taps(staged_taps).withColumn("successful", is_successful())


def pre_aggregate_with_profile(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Pre-aggregate taps at a grain that supports both the reports and all run metrics.

    Also groups by ``successful``, ``missing`` and raw vehicle number, keeping each group's
    minimum ``line_no``.
    """
    extra_keys = ("successful", "missing", "no_body_var")
    first_line_no = F.min("line_no").alias("line_no")
    return pre_aggregate_taps(
        with_derived_columns(deduplicate_with_profile(feeds)),
        *extra_keys,
        also=[first_line_no],
    )


def count_nulls(profiled: DataFrame) -> DataFrame:
    """Compute ``null_count`` per feed and column from ``feed``, ``missing`` and ``taps``."""
    return (
        profiled.filter(col("missing") != "")
        .select("feed", "taps", explode(split("missing", " ")).alias("column_name"))
        .groupBy("feed", "column_name")
        .agg(F.sum("taps").alias("null_count"))
    )


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per feed and column, after deduplication and before defaults are filled."""
    deduped_taps = deduplicate_with_profile(
        {feed: read_table(spark, data_dir, feed.table) for feed in FEEDS}
    )
    return count_nulls(deduped_taps.withColumn("taps", lit(1)))


def count_rows_by_stage(
    inputs: Mapping[str, DataFrame],
    pre_aggregated: DataFrame,
    reports: Mapping[Report, DataFrame],
) -> DataFrame:
    """Count rows per ``dataset`` and ``stage``. ``pre_aggregated`` must include failed taps."""

    def count_stage(
        dataset: str, stage: str, df: DataFrame, count_expr: str = "count(*)"
    ) -> DataFrame:
        labels = lit(dataset).alias("dataset"), lit(stage).alias("stage")
        return df.agg(*labels, coalesce(expr(count_expr), lit(0)).alias("row_count"))

    counts = [count_stage(name, "input", df) for name, df in inputs.items()]
    for feed in FEEDS:
        feed_df = pre_aggregated.filter(is_feed(feed))
        counts.append(count_stage(feed.table, "deduplicated", feed_df, "sum(taps)"))
        counts.append(
            count_stage(
                feed.table, "successful", feed_df.filter("successful"), "sum(taps)"
            )
        )
    counts += [count_stage(report.name, "report", df) for report, df in reports.items()]
    return union_all(counts)


@uses_assignments
def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in every input, cleaning stage and report, to show where a run drops rows."""
    table_names = [feed.table for feed in FEEDS] + list(LOOKUPS)
    inputs = {name: read_table(spark, data_dir, name) for name in table_names}
    deduped_taps = deduplicate_taps(read_staged_taps(spark, data_dir)).withColumn(
        "successful", is_successful()
    )
    pre_aggregated = materialize(
        pre_aggregate_taps(with_derived_columns(deduped_taps), "successful")
    )
    assignments = get_dated_assignments(inputs[ASSIGNMENTS], strict=False)
    reports = build_reports(
        pre_aggregated.filter("successful"), assignments, inputs[ROUTES]
    )
    return count_rows_by_stage(inputs, pre_aggregated, reports)


def get_vehicle_spellings(deduped_bus_taps: DataFrame) -> DataFrame:
    """Return each distinct raw vehicle number with its standardized id and first line number."""
    grouped = deduped_bus_taps.groupBy("no_body_var")
    first_seen = with_standardized_vehicle(
        grouped.agg(F.min("line_no").alias("first_line_no"))
    )
    return first_seen.select("first_line_no", "no_body_var_original", "no_body_var")


def distinct_id_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every vehicle number spelling with its standardized id, to verify standardization."""
    return get_vehicle_spellings(
        deduplicate_taps(read_staged_taps(spark, data_dir, BUS))
    )


def first_spellings(spellings: DataFrame) -> DataFrame:
    """Return the first ten ``get_vehicle_spellings`` rows in feed order, with a ``position``."""
    sample = spellings.orderBy("first_line_no").limit(SPELLING_SAMPLE_SIZE)
    position = row_number().over(Window.orderBy("first_line_no"))
    return sample.select(
        position.alias("position"), "no_body_var_original", "no_body_var"
    )


def sample_id_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first ten vehicle number spellings in the feed with their standardized ids."""
    return first_spellings(distinct_id_pairs(spark, data_dir))


def find_limit_violations(staged_taps: DataFrame) -> DataFrame:
    """Return one row per field outside its declared limit, with the length or value ``found``."""
    checks = [
        struct(lit(name).alias("column_name"), beyond_limit(name).alias("found"))
        for name in get_constrained_columns(staged_taps.columns)
    ]
    invalid_taps = staged_taps.filter(~satisfies_limits(staged_taps.columns))
    return invalid_taps.select("feed", "line_no", inline(array(*checks))).dropna(
        subset="found"
    )


def check_declared_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tap values that would not fit the warehouse's declared tap schema."""
    return find_limit_violations(read_staged_taps(spark, data_dir))


def compare_duplicates(staged_taps: DataFrame) -> DataFrame:
    """Count rows and distinct versions per duplicated tap id.

    Also flags ids whose rows span dates, or where deduplication keeps a failure over a success.
    """
    versions = (
        staged_taps.filter(col("uuid").isNotNull())
        .groupBy("feed", "uuid", TIME_COLUMN, CARD_COLUMN, "fare_int", "status_var")
        .agg(count("*").alias("copies"), F.min("line_no").alias("line_no"))
    )
    first_success_line = F.min(when(is_successful(), col("line_no")))
    tap_date = service_date(col(TIME_COLUMN))
    return (
        versions.groupBy("feed", "uuid")
        .agg(
            F.sum("copies").alias("copies"),
            F.min("line_no").alias("kept_line_no"),
            count("*").alias("versions"),
            (first_success_line > F.min("line_no"))
            .eqNullSafe(True)
            .alias("hidden_success"),
            (F.min(tap_date) < F.max(tap_date)).eqNullSafe(True).alias("crosses_dates"),
        )
        .filter(col("copies") > 1)
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicated tap ids, whether their rows conflict, and successes lost in cleaning."""
    return compare_duplicates(read_staged_taps(spark, data_dir))


def find_cross_feed_duplicates(
    bus_taps: DataFrame, shelter_taps: DataFrame
) -> DataFrame:
    """Join accepted bus and shelter taps on tap id, reusing the partitioning from deduplication."""

    def select_with_prefix(feed: Feed, taps: DataFrame) -> DataFrame:
        prefixed_names = [f"{feed.name}_{name}" for name in ("line_no", "fare", "card")]
        return taps.select("uuid", "line_no", "fare", CARD_COLUMN).toDF(
            "uuid", *prefixed_names
        )

    same_card = (
        (col("bus_card") == col("halte_card")).eqNullSafe(True).alias("same_card")
    )
    pairs = select_with_prefix(BUS, bus_taps).join(
        select_with_prefix(HALTE, shelter_taps), "uuid"
    )
    return pairs.select(
        "uuid", "bus_line_no", "halte_line_no", "bus_fare", "halte_fare", same_card
    )


def cross_feed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tap ids that remain in both feeds after cleaning and are double-counted in reports."""
    return find_cross_feed_duplicates(
        read_taps(spark, data_dir, BUS), read_taps(spark, data_dir, HALTE)
    )

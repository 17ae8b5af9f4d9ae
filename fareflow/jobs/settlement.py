"""Settlement job: allocate each journey's fare among the operators that served it.

The first card reader in a journey often collects the full fare, and transfers are free. A daily
statement reconciles what each operator collected with what it earned.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    nullif,
    pmod,
    when,
)

from fareflow.jobs.runs import Metrics
from fareflow.operators.numbering import number_rows
from fareflow.plans.taps import (
    CARD_COLUMN,
    TAP_ORDER,
    TIME_COLUMN,
    UNKNOWN,
    is_feed,
    read_taps,
    filter_rider_taps,
)
from fareflow.plans.trips import journey_slot, sessionize_slots
from fareflow.schemas import BUS, DATE, LONG, TEXT, layout
from fareflow.scratch import Scratch
from fareflow.sources.dated import DatePartitionedTable

SHELTER_NETWORK = "SHELTERS"

_SETTLEMENT_KEY = ["tanggal", "feed", "fleet_id"]
_AMOUNT_FIELDS = dict.fromkeys(["boardings", "collected", "earned", "net_due"], LONG)
_STATEMENT_SCHEMA = layout(tanggal=DATE, feed=TEXT, fleet_id=TEXT, **_AMOUNT_FIELDS)


def allocate_fares(taps_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Add each tap's ``share`` of the journey fare and set ``tanggal`` to the journey start date.

    The fare is split evenly across entry taps, or exit taps if there are no entries. Shares are
    rounded down and the earliest taps each get one unit of the remainder. Taps are numbered with
    a single range-partitioned sort to avoid a window over all taps in a journey, which can be
    unbounded for a shared card.
    """
    is_entry = col("gate_in_boo")
    row_number = col("number")
    numbered_df = number_rows(
        taps_df, [CARD_COLUMN, "gate_in_boo", *TAP_ORDER], "number", scratch
    )
    slots_df = sessionize_slots(
        numbered_df,
        fares=F.sum("fare"),
        taps=count("*"),
        entries=count_if(is_entry),
        first_tap=F.min(row_number),
        first_entry=F.min(when(is_entry, row_number)),
    )
    journey_window = Window.partitionBy(CARD_COLUMN, "journey_no")
    entry_count = F.sum("entries").over(journey_window)
    journey_totals_df = slots_df.select(
        CARD_COLUMN,
        "slot",
        F.min("started_at").over(journey_window).cast("date").alias("tanggal"),
        F.sum("fares").over(journey_window).alias("total"),
        (entry_count > 0).alias("entries_share"),
        coalesce(nullif(entry_count, lit(0)), F.sum("taps").over(journey_window)).alias(
            "sharers"
        ),
        coalesce(
            *(F.min(c).over(journey_window) for c in ("first_entry", "first_tap"))
        ).alias("first"),
    )
    remainder = pmod("total", "sharers")
    base_share = call_function("div", col("total") - remainder, col("sharers"))
    share = base_share + (row_number - col("first") < remainder).cast("long")
    slotted_df = numbered_df.drop("tanggal").select("*", journey_slot())
    return slotted_df.join(
        scratch.materialize(journey_totals_df), [CARD_COLUMN, "slot"]
    ).withColumn("share", when(is_entry == col("entries_share"), share).otherwise(0))


def build_operator_statements(taps_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Aggregate ``boardings``, ``collected``, ``earned`` and ``net_due`` by date and operator.

    ``net_due`` is earned minus collected. A tap without a card counts as its own journey, and
    taps without a timestamp are excluded.
    """
    operator_id = coalesce("armada_id_var", lit(UNKNOWN))
    fleet_id = (
        when(is_feed(BUS), operator_id).otherwise(SHELTER_NETWORK).alias("fleet_id")
    )
    projected_df = taps_df.select(
        CARD_COLUMN, *TAP_ORDER, "tanggal", "gate_in_boo", "fare", fleet_id
    )
    dated_df = scratch.materialize(projected_df.dropna(subset=TIME_COLUMN))
    columns = [*_SETTLEMENT_KEY, "gate_in_boo", "fare", "share"]
    cardless_df = (
        dated_df.filter(isnull(CARD_COLUMN))
        .withColumn("share", col("fare"))
        .select(*columns)
    )
    shares_df = (
        allocate_fares(filter_rider_taps(dated_df), scratch)
        .select(*columns)
        .union(cardless_df)
    )
    return shares_df.groupBy(*_SETTLEMENT_KEY).agg(
        count_if("gate_in_boo").alias("boardings"),
        F.sum("fare").alias("collected"),
        F.sum("share").alias("earned"),
        (F.sum("share") - F.sum("fare")).alias("net_due"),
    )


def open_statement_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Open the date-partitioned table of published statements."""
    return DatePartitionedTable(spark, path, _STATEMENT_SCHEMA)


def publish_statements(statements_df: DataFrame, table: DatePartitionedTable) -> None:
    """Overwrite the published statements, or raise if any date's ``net_due`` total is nonzero."""
    daily_totals_df = statements_df.groupBy("tanggal").agg(
        F.sum("net_due").alias("gap")
    )
    if unbalanced := daily_totals_df.filter("gap != 0").first():
        raise ValueError(
            f"The statements of {unbalanced.tanggal} are off by {unbalanced.gap}"
        )
    table.replace(statements_df)


def settle_operators(taps_df: DataFrame, table: DatePartitionedTable) -> Metrics:
    """Build and publish the statements for all dates. A rerun overwrites them."""
    with Scratch(table.spark) as scratch:
        statements_df = scratch.materialize(build_operator_statements(taps_df, scratch))
        publish_statements(statements_df, table)
        return {"statements": {"stored": statements_df.count()}}


def job_settle_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily amounts collected and earned by each bus operator and the shelter network."""
    table = open_statement_table(spark, Scratch(spark).path("statements"))
    settle_operators(read_taps(spark, data_dir), table)
    return table.read()

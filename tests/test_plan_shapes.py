"""Tests for the physical plan properties that affect performance at scale."""

import contextlib
import io
import re
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, count, count_if, spark_partition_id

from fareflow.catalog import get_all_queries
from fareflow.jobs.incremental import TapStore
from fareflow.models import vehicle_routes
from fareflow.operators.dedup import keep_first
from fareflow.operators.sequences import with_lag_lead
from fareflow.plans.deliveries import classify_lines, validate_rows
from fareflow.plans.histories import with_adjacent_card_taps
from fareflow.plans.reports import report_by_card_type, report_by_route
from fareflow.schemas import BUS, BUS_LINES
from fareflow.sources.tables import read_table
from tests.builders import DAY, accepted, at, frame, tap
from tests.compare import rows

EXPECTED_SHUFFLE_COUNTS = {
    "clean_bus_taps": 1,
    "balance_mismatches": 1,
    "report_by_card_type": 2,
    "report_by_fare": 2,
    "cross_feed_duplicates": 2,
    "report_by_route": 3,
    "pair_trips": 2,
    "link_journeys": 3,
    "card_profiles": 3,
    "check_declared_limits": 0,
}


def get_query_plan(df, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.mark.parametrize("name, shuffles", EXPECTED_SHUFFLE_COUNTS.items())
def test_shuffle_counts_and_no_slow_operators(spark, small_dir, name, shuffles):
    plan = get_query_plan(get_all_queries()[name](spark, small_dir))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )
    assert "SortAggregate" not in plan or name != "link_journeys"


def test_reports_prune_unused_columns(spark, small_dir):
    scans = re.findall(
        r"ReadSchema: .*",
        get_query_plan(report_by_route(spark, small_dir), "formatted"),
    )
    assert len(scans) == 3
    assert not re.search("transcode_txt|balance_|_flo|card_type_var", "".join(scans))


def test_partial_deduplication_runs_before_shuffle(spark, small_dir):
    plan = get_query_plan(report_by_card_type(spark, small_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_tap_store_read_avoids_shuffle_and_pushes_down_date_filter(
    spark, small_dir, tmp_path
):
    store = TapStore(spark, str(tmp_path))
    store.merge(BUS, read_table(spark, small_dir, BUS.table))
    plan = get_query_plan(store.taps().where("tanggal = '2026-03-02'"), "formatted")
    assert "Exchange" not in plan and "EqualTo(tanggal,2026-03-02)" in plan


def test_parsing_codegen_stays_within_jit_method_size_limit(spark, small_dir):
    validated_df = validate_rows(read_table(spark, small_dir, BUS.delivery), BUS.fields)
    for df in (
        validated_df,
        classify_lines(read_table(spark, small_dir, BUS_LINES), BUS),
    ):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
        )
        assert 0 < max(map(int, method_sizes)) < 8000


def test_skewed_key_is_distributed_across_partitions(spark, many_partitions):
    taps = spark.range(200_000).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id) AS card",
        "timestamp_ntz'2026-03-02' + id * INTERVAL 0.1 SECOND AS time",
    )
    history = with_lag_lead(
        keep_first(taps, ["id"], "id"), ["card"], ["time"], previous=["id"]
    )
    count_exprs = count("*").alias("rows"), count("previous")
    partition_counts = history.groupBy(spark_partition_id()).agg(*count_exprs)
    assert max(row.rows for row in partition_counts.collect()) < 200_000 / 8 * 1.5


def test_hot_key_with_identical_timestamps_is_distributed_and_ordered(
    spark, many_partitions
):
    taps = spark.range(900_000).selectExpr(
        "id AS line_no",
        "'bus' AS feed",
        "string(if(id % 3 = 0, 0, id)) AS card_number_var",
        "timestamp_ntz'2000-01-01' AS waktu_transaksi",
    )
    history = with_adjacent_card_taps(taps, previous=["line_no"])
    linked_count = count_if(col("previous.line_no") == col("line_no") - 3).alias(
        "linked"
    )
    counts = (
        history.groupBy(spark_partition_id())
        .agg(linked_count, count("previous"))
        .collect()
    )
    assert sum(row[1] for row in counts) == sum(row[2] for row in counts) == 300_000 - 1
    assert max(row.linked for row in counts) < 300_000 / 8 * 2


@pytest.mark.parametrize("broadcasts", [True, False])
def test_scoring_task_size_is_bounded_when_routes_share_a_cell(
    spark, request, monkeypatch, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("many_partitions")
    monkeypatch.setattr(vehicle_routes, "MATCHES_PER_TASK", 4000)
    # Synthetic network: each bus has its own route, from a shared terminal to a unique stop.
    buses = range(100, 300)
    days = [DAY, DAY + timedelta(1)]
    visits = [(bus, day, stop) for bus in buses for day in days for stop in (0, bus)]
    taps = [
        tap(
            line_no, vehicle=f"AB {bus}", time=at("08:00", day), lat=1.0, lon=stop / 100
        )
        for line_no, (bus, day, stop) in enumerate(visits)
    ]
    records = [(DAY, f"AB-{bus}", f"R{bus}") for bus in buses]
    assignments = frame(
        spark, "tanggal date, vehicle_id string, rute_realisasi string", records
    )
    result_df = vehicle_routes.classify_vehicle_days(
        accepted(spark, taps), assignments, days[1]
    )
    expected = [(day, f"AB-{bus}", f"R{bus}") for day in days for bus in buses]
    assert rows(result_df, "tanggal", "vehicle_id", "predicted_route") == expected
    days_per_task = Counter(
        rows(result_df.withColumn("task", spark_partition_id()), "task")
    )
    assert max(days_per_task.values()) * (len(buses) + 1) < 4000 * 2
    assert not re.search(r"Exchange .*route_code", get_query_plan(result_df))

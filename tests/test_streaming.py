"""Tests that streaming results match batch results across micro-batch splits and restarts."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from fareflow.cli import main
from fareflow.operators.sequences import HOT_KEY_THRESHOLD, hot_values
from fareflow.plans import histories
from fareflow.plans.lookups import read_assignments
from fareflow.plans.taps import read_taps
from fareflow.schemas import BUS, FEEDS, HALTE, ROUTES
from fareflow.sources.batches import UpsertTable
from fareflow.sources.tables import read_table
from fareflow.streaming.ingest import IngestStream
from fareflow.streaming.runner import start_foreach_batch
from fareflow.streaming.taps import (
    CleanTaps,
    TapStream,
    read_tap_stream,
    with_occurrence_counts,
)
from fareflow.streaming.totals import CardBalances, RouteReport, ShelterCrowding
from fareflow.streaming.trips import ShelterTrips
from tests.builders import DAY, at, tap, write_csv_file, write_parquet
from tests.compare import rows, get_sql_rows


def inject_failure_after_write(stream, landing_dir) -> None:
    """Fail the next micro-batch after the write but before the commit, so Spark must replay it."""
    original_absorb = stream.absorb

    def write_then_fail(taps, batch_id):
        original_absorb(taps, batch_id)
        raise OSError("made-up crash")

    stream.absorb = write_then_fail
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        stream.start(str(landing_dir)).awaitTermination()
    stream.absorb = original_absorb


def replay_with_failure(stream: TapStream, data_dir: str, landing_dir) -> list[tuple]:
    """Stream the tables in three uneven chunks, injecting a failure in the second."""
    for chunk_id, (start, stop) in enumerate([(0, 0.5), (0.5, 0.65), (0.65, 1)]):
        for feed in stream.feeds:
            table = pq.read_table(f"{data_dir}/{feed.table}.parquet").sort_by("line_no")
            chunk = table[int(start * len(table)) : int(stop * len(table))].to_pylist()
            write_parquet(
                landing_dir / feed.table / f"{chunk_id}.parquet",
                feed.table_schema,
                chunk,
            )
        if chunk_id == 1:
            inject_failure_after_write(stream, landing_dir)
        stream.start(str(landing_dir), state_partitions=3).awaitTermination()
    return rows(stream.read())


@pytest.fixture
def arrive(tmp_path):
    """Return a helper that runs a stream on a new batch of taps and reads its stored output."""

    def run_batch(stream: TapStream, halte: list = (), bus: list = ()):
        for feed, taps in {BUS: bus, HALTE: halte}.items():
            feed_dir = tmp_path / "landing" / feed.table
            path = feed_dir / f"{len(list(feed_dir.glob('*')))}.parquet"
            write_parquet(path, feed.table_schema, taps)
        stream.start(str(tmp_path / "landing")).awaitTermination()
        return stream.read()

    return run_batch


@pytest.fixture
def samples(monkeypatch):
    """Record the optimized input plan and detected hot keys for each `hot_values` call."""
    calls = []

    def hot_values_spy(taps, column):
        hot_keys = hot_values(taps, column)
        calls.append((taps._jdf.queryExecution().optimizedPlan().toString(), hot_keys))
        return hot_keys

    monkeypatch.setattr(histories, "hot_values", hot_values_spy)
    return calls


def test_clean_taps_match_batch_result(spark, awkward_dir, tmp_path):
    place = expr("if(feed = 'bus', vehicle_id, nvl(shelter_name_var, 'UNKNOWN'))")
    columns = "feed line_no uuid waktu_transaksi tanggal place"
    columns += " card_number_var card_type fare gate_in_boo"
    expected = rows(
        read_taps(spark, awkward_dir).withColumn("place", place), *columns.split()
    )
    assert (
        replay_with_failure(
            CleanTaps(spark, str(tmp_path / "out")), awkward_dir, tmp_path
        )
        == expected
    )


def test_route_report_matches_batch_result(spark, awkward_dir, tmp_path):
    lookups = read_assignments(spark, awkward_dir), read_table(
        spark, awkward_dir, ROUTES
    )
    expected = get_sql_rows("report_by_route", awkward_dir)
    stream = RouteReport(spark, str(tmp_path / "out"), *lookups)
    assert replay_with_failure(stream, awkward_dir, tmp_path) == expected


def test_trips_match_batch_result_with_out_of_order_taps(spark, awkward_dir, tmp_path):
    expected = [
        row[1:8]
        for row in get_sql_rows("complete_trips", awkward_dir)
        if row[0] == "halte"
    ]
    stream = ShelterTrips(spark, str(tmp_path / "out"))
    assert replay_with_failure(stream, awkward_dir, tmp_path) == expected


def test_late_taps_insert_update_and_delete_trips(spark, tmp_path, arrive):
    stream = ShelterTrips(spark, str(tmp_path / "out"))

    def process_taps(*taps):
        return rows(arrive(stream, taps), "entry_line_no", "exit_line_no")

    future_tap = tap(2, time=at("08:00", DAY + timedelta(30)))
    assert process_taps(tap(1, time=at("09:00"), entry=False), future_tap) == []
    [future_file] = (tmp_path / "out" / "taps").glob(
        f"tanggal={DAY + timedelta(30)}/*/*.parquet"
    )
    future_file.write_text("deliberately corrupted for the test")
    assert process_taps(tap(3, time=at("06:00"))) == [(3, 1)]
    assert process_taps(tap(4, time=at("08:00"), entry=False)) == [(3, 4)]
    assert process_taps(tap(5, time=at("07:00"))) == [(5, 4)]


def test_pairing_joins_once_and_does_not_reread_current_batch(
    spark, tmp_path, arrive, samples, monkeypatch
):
    stream = ShelterTrips(spark, str(tmp_path / "out"))
    original_upsert = UpsertTable.upsert
    arrive(stream, [tap(1)])

    def corrupt_batch_then_upsert(table, changes, batch, withdraw):
        [batch_file] = (tmp_path / "out" / "taps").glob(f"*/batch={batch}/*.parquet")
        batch_file.write_text("deliberately corrupted for the test")
        plan = changes._jdf.queryExecution().executedPlan().toString()
        assert plan.startswith("AdaptiveSparkPlan") and plan.count("LeftSemi") == 1
        original_upsert(table, changes, batch, withdraw)

    monkeypatch.setattr(UpsertTable, "upsert", corrupt_batch_then_upsert)
    trips = arrive(stream, [tap(2, time=at("09:00"), entry=False)])
    assert rows(trips, "entry_line_no", "exit_line_no") == [(1, 2)]
    assert ["Join" in plan for plan, _ in samples] == [False, False]


def test_hot_key_detection_includes_stored_taps(spark, tmp_path, arrive, samples):
    stream = ShelterTrips(spark, str(tmp_path / "out"))
    last_line_no = 2 * HOT_KEY_THRESHOLD
    arrive(stream, [tap(n) for n in range(last_line_no + 1)])
    trips = arrive(stream, [tap(last_line_no + 1, entry=False)])
    assert rows(trips, "entry_line_no", "exit_line_no") == [
        (last_line_no, last_line_no + 1)
    ]
    assert [hot_keys for _, hot_keys in samples] == [["0001"], ["0001"]]


def test_trips_span_midnight_and_skip_invalid_or_duplicate_taps(
    spark, tmp_path, arrive
):
    stream = ShelterTrips(spark, str(tmp_path / "out"))

    def process_taps(*taps):
        return rows(arrive(stream, taps), "entry_line_no", "exit_line_no", "origin")

    exit_tap = tap(1, time=at("00:30"), entry=False)
    entry_tap = tap(2, time=at("23:30"), shelter=None)
    assert (
        process_taps(
            exit_tap, entry_tap, tap(3, time=at("23:40"), card=None), tap(4, time=None)
        )
        == []
    )
    assert process_taps() == []
    prev_day_time = at("23:00", DAY - timedelta(1))
    next_day_time = at("01:00", DAY + timedelta(1))
    assert process_taps(
        tap(5, time=next_day_time, entry=False, uuid="tap-1"),
        tap(6, time=next_day_time, entry=False, card=None),
        tap(7, time=next_day_time, entry=False, uuid=None),
        tap(8, time=prev_day_time),
        tap(9, time=prev_day_time, uuid=None),
    ) == [(2, 7, None), (8, 1, "Quay")]


def test_late_tap_updates_three_overlapping_crowding_windows(spark, tmp_path, arrive):
    stream = ShelterCrowding(spark, str(tmp_path / "out"))
    arrive(stream, [tap(1, time=at("08:00"), shelter=None), tap(2, time=None)])
    late_tap = tap(3, time=at("07:59:59.999999"), shelter="UNKNOWN", entry=False)
    assert rows(arrive(stream, [late_tap, tap(4, uuid="tap-1")])) == [
        ("UNKNOWN", at("07:45"), 0, 1),
        ("UNKNOWN", at("07:50"), 1, 1),
        ("UNKNOWN", at("07:55"), 1, 1),
        ("UNKNOWN", at("08:00"), 1, 0),
    ]


def test_latest_balance_uses_event_time_not_arrival_order(spark, tmp_path, arrive):
    stream = CardBalances(spark, str(tmp_path / "out"))
    event_time = at("08:00")
    balances = arrive(
        stream, halte=[tap(1, after=10), tap(2, after=20)], bus=[tap(9, after=90)]
    )
    assert rows(balances) == [("0001", event_time, 20, 3, 10_500)]
    older_tap = tap(3, time=at("07:00"), after=30)
    null_balance_tap = tap(4, time=at("09:00"))
    assert rows(arrive(stream, [older_tap, null_balance_tap])) == [
        ("0001", event_time, 20, 4, 14_000)
    ]


def test_deduplication_across_batches_runs_before_status_filter(
    spark, tmp_path, arrive
):
    stream = CleanTaps(spark, str(tmp_path / "out"))
    assert (
        rows(
            arrive(
                stream, [tap(1, uuid="x", status="F"), tap(2, uuid=None, status="P")]
            )
        )
        == []
    )
    duplicates = [tap(3, uuid="x"), tap(4, uuid=None)]
    result_df = arrive(stream, halte=duplicates, bus=duplicates)
    assert rows(result_df, "feed", "line_no") == [("bus", 3), ("bus", 4)]


def test_occurrence_counts_are_emitted_only_for_duplicate_ids(spark, tmp_path):
    counts = []

    def record_counts(batch_df, _):
        counts.append(rows(batch_df.select("uuid", "seen").dropna()))

    for batch_id, taps in enumerate([[tap(1), tap(2), tap(2)], [tap(1), tap(3)]]):
        write_parquet(
            tmp_path / HALTE.table / f"{batch_id}.parquet", HALTE.table_schema, taps
        )
        counts_df = with_occurrence_counts(
            read_tap_stream(spark, str(tmp_path), [HALTE]), ["fare"]
        )
        start_foreach_batch(
            counts_df, record_counts, str(tmp_path / "checkpoint")
        ).awaitTermination()
    assert counts == [[("tap-2", 2)], [("tap-1", 2)]]


def test_clean_taps_are_written_without_caching_the_batch(spark, tmp_path, arrive):
    stream = CleanTaps(spark, str(tmp_path / "out"))
    cache_flags = []
    original_absorb = stream.absorb

    def absorb_spy(taps, batch_id):
        cache_flags.append(taps.is_cached)
        original_absorb(taps, batch_id)

    stream.absorb = absorb_spy
    assert rows(arrive(stream, [tap(1)]), "line_no") == [(1,)]
    assert cache_flags == [False]


def test_deduplication_state_survives_empty_and_replayed_batches(
    spark, tmp_path, arrive
):
    stream = CleanTaps(spark, str(tmp_path / "out"))
    landing_dir = tmp_path / "landing"
    assert rows(arrive(stream)) == []
    first_batch = [
        tap(2, uuid=None),
        tap(1, uuid=None),
        tap(3),
        tap(3),
        tap(4, uuid="", time=None),
    ]
    write_parquet(
        landing_dir / HALTE.table / "1.parquet", HALTE.table_schema, first_batch
    )
    inject_failure_after_write(stream, landing_dir)
    second_batch = [
        tap(5, uuid=None),
        tap(6, uuid="tap-3"),
        tap(7, uuid=""),
        tap(8, status=None),
    ]
    assert rows(arrive(stream, second_batch), "line_no") == [(1,), (3,), (4,)]
    third_batch = [tap(9, uuid="tap-8"), tap(10), tap(None)]
    assert rows(arrive(stream, third_batch), "line_no") == [(1,), (3,), (4,), (10,)]


def test_running_stream_writes_one_batch_per_file(spark, tmp_path):
    for n in range(3):
        write_parquet(
            tmp_path / HALTE.table / f"{n}.parquet",
            HALTE.table_schema,
            [tap(n), tap(9)],
        )
    stream = ShelterCrowding(spark, str(tmp_path / "out"))
    query = stream.start(str(tmp_path), timedelta(seconds=0.5), files_per_batch=1)
    try:
        query.processAllAvailable()
        assert query.isActive and stream.table.next_batch() == 3
    finally:
        query.stop()
    assert rows(stream.read(), "entries") == [(4,)] * 3


def test_ingest_stages_or_quarantines_rows_exactly_once_and_feeds_downstream(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    staging_dir = tmp_path / "staging"
    batches = [
        [tap(1, card="NA", transcode_txt="a\nb"), tap(2, fare="x")],
        [tap(3, uuid="tap-1")],
    ]
    stream = IngestStream(spark, str(staging_dir), BUS)
    for batch_id, taps in enumerate(batches):
        for feed in FEEDS:
            path = landing_dir / feed.delivery / f"{batch_id}.csv"
            write_csv_file(path, feed.delivery_schema.names, taps)
        inject_failure_after_write(stream, landing_dir)
        main(
            ["stream", "ingest", f"--landing={landing_dir}", f"--target={staging_dir}"]
        )
    assert rows(stream.staged.read(), "line_no", "card_number_var") == [
        (1, None),
        (3, "0001"),
    ]
    assert rows(stream.quarantine.read(), "line_no", "fare_int") == [(2, "x")]

    main(
        [
            "stream",
            "clean_taps",
            f"--landing={staging_dir}",
            f"--target={tmp_path / 'clean'}",
        ]
    )
    clean_df = CleanTaps(spark, str(tmp_path / "clean")).read()
    assert rows(clean_df, "feed", "line_no") == [("bus", 1), ("halte", 1)]


def test_large_input_file_is_split_across_tasks(spark, tmp_path, many_partitions):
    taps = [tap(n, transcode_txt="a\r\nb") for n in range(200)]
    feed_dir = tmp_path / BUS.delivery
    write_csv_file(
        feed_dir / "taps [1].csv", BUS.delivery_schema.names, [*taps, tap("x")]
    )
    (feed_dir / "empty.csv").touch()
    stream = IngestStream(spark, str(tmp_path / "out"), BUS)
    stream.start(str(tmp_path)).awaitTermination()
    staged_df = stream.staged.read()
    assert rows(staged_df, "line_no", "transcode_txt") == [
        (n, "a\r\nb") for n in range(200)
    ]
    assert len(staged_df.inputFiles()) > 2
    assert rows(stream.quarantine.read(), "line_no", "uuid") == [(None, "tap-x")]


@pytest.mark.parametrize("chosen", [None, "HDFSBackedStateStoreProvider"])
def test_state_store_defaults_to_rocksdb_unless_configured(spark, tmp_path, chosen):
    session = spark.newSession()
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    provider = chosen and f"org.apache.spark.sql.execution.streaming.state.{chosen}"
    if provider:
        session.conf.set(conf_key, provider)
    write_parquet(tmp_path / HALTE.table / "0.parquet", HALTE.table_schema, [tap(1)])
    query = ShelterCrowding(session, str(tmp_path / "out")).start(
        str(tmp_path), state_partitions=1
    )
    query.awaitTermination()
    metrics = query.lastProgress.stateOperators[0].customMetrics
    assert any(name.startswith("rocksdb") for name in metrics) == (chosen is None)
    assert session.conf.get(conf_key, None) == provider

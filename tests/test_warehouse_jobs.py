"""Tests for the external table import, drift check, star schema load and settlement jobs."""

import json
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from fareflow.cli import main
from fareflow.jobs.settlement import publish_statements, open_statement_table
from fareflow.jobs.star_schema import DIMENSIONS, Warehouse, job_load_star_schema
from fareflow.jobs.vetting import read_findings
from fareflow.plans.taps import union_by_feed
from fareflow.schemas import BUS, BY_FARE, FEEDS, HALTE
from fareflow.sources.quarantine import RejectedRowsError
from fareflow.sources.tables import TableFolder
from tests.builders import DAY, at, frame, tap, write_inputs, write_tables
from tests.compare import rows, get_sql_rows


def test_adopt_deduplicates_using_configured_order_columns(spark, tmp_path):
    duplicates = [
        tap(1, uuid="x", fare=1, insert_on_dtm=None),
        tap(2, uuid="x", fare=2, insert_on_dtm=at("09:00")),
        tap(3, uuid="x", fare=3, insert_on_dtm=at("09:00")),
        tap(4, uuid=None, fare=4, insert_on_dtm=at("10:00")),
        tap(5, uuid=None, fare=5, insert_on_dtm=at("09:00"), status="F"),
    ]
    source_dir = write_tables(tmp_path / "source")
    for feed, name in ((BUS, "onboard"), (HALTE, "gates")):
        df = frame(spark, feed.table_schema, duplicates).withColumn(
            "rank", -col("line_no")
        )
        df = df.select(*sorted(df.columns)).drop("line_no")
        df.write.parquet(f"{source_dir}/{name}.parquet")
    bus_args = ["--bus-table=onboard", "--bus-order", "insert_on_dtm", "fare_int"]
    halte_args = ["--shelter-table=gates", "--shelter-order=rank"]
    output_args = [f"--{name}={tmp_path / name}" for name in ("reports", "run-log")]
    main(
        [
            "adopt",
            f"--staging={source_dir}",
            *bus_args,
            *halte_args,
            *output_args,
            "--retries=0",
        ]
    )
    report_df = TableFolder(spark, str(tmp_path / "reports")).read(BY_FARE.name)
    assert rows(report_df, "tarif", "jumlah_pelanggan") == [(2, 1), (3, 1)]


@pytest.mark.usefixtures("leaves_no_scratch")
def test_feed_is_held_only_when_drift_exceeds_threshold(spark, tmp_path, capsys):
    baseline_taps = [tap(n) for n in range(10)]
    staging_dir = write_tables(
        tmp_path / "stored", **{feed.table: baseline_taps for feed in FEEDS}
    )
    bus_taps = [*baseline_taps[1:], tap(10, fare=4000), tap(11, fare="x")]
    halte_taps = [
        *baseline_taps[2:],
        tap(10, card_type=None),
        tap(11, card_type="pass"),
    ]
    input_dir = write_inputs(
        tmp_path / "input", {BUS.table: bus_taps, HALTE.table: halte_taps}
    )
    command = [
        "vet",
        f"--input={input_dir}",
        f"--staging={staging_dir}",
        f"--target={tmp_path}",
    ]

    def run_vet(*options: str) -> list[int]:
        main([*command, f"--quarantine={tmp_path / 'bad'}", *options])
        folders = [
            TableFolder(spark, str(tmp_path / name)) for name in ("released", "held")
        ]
        return [folder.read(feed.table).count() for folder in folders for feed in FEEDS]

    with pytest.raises(RejectedRowsError):
        main(command)
    assert run_vet() == [10, 0, 0, 10]
    assert json.loads(capsys.readouterr().out)[HALTE.table]["drifted"] == [
        "card_type_var"
    ]
    assert rows(read_findings(spark, str(tmp_path)).filter("distance > 0")) == [
        ("bus", "fare_int", 10, 10, 0, 0, 1, 0.1, False),
        ("halte", "card_type_var", 10, 10, 0, 1, 1, 0.2, True),
    ]
    assert run_vet("--limit=0.05") == [0, 0, 10, 10]


def test_warehouse_loads_each_clean_tap_once_with_stable_surrogate_keys(
    spark, awkward_dir
):
    facts = job_load_star_schema(spark, awkward_dir).toArrow()
    columns = "feed", "origin", "line_no", "card_number_var", "status_var"
    expected = [
        (feed, 1 if origin == "staged" else 2, line_no, card)
        for feed, origin, line_no, card, status in get_sql_rows(
            "merged_taps", awkward_dir, *columns
        )
        if status == "S"
    ]
    assert rows(facts, "feed", "load_no", "line_no", "card_number_var") == sorted(
        expected
    )
    for dimension in DIMENSIONS:
        dimension_rows = set(rows(facts, "load_no", dimension.key, *dimension.columns))
        assert all((row[1] == 0) == (row[-1] is None) for row in dimension_rows)
        members = {row[1:] for row in dimension_rows if row[1] > 0}
        assert (
            len(members)
            == len({row[0] for row in members})
            == len({row[1:] for row in members})
        )
        first_keys, second_keys = (
            {row[1] for row in dimension_rows if row[0] == n} for n in (1, 2)
        )
        assert all(key > max(first_keys) for key in second_keys - first_keys - {0})


def test_load_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Warehouse, "check_keys", lambda *_: 1 / 0)
        warehouse.load(
            union_by_feed({BUS: frame(spark, BUS.table_schema, [tap(9, card="lost")])})
        )
    assert rows(warehouse.read()) == []

    taps = {BUS.table: [tap(1, card=None)], HALTE.table: [tap(1, shelter=None)]}
    input_dir = write_inputs(tmp_path / "input", taps)
    for _ in range(2):
        main(["load", f"--input={input_dir}", f"--target={warehouse.root}"])
    assert rows(warehouse.read(), "feed", "load_no", "card_number_var", "place") == [
        ("bus", 1, None, "AB-001"),
        ("halte", 1, "0001", "UNKNOWN"),
    ]
    with pytest.raises(ValueError, match="place key -1"):
        warehouse.check_keys(warehouse.facts.read().withColumn("place_key", lit(-1)))


def load(warehouse: Warehouse, bus_taps: list = (), halte_taps: list = ()) -> int:
    """Load staged taps into the warehouse and return the number of fact rows inserted."""
    staged = {BUS: bus_taps, HALTE: halte_taps}
    dfs = {
        feed: frame(warehouse.spark, feed.table_schema, taps)
        for feed, taps in staged.items()
    }
    return warehouse.load(union_by_feed(dfs))


def test_load_does_not_rescan_taps_or_facts_per_dimension(spark, tmp_path, monkeypatch):
    scans = []

    def spy_on_scans(cls: type, method_name: str) -> None:
        original_method = getattr(cls, method_name)

        def wrapper(instance, *args):
            df = instance._df if cls is DataFrameWriter else instance
            plan = df._jdf.queryExecution().optimizedPlan().toString()
            scans.extend(
                line for line in plan.splitlines() if line.endswith("] parquet")
            )
            return original_method(instance, *args)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on_scans(DataFrameWriter, "parquet")
    for method_name in ("collect", "count"):
        spy_on_scans(type(spark.range(0)), method_name)
    assert load(Warehouse(spark, str(tmp_path)), [tap(1), tap(2)], [tap(1)]) == 3
    # The cleaned taps are scanned once each for the dimensions, the facts and the ID list.
    assert sum("successful" in scan for scan in scans) == 3
    assert sum("fare_int" in scan and "card_key" in scan for scan in scans) == 1


@pytest.mark.usefixtures("leaves_no_scratch", "many_partitions")
def test_load_distinguishes_nulls_empty_strings_and_values_shared_by_dimensions(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    shared_tap = tap(1, card="X", card_type="X", vehicle="X", shelter="X")
    null_tap = tap(
        2, uuid=None, card=None, card_type=None, vehicle=None, shelter=None, time=None
    )
    empty_string_tap = tap(4, card="", card_type="", shelter="")
    assert load(warehouse) == 0
    assert (
        load(
            warehouse,
            [shared_tap, shared_tap, null_tap, tap(3, uuid=None)],
            [shared_tap],
        )
        == 3
    )
    assert load(warehouse, [tap(5, card="failed", status="F")]) == 0
    assert load(warehouse, [tap(5)], [shared_tap, null_tap, empty_string_tap]) == 2
    assert rows(
        warehouse.read(), "feed", "line_no", *[dim.value for dim in DIMENSIONS]
    ) == [
        ("bus", 1, "X", "X", "X"),
        ("bus", 2, None, "UNKNOWN", None),
        ("halte", 1, "X", "X", "X"),
        ("halte", 2, None, "UNKNOWN", "UNKNOWN"),
        ("halte", 4, "", "", ""),
    ]
    assert [warehouse.members(dim).read().count() for dim in DIMENSIONS] == [3, 4, 5]


def test_check_keys_rejects_null_foreign_keys_and_duplicate_dimension_keys(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    load(warehouse, [tap(1)])
    facts_df = warehouse.facts.read()
    card_dim = warehouse.members(DIMENSIONS[0])
    with pytest.raises(ValueError, match="card_type key None"):
        warehouse.check_keys(
            facts_df.withColumn("card_type_key", lit(None).cast("long"))
        )
    card_dim.append(card_dim.read([0]), card_dim.next_batch())
    warehouse.check_keys(facts_df)
    card_dim.append(card_dim.read([1]), card_dim.next_batch())
    with pytest.raises(ValueError, match="card key"):
        warehouse.check_keys(facts_df)


@pytest.mark.usefixtures("leaves_no_scratch")
def test_settlement_allocates_fares_exactly_and_rejects_unbalanced_statements(
    spark, tmp_path
):
    after_midnight = at("00:10", DAY + timedelta(1))
    bus_taps = [
        tap(1, time=at("23:50"), fare=101, armada_id_var="A"),
        tap(2, time=after_midnight, fare=0, armada_id_var="B"),
        tap(3, card="refund", entry=False, fare=-5, armada_id_var="A"),
        tap(4, card=None, fare=7),
        tap(5, time=None, fare=999),
    ]
    halte_taps = [
        tap(1, time=after_midnight, fare=None),
        tap(2, time=after_midnight + timedelta(hours=1), entry=False, fare=0),
        tap(3, card="refund", entry=False, fare=0),
    ]
    data_dir = write_tables(
        tmp_path / "data", **{BUS.table: bus_taps, HALTE.table: halte_taps}
    )
    table = open_statement_table(spark, str(tmp_path / "statements"))
    for _ in range(2):
        main(["settle", f"--data={data_dir}", f"--target={table.path}"])
    with pytest.raises(ValueError, match="off by -64"):
        publish_statements(table.read().filter("fleet_id = 'A'"), table)
    assert rows(table.read()) == [
        (DAY, "bus", "A", 1, 96, 34 - 2, -64),
        (DAY, "bus", "B", 1, 0, 34, 34),
        (DAY, "bus", "UNKNOWN", 1, 7, 7, 0),
        (DAY, "halte", "SHELTERS", 1, 0, 33 - 3, 30),
    ]

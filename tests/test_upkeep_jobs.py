"""Tests for delivery merges, incremental refreshes, backfills, upserts and bad record recovery."""

import csv
import io
import json
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from fareflow.cli import main
from fareflow.functions.parsing import NULL_TOKENS
from fareflow.jobs.archive import Archive
from fareflow.jobs.incremental import TapStore, merge_deliveries, refresh_reports
from fareflow.jobs.maintenance import (
    backfill,
    open_route_archive_table,
    open_route_upsert_table,
    upsert_report,
)
from fareflow.jobs.repair import (
    quarantine_delivery,
    recover_bus_lines,
    recover_csv_lines,
)
from fareflow.plans.deliveries import split_valid_invalid, validate_rows
from fareflow.plans.lookups import get_dated_assignments
from fareflow.plans.trips import pair_taps
from fareflow.schemas import (
    ASSIGNMENTS,
    BUS,
    BUS_LINES,
    BY_FARE,
    BY_ROUTE,
    HALTE,
    LOOKUPS,
    ROUTES,
)
from fareflow.sources.dated import DatePartitionedTable
from fareflow.sources.quarantine import RejectedRowsError
from fareflow.sources.tables import TableFolder, read_table
from tests.builders import DAY, accepted, at, frame, read_csv_output, tap, write_inputs
from tests.compare import rows, get_sql_rows

NEXT_DAY = DAY + timedelta(1)


def build_delivery_df(spark, *taps: dict):
    raw_rows = [
        {name: str(value) for name, value in row.items() if value is not None}
        for row in taps
    ]
    records = [row | {"line_no": int(row["line_no"])} for row in raw_rows]
    return frame(spark, BUS.delivery_schema, records)


def delivery(spark, *taps: dict) -> dict:
    return {
        BUS: split_valid_invalid(
            validate_rows(build_delivery_df(spark, *taps), BUS.fields)
        )
    }


@pytest.fixture
def store(spark, tmp_path):
    return TapStore(spark, str(tmp_path / "taps"))


def test_merge_inserts_only_new_ids(spark, store):
    merge_deliveries(store, delivery(spark, tap(5, status="F"), tap(6, uuid=None)))
    incoming = delivery(
        spark, tap(1, uuid="tap-5"), tap(2, uuid="NA"), tap(3), tap(4, uuid="tap-3")
    )
    assert [
        merge_deliveries(store, incoming)[BUS.table]["inserted"] for _ in range(2)
    ] == [1, 0]
    actual = rows(store.read(), "batch", "line_no", "status_var")
    assert actual == [(0, 5, "F"), (0, 6, "S"), (1, 3, "S")]


def test_pairing_merged_deliveries_matches_concatenated_feed(spark, tmp_path):
    store = TapStore(spark, str(tmp_path))
    first_batch = [tap(1, entry=False), tap(2)]
    second_batch = [tap(1, uuid="a", entry=False), tap(2, uuid="b")]
    for taps in (first_batch, second_batch):
        store.merge(BUS, frame(spark, BUS.table_schema, taps))
    combined_df = accepted(
        spark,
        [row | {"line_no": n} for n, row in enumerate(first_batch + second_batch)],
    )
    actual = rows(pair_taps(store.taps()))
    expected = rows(pair_taps(combined_df))
    assert [row[2:] for row in actual] == [row[2:] for row in expected]
    assert [row[3] for row in actual] == ["no_entry", "complete", "no_exit"]
    assert len({row[:2] for row in actual}) == 3


def test_merge_rejects_delivery_with_invalid_rows_by_default(spark, store):
    with pytest.raises(RejectedRowsError):
        merge_deliveries(store, delivery(spark, tap(1), tap(2, time="yesterday")))
    assert rows(store.read()) == []


def test_refresh_rewrites_only_affected_dates_and_is_resumable(
    spark, store, tmp_path, monkeypatch
):
    archive = Archive(spark, str(tmp_path / "archive"))
    assignments = get_dated_assignments(
        frame(spark, LOOKUPS[ASSIGNMENTS], [("3/2/2026", "AB1", "1")])
    )
    refresh_args = (
        store,
        assignments,
        frame(spark, LOOKUPS[ROUTES], [("1", "One")]),
        archive,
    )
    merge_deliveries(store, delivery(spark, tap(1), tap(2, time=at("08:00", NEXT_DAY))))
    assert refresh_reports(*refresh_args) == {DAY, NEXT_DAY}
    original_files = set(tmp_path.glob(f"archive/*/tanggal={NEXT_DAY}/*"))

    late_delivery = delivery(
        spark, tap(3), tap(4, time=at("09:00", NEXT_DAY), status="F")
    )
    merge_deliveries(store, late_delivery)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(DatePartitionedTable, "replace_dates", lambda *_: 1 / 0)
        refresh_reports(*refresh_args)
    merge_deliveries(store, late_delivery)
    assert [refresh_reports(*refresh_args) for _ in range(2)] == [{DAY}, set()]

    expected_fares = [(DAY, 3500, True, 2, 7000), (NEXT_DAY, 3500, True, 1, 3500)]
    assert rows(archive.report(BY_FARE).read()) == expected_fares
    assert rows(archive.report(BY_ROUTE).read()) == [(DAY, "1", "One", True, 2, 7000)]
    assert (
        original_files
        and set(tmp_path.glob(f"archive/*/tanggal={NEXT_DAY}/*")) == original_files
    )


def build_route_report_df(spark, *daily_amounts):
    records = [(day, "1", None, True, 1, amount) for day, amount in daily_amounts]
    return frame(spark, BY_ROUTE.schema, records)


def test_upsert_is_idempotent(spark, tmp_path):
    table = open_route_upsert_table(spark, str(tmp_path))
    upsert_report(table, build_route_report_df(spark, (None, 1), (DAY, 1)))
    updates_df = build_route_report_df(spark, (DAY, 2), (NEXT_DAY, 2))
    columns = "tanggal", "total_amount", "action"
    first_run, second_run = (
        rows(upsert_report(table, updates_df), *columns) for _ in range(2)
    )
    assert first_run == [
        (None, 1, "kept"),
        (DAY, 2, "updated"),
        (NEXT_DAY, 2, "inserted"),
    ]
    assert second_run == [
        (None, 1, "kept"),
        (DAY, 2, "updated"),
        (NEXT_DAY, 2, "updated"),
    ]


def test_backfill_is_idempotent(spark, tmp_path):
    table = open_route_archive_table(spark, str(tmp_path / "routes"))
    later_day = date(2026, 3, 9)
    backfill(
        table,
        build_route_report_df(spark, (DAY, 1), (NEXT_DAY, 1), (later_day, 1)),
        DAY,
        later_day,
    )
    for _ in range(2):
        backfill(
            table, build_route_report_df(spark, (DAY, 2), (later_day, 2)), DAY, NEXT_DAY
        )
        assert rows(table.read(), "tanggal", "total_amount") == [
            (DAY, 2),
            (later_day, 1),
        ]
    with pytest.raises(ValueError):
        backfill(table, build_route_report_df(spark), NEXT_DAY, DAY)


def test_quarantine_preserves_raw_rows(spark, tmp_path):
    invalid_tap = tap(2, fare="1800.5", time="2026-04-31 08:00:00", card="NA")
    raw_df = build_delivery_df(spark, tap(1), invalid_tap)
    quarantine = TableFolder(spark, str(tmp_path))
    invalid_fields = [
        (2, "fare_int", "1800.5"),
        (2, "waktu_transaksi", "2026-04-31 08:00:00"),
    ]
    assert rows(quarantine_delivery(BUS, raw_df, quarantine)) == invalid_fields
    assert rows(quarantine.read(BUS.delivery)) == rows(raw_df.filter("line_no = 2"))


def typed_by_hand(name: str, text: str):
    """Parse a field in plain Python using the ingest rules; raise ValueError if it is invalid."""
    is_number = re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text)
    if name.endswith("_boo"):
        return not (text.lower() == "false" or (is_number and Decimal(text) == 0))
    if text in NULL_TOKENS:
        return None
    if name in ("waktu_transaksi", "insert_on_dtm"):
        if not re.fullmatch(r"....-..-..[ T]..:..:..(\.[0-9]{1,6})?", text):
            raise ValueError(text)
        return datetime.strptime(
            text[:19].replace("T", " "), "%Y-%m-%d %H:%M:%S"
        ).replace(microsecond=int(text[20:].ljust(6, "0")))
    if name.endswith(("_int", "_flo")) and not is_number:
        raise ValueError(text)
    if name.endswith("_int"):
        if Decimal(text) % 1 or not -(2**63) <= Decimal(text) < 2**63:
            raise ValueError(text)
        return int(Decimal(text))
    return float(text) if name.endswith("_flo") else text


def reference_classify_line(line: str | None) -> tuple:
    """Classify a CSV line; it is well-formed if its 16 fields round-trip with the same quoting."""
    if not line:
        return ("blank",)
    if line == ",".join(BUS.fields.names):
        return ("header",)
    csv.field_size_limit(10**6)
    record = next(csv.reader(io.StringIO(line.replace("\n", "\0"))))
    fields = [field.replace("\0", "\n") for field in record]
    serialized = ""
    for field in fields:
        is_quoted = line.startswith('"', len(serialized)) or '"' in field
        serialized += (
            '"' + field.replace('"', '""') + '"' if is_quoted else field
        ) + ","
    if len(fields) != 16 or serialized != line + ",":
        return ("malformed",)
    try:
        return ("ok", *map(typed_by_hand, BUS.fields.names, fields))
    except ValueError:
        return ("unreadable",)


def test_recovery_classifies_all_lines_and_quarantines_invalid_ones(
    spark, awkward_dir, tmp_path
):
    lines = read_table(spark, awkward_dir, BUS_LINES)
    recovered, quarantine = (
        TableFolder(spark, str(tmp_path / name)) for name in ("good", "bad")
    )
    classified_df = recover_bus_lines(lines, recovered, quarantine)
    expected = {line_no: reference_classify_line(line) for line_no, line in rows(lines)}
    assert len({status for status, *_ in expected.values()}) == 5
    padded = [
        (line_no, *result, *[None] * (17 - len(result)))
        for line_no, result in expected.items()
    ]
    assert rows(classified_df.drop("raw_line")) == padded
    summary = recover_csv_lines(spark, awkward_dir)
    assert rows(summary) == rows(classified_df, *summary.columns)
    valid_rows = [
        (line_no, *values) for line_no, status, *values in padded if status == "ok"
    ]
    assert rows(recovered.read(BUS.table)) == valid_rows
    invalid_rows = [
        row for row in rows(lines) if expected[row[0]][0] in ("malformed", "unreadable")
    ]
    assert rows(quarantine.read(BUS_LINES)) == invalid_rows


@pytest.mark.usefixtures("leaves_no_scratch")
def test_cli_runs_incremental_load(spark, tmp_path, capsys):
    lookups = {ASSIGNMENTS: [("3/2/2026", "AB1", "1")], ROUTES: [("1", "One")]}
    write_inputs(tmp_path / "input", {BUS.table: [tap(1)], HALTE.table: [], **lookups})
    path_args = [
        f"--{name}={tmp_path / name}"
        for name in ("input", "store", "archive", "run-log")
    ]
    main(["increment", *path_args, "--retries=0"])
    assert json.loads(capsys.readouterr().out)["refresh"] == {
        "reports": {"rewritten": [str(DAY)]}
    }
    report_table = Archive(spark, str(tmp_path / "archive")).report(BY_ROUTE)
    assert rows(report_table.read()) == [(DAY, "1", "One", True, 1, 3500)]


@pytest.mark.usefixtures("leaves_no_scratch")
def test_cli_writes_route_report_to_all_sinks(spark, awkward_dir, tmp_path):
    expected = get_sql_rows("report_by_route", awkward_dir)
    common_args = [f"--data={awkward_dir}", f"--quarantine={tmp_path / 'bad'}"]
    main(["archive", *common_args, f"--archive={tmp_path / 'a'}"])
    date_range_args = "--first=2026-01-01", "--last=2026-12-31"
    main(["backfill", *common_args, f"--target={tmp_path / 'b'}", *date_range_args])
    main(["upsert", *common_args, f"--target={tmp_path / 'c'}"])
    with pytest.raises(RejectedRowsError):
        main(["query", "report_by_route", common_args[0]])
    main(["query", "report_by_fare", common_args[0]])
    main(["query", "report_by_route", *common_args, f"--output={tmp_path / 'd.csv'}"])
    assert rows(Archive(spark, str(tmp_path / "a")).report(BY_ROUTE).read()) == expected
    backfilled_df = open_route_archive_table(spark, str(tmp_path / "b")).read()
    assert rows(backfilled_df, *BY_ROUTE.schema.names) == expected
    assert rows(open_route_upsert_table(spark, str(tmp_path / "c")).read()) == expected
    assert len(read_csv_output(tmp_path / "d.csv")) == len(expected) + 1


@pytest.mark.usefixtures("leaves_no_scratch")
def test_cli_recovers_valid_rows_from_malformed_csv(spark, tmp_path, capsys):
    # Deliberately malformed synthetic file: the second line has an unterminated quote.
    lines = [",".join(BUS.fields.names), '"cut', "", "kept" + "," * 15]
    (tmp_path / "bus.csv").write_bytes("\r\n".join(lines).encode())
    main(["recover", f"--file={tmp_path / 'bus.csv'}", f"--target={tmp_path / 'out'}"])
    assert json.loads(capsys.readouterr().out) == {
        "header": 1,
        "malformed": 1,
        "blank": 1,
        "ok": 1,
    }
    recovered_df = read_table(spark, str(tmp_path / "out"), BUS.table)
    assert rows(recovered_df, "line_no", "uuid") == [(4, "kept")]

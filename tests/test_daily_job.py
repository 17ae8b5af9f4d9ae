"""End-to-end tests for the daily job, from CSV to published reports, including failure modes."""

import json
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fareflow.cli import main
from fareflow.jobs import runs
from fareflow.jobs.daily import run_daily_refresh
from fareflow.jobs.ingest import InputFiles, ingest, read_staged_inputs
from fareflow.jobs.publish import (
    DEMO_RUN_TIMES,
    add_audit_columns,
    job_publish,
    read_published,
)
from fareflow.jobs.record import RunRecord
from fareflow.jobs.runs import JobRun
from fareflow.schemas import ASSIGNMENTS, BUS, CORRIDORS, HALTE, ROUTES
from fareflow.sources.published import ReportFolder
from fareflow.sources.quarantine import RejectedRowsError
from fareflow.sources.spelling import ParseOptions
from fareflow.sources.tables import TableFolder
from tests.builders import DAY, at, read_csv_output, tap, write_inputs
from tests.compare import rows, get_sql_rows

INPUTS = {
    BUS.table: [
        tap(1, fare="3500.0", entry="1"),
        tap(2, uuid="tap-1", fare=999),
        tap(3, status="F"),
        tap(4, card="NULL", card_type="NA", entry="FALSE", fare="", vehicle="ab_1/2"),
    ],
    HALTE.table: [tap(1, fare=2000, entry="F", transcode_txt='a,"b"\n\\')],
    ASSIGNMENTS: [("3/2/2026", "AB1_A", "07")],
    ROUTES: [("07", "Quay - Hill"), ("7", "Other")],
    CORRIDORS: [("Quay", "1.0", "None")],
}
EXPECTED_REPORT_ROWS = [
    ("by_card_type", DAY, "Pass", None, True, 2, 5500),
    ("by_card_type", DAY, "UNKNOWN", None, False, 0, 0),
    ("by_route", DAY, "07", "Quay - Hill", False, 0, 0),
    ("by_route", DAY, "07", "Quay - Hill", True, 1, 3500),
    ("by_tarif", DAY, "0", None, False, 0, 0),
    ("by_tarif", DAY, "2000", None, True, 1, 2000),
    ("by_tarif", DAY, "3500", None, True, 1, 3500),
]
UNPARSEABLE_TAP_INPUTS = {
    BUS.table: [tap(0, uuid="tap-1", fare="3,500"), *INPUTS[BUS.table]]
}
UNPARSEABLE_DATE_INPUTS = {
    ASSIGNMENTS: [*INPUTS[ASSIGNMENTS], ("2/30/2026", "AB1", "7")]
}
OVERFLOW_INPUTS = {
    HALTE.table: [*INPUTS[HALTE.table], tap(2, card_type="x" * 51, fare=2**31)]
}


@dataclass
class JobEnvironment:
    """Directory layout and helpers for a test deployment of the job."""

    spark: SparkSession
    root: Path

    def deliver(self, overrides: dict | None = None) -> InputFiles:
        return InputFiles(
            self.spark, write_inputs(self.root / "input", INPUTS | (overrides or {}))
        )

    @property
    def staging(self) -> TableFolder:
        return TableFolder(self.spark, str(self.root / "staging"))

    @property
    def tables(self) -> ReportFolder:
        return ReportFolder(self.spark, str(self.root / "tables"))

    def run(self, run_time: str = "07:00") -> JobRun:
        return JobRun(
            self.spark, str(self.root / "runs"), at(run_time), retry_delay=timedelta()
        )

    def refresh(self, inputs: InputFiles, run_time: str = "07:00", **options) -> dict:
        destinations = self.staging, str(self.root / "csv"), self.tables
        return run_daily_refresh(self.run(run_time), inputs, *destinations, **options)

    def record(self, *columns: str) -> list[tuple]:
        return rows(RunRecord(self.spark, str(self.root / "runs")).read(), *columns)

    def published(self) -> list[tuple]:
        return rows(read_published(self.tables).drop("id", "created_at"))


@pytest.fixture
def site(spark, tmp_path):
    return JobEnvironment(spark, tmp_path)


def test_run_publishes_reports_and_records_metrics(site):
    metrics = site.refresh(site.deliver())
    assert site.published() == EXPECTED_REPORT_ROWS
    assert read_csv_output(site.root / "csv" / "output_by_tarif.csv")[:2] == [
        ["tanggal", "tarif", "gate_in_boo", "jumlah_pelanggan", "total_amount"],
        ["2026-03-02", "0", "false", "0", "0"],
    ]
    bus = site.run().figures("transform")[BUS.table]
    assert (
        bus["input"],
        bus["duplicates"],
        bus["deduplicated"],
        bus["successful"],
    ) == (4, 1, 3, 2)
    assert bus["nulls"]["fare_int"] == 1 and "uuid" not in bus["nulls"]
    assert metrics["transform"]["vehicles"]["first_spellings"] == [
        {"position": 1, "no_body_var_original": "AB 1", "no_body_var": "AB-001"},
        {"position": 2, "no_body_var_original": "ab_1/2", "no_body_var": "AB-001"},
    ]
    assert all(0 < site.run().seconds(stage) < 300 for stage in metrics)
    assert metrics["ingest"][ROUTES] == {"input": 2, "set_aside": 0}
    assert metrics["store_by_tarif"] == {"by_tarif": {"stored": 3}}
    assert rows(read_staged_inputs(site.staging)[CORRIDORS]) == [("Quay", 1, None)]


def test_later_runs_append_or_replace_reports_and_overwrite_staging(site):
    inputs = site.deliver()
    for run_time in ("07:00", "08:00"):
        site.refresh(inputs, run_time)
    assert site.published() == sorted(
        EXPECTED_REPORT_ROWS * 2, key=EXPECTED_REPORT_ROWS.index
    )
    site.refresh(inputs, "09:00", replace=True)
    assert site.published() == EXPECTED_REPORT_ROWS
    assert rows(site.staging.read(BUS.table), "line_no", "fare_int")[:2] == [
        (1, 3500),
        (2, 999),
    ]
    assert site.staging.read(BUS.table).count() == 4


@pytest.mark.parametrize(
    "damage, stage",
    [
        (UNPARSEABLE_TAP_INPUTS, "ingest"),
        (UNPARSEABLE_DATE_INPUTS, "transform"),
        (OVERFLOW_INPUTS, "check_limits"),
    ],
)
def test_invalid_rows_fail_run_and_skip_downstream_stages(site, damage, stage):
    with pytest.raises(RejectedRowsError):
        site.refresh(site.deliver(damage))
    assert site.run().figures(stage) is None
    assert not (site.root / "csv").exists() and not (site.root / "tables").exists()
    assert (stage.replace("check_limits", "publish"), "failed") in site.record(
        "stage", "status"
    )


def test_run_log_retains_failed_stopped_and_resumed_runs(site, capsys):
    assert site.record() == []
    inputs = site.deliver(UNPARSEABLE_DATE_INPUTS)
    options = {"quarantine_dir": str(site.root / "bad")}
    with pytest.raises(RejectedRowsError):
        site.refresh(inputs)
    first_run_log = site.record()
    site.refresh(inputs, stop_after="export", **options)
    site.refresh(inputs, **options)
    assert site.record()[:3] == first_run_log
    full_log = site.record(
        "position", "run_no", "stage", "status", "row_count", "error", "seconds"
    )
    assert [row[1:5] for row in full_log[:9]] == [
        (1, "ingest", "success", 5),
        (1, "publish", "skipped", None),
        (1, "transform", "failed", None),
        (2, "ingest", "success", 5),
        (2, "publish", "stopped", None),
        (2, "transform", "success", 7),
        (3, "ingest", "success", 5),
        (3, "publish", "success", 7),
        (3, "transform", "success", 7),
    ]
    for *_, status, _, error, seconds in full_log[:9]:
        assert "2/30/2026" in error if status == "failed" else error is None
        assert seconds is None if status == "skipped" else seconds > 0
    assert full_log[9:] == [
        (n, run, "transform", *[None] * 4) for n in (1, 2) for run in (2, 3)
    ]
    main(["record", f"--run-log={site.root / 'runs'}"])
    assert "ab_1/2" in capsys.readouterr().out


def test_invalid_rows_are_quarantined_when_configured(site):
    inputs = site.deliver(
        UNPARSEABLE_TAP_INPUTS | UNPARSEABLE_DATE_INPUTS | OVERFLOW_INPUTS
    )
    metrics = site.refresh(inputs, quarantine_dir=str(site.root / "bad"))
    assert site.published() == EXPECTED_REPORT_ROWS
    assert [counts["set_aside"] for counts in metrics["check_limits"].values()] == [
        1,
        0,
        1,
    ]
    assert metrics["transform"][ASSIGNMENTS] == {"set_aside": 1}
    [path] = (site.root / "bad").rglob(f"{BUS.table}.parquet")
    assert rows(site.spark.read.parquet(str(path)), "line_no", "fare_int") == [
        (1, "3,500")
    ]
    assert (
        read_csv_output(site.root / "csv" / "output_by_card_type.csv")[-1][1]
        == "x" * 51
    )


def test_record_with_too_few_fields_is_rejected(site):
    inputs = site.deliver()
    with (site.root / "input" / f"{BUS.table}.csv").open("a") as file:
        file.write(",cut\n")
    valid_df, rejected_df = inputs.typed(BUS.table)
    assert valid_df.count() == 4
    assert rows(rejected_df, "line_no", "malformed_record") == [(5, ",cut")]


def test_applies_custom_parse_options(site):
    taps = [
        tap(1, time="8.3.2026 2:30", entry="F", fare="-"),
        tap(2, entry="T"),
        tap(3, time="31.4.2026 8:00"),
    ]
    base_inputs = site.deliver(
        {BUS.table: taps, ASSIGNMENTS: [("2026-03-02", "AB1", "-")]}
    )
    inputs = replace(
        base_inputs, spelling=ParseOptions(["-"], ["f"], "d.M.yyyy H:mm", "yyyy-MM-dd")
    )
    valid_df, rejected_df = inputs.typed(BUS.table)
    assert rows(valid_df, "line_no", "waktu_transaksi", "gate_in_boo", "fare_int") == [
        (1, datetime(2026, 3, 8, 2, 30), False, None),
        (2, at("08:00"), True, 3500),
    ]
    assert rows(rejected_df, "waktu_transaksi") == [("31.4.2026 8:00",)]
    assert rows(inputs.assignments(), "tanggal", "rute_realisasi") == [(DAY, None)]


def test_failed_ingest_leaves_staging_unchanged(site):
    ingest(site.deliver(), site.staging)
    with pytest.raises(RejectedRowsError):
        ingest(site.deliver(UNPARSEABLE_TAP_INPUTS | {HALTE.table: []}), site.staging)
    inputs = site.deliver({HALTE.table: []})
    (site.root / "input" / f"{CORRIDORS}.csv").unlink()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        ingest(inputs, site.staging)
    assert site.staging.read(HALTE.table).count() == 1
    ingest(site.deliver({HALTE.table: []}), site.staging)
    assert site.staging.read(HALTE.table).count() == 0


def test_publishes_exactly_once_despite_crash_before_each_checkpoint(site, monkeypatch):
    original_write_note = runs.write_note
    crashed_paths = set()

    def crash_on_first_write(spark, path, metrics):
        if path not in crashed_paths:
            crashed_paths.add(path)
            raise SystemExit
        original_write_note(spark, path, metrics)

    monkeypatch.setattr(runs, "write_note", crash_on_first_write)
    inputs = site.deliver()
    for _ in range(7):
        with pytest.raises(SystemExit):
            site.refresh(inputs)
    assert len(site.refresh(inputs)) == 7
    assert site.published() == EXPECTED_REPORT_ROWS
    assert len(read_csv_output(site.root / "csv" / "output_by_route.csv")) == 3


def test_resumed_run_skips_completed_ingest(site):
    assert list(site.refresh(site.deliver(), stop_after="ingest")) == ["ingest"]
    site.refresh(InputFiles(site.spark, str(site.root / "gone")))
    assert site.published() == EXPECTED_REPORT_ROWS


@pytest.mark.parametrize("error, attempts", [(OSError, 3), (RejectedRowsError, 1)])
def test_stage_is_retried_twice_except_on_data_errors(site, error, attempts):
    calls = []

    def failing_stage():
        calls.append("first")
        raise error

    with pytest.raises(error):
        site.run().execute(
            {"first": failing_stage, "second": lambda: calls.append("second")}
        )
    assert calls == ["first"] * attempts


def test_audit_ids_are_unique_and_follow_key_order(spark, awkward_dir, many_partitions):
    report_rows = get_sql_rows("report_by_route", awkward_dir)
    audited_rows = rows(add_audit_columns(spark, awkward_dir))
    assert [row[1:] for row in audited_rows] == [
        (*row, DEMO_RUN_TIMES[0]) for row in report_rows
    ]
    assert len({row[0] for row in audited_rows}) == len(report_rows)


def test_cli_runs_stages_individually(site):
    site.deliver()
    commands = {
        "ingest": ["input", "staging"],
        "transform": ["staging", "reports"],
        "publish": ["reports", "csv", "tables"],
    }
    for command, dir_names in commands.items():
        options = [f"--{name}={site.root / name}" for name in [*dir_names, "run-log"]]
        main([command, "--retries=0", *options])
    assert site.published() == EXPECTED_REPORT_ROWS

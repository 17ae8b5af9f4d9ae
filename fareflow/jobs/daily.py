"""Daily job: ingest, transform and publish in a single resumable run."""

import time
from collections.abc import Iterable
from functools import partial

from fareflow.jobs.ingest import InputFiles, ingest
from fareflow.jobs.publish import build_publish_stages
from fareflow.jobs.record import RunRecord, StageRecord
from fareflow.jobs.runs import Metrics, JobRun
from fareflow.jobs.transform import VEHICLES, transform
from fareflow.schemas import FEEDS, REPORTS
from fareflow.sources.published import ReportStore
from fareflow.sources.tables import TableFolder, TableStore


def run_daily_refresh(
    run: JobRun,
    inputs: InputFiles,
    staging: TableStore,
    csv_dir: str,
    tables: ReportStore,
    quarantine_dir: str | None = None,
    replace: bool = False,
    stop_after: str | None = None,
) -> dict[str, Metrics]:
    """Rebuild and publish all reports from the raw inputs, and return per-stage metrics.

    This is a full refresh, so late-arriving taps count towards their service date. Without
    ``quarantine_dir``, any malformed or over-limit row fails the run. To resume a run that failed
    or was ended by ``stop_after``, call again with the same run time. Every call is logged to the
    ``RunRecord`` in the run's log directory, regardless of outcome.
    """

    def get_quarantine_dir(stage: str) -> str | None:
        return quarantine_dir and f"{quarantine_dir}/{stage}"

    results = TableFolder(run.spark, f"{run.folder}/reports")
    publish_stages = build_publish_stages(
        run, results, csv_dir, tables, get_quarantine_dir("publish"), replace
    )
    stages = {
        "ingest": partial(ingest, inputs, staging, get_quarantine_dir("ingest")),
        "transform": partial(
            transform, staging, staging, results, get_quarantine_dir("transform")
        ),
        **publish_stages,
    }
    phases = {
        "ingest": ["ingest"],
        "transform": ["transform"],
        "publish": list(publish_stages),
    }
    start_time = time.perf_counter() - _total_stage_seconds(run, stages)
    failure = None
    try:
        return run.execute(stages, stop_after)
    except BaseException as error:
        failure = error
        raise
    finally:
        elapsed = time.perf_counter() - start_time
        RunRecord(run.spark, run.log_dir).add(
            run.time, _build_stage_records(run, phases, failure, elapsed)
        )


def _total_stage_seconds(run: JobRun, stages: Iterable[str]) -> float:
    return sum(run.seconds(stage) or 0 for stage in stages)


def _build_stage_records(
    run: JobRun,
    phases: dict[str, list[str]],
    failure: BaseException | None,
    elapsed: float,
) -> list[StageRecord]:
    """Build one status record per phase.

    On failure, the error and any time not spent on completed phases are attributed to the first
    incomplete phase.
    """
    records = []
    for name, stages in phases.items():
        duration = _total_stage_seconds(run, stages)
        if run.figures(stages[-1]) is not None:
            record = StageRecord(
                name, "success", seconds=duration, **_get_stage_metrics(run, name)
            )
            elapsed -= duration
        elif failure is not None:
            record = StageRecord(
                name, "failed", f"{type(failure).__name__}: {failure}", elapsed
            )
            failure = None
        else:
            record = StageRecord(
                name, "stopped" if duration else "skipped", seconds=duration or None
            )
        records.append(record)
    return records


def _get_stage_metrics(run: JobRun, phase: str) -> dict:
    """Return summary metrics for a completed phase.

    ``row_count`` is the number of taps staged (ingest), report rows built (transform) or rows
    appended (publish). The transform phase also reports vehicle number variants.
    """
    if phase == "publish":
        report_metrics = [
            run.figures(f"store_{report.name}")[report.name] for report in REPORTS
        ]
        return {"row_count": sum(metrics["stored"] for metrics in report_metrics)}
    metrics = run.figures(phase)
    if phase == "ingest":
        feed_metrics = [metrics[feed.table] for feed in FEEDS]
        return {
            "row_count": sum(
                counts["input"] - counts["set_aside"] for counts in feed_metrics
            )
        }
    row_count = sum(metrics[report.name]["report"] for report in REPORTS)
    return {"row_count": row_count, "spellings": metrics[VEHICLES]["first_spellings"]}

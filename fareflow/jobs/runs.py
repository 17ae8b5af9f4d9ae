"""Resumable job runs that checkpoint completed stages and their metrics."""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from fareflow.scratch import Scratch
from fareflow.sources.files import read_metadata_file, write_note
from fareflow.sources.published import format_run_label
from fareflow.sources.quarantine import RejectedRowsError

# Stage metrics, keyed by dataset and then by metric name.
Metrics = dict[str, dict]
Stage = Callable[[], Metrics]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobRun:
    """A single run of a job, identified by its timestamp.

    Each completed stage writes a JSON checkpoint with its metrics and duration under ``log_dir``.
    Rerunning with the same timestamp skips those stages. A stage can be interrupted after doing
    its work but before writing its checkpoint, so every stage must be idempotent.
    """

    spark: SparkSession
    log_dir: str
    time: datetime = field(default_factory=datetime.now)
    retries: int = 2
    retry_delay: timedelta = timedelta(minutes=5)

    @property
    def folder(self) -> str:
        """The checkpoint directory for this run."""
        return f"{self.log_dir}/{format_run_label(self.time)}"

    def figures(self, stage: str) -> Metrics | None:
        """Return a stage's metrics, or None if it has not completed."""
        return self._note(stage).get("figures")

    def seconds(self, stage: str) -> float | None:
        """Return a stage's duration including retries, or None if it has not completed."""
        return self._note(stage).get("seconds")

    def execute(
        self, stages: Mapping[str, Stage], stop_after: str | None = None
    ) -> dict[str, Metrics]:
        """Run the pending stages in order. A permanent failure aborts the remaining stages."""
        if stop_after is not None and stop_after not in stages:
            raise ValueError(f"No stage {stop_after!r}; there are {', '.join(stages)}")
        metrics_by_stage = {}
        for name, stage in stages.items():
            metrics = self.figures(name)
            if metrics is None:
                start_time = time.perf_counter()
                metrics = self._attempt(name, stage)
                checkpoint = {
                    "figures": metrics,
                    "seconds": time.perf_counter() - start_time,
                }
                write_note(self.spark, f"{self.folder}/{name}.json", checkpoint)
            log.info("Stage %s has finished: %s", name, metrics)
            metrics_by_stage[name] = metrics
            if name == stop_after:
                break
        return metrics_by_stage

    def _note(self, stage: str) -> dict:
        return read_metadata_file(self.spark, f"{self.folder}/{stage}.json") or {}

    def _attempt(self, name: str, stage: Stage) -> Metrics:
        for _ in range(self.retries):
            try:
                return stage()
            except RejectedRowsError:
                raise
            except Exception:
                log.exception(
                    "Stage %s failed; trying again in %s", name, self.retry_delay
                )
                time.sleep(self.retry_delay.total_seconds())
        return stage()


def create_demo_run(spark: SparkSession, run_time: datetime | None = None) -> JobRun:
    """Create a run that checkpoints to a new scratch directory and retries without delay."""
    log_dir = Scratch(spark).path("runs")
    return JobRun(spark, log_dir, run_time or datetime.now(), retry_delay=timedelta())

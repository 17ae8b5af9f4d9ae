"""Audit log of all daily runs, including failed ones, for troubleshooting."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import ArrayType

from fareflow.operators.combine import union_all
from fareflow.schemas import DOUBLE, INT, LONG, TEXT, TIMESTAMP, layout
from fareflow.sources import files
from fareflow.sources.tables import create_empty_dataframe

_SPELLING_SCHEMA = layout(position=INT, no_body_var_original=TEXT, no_body_var=TEXT)
_OUTCOME_FIELDS = {"status": TEXT, "error": TEXT, "seconds": DOUBLE, "row_count": LONG}
_STAGE_SCHEMA = layout(
    stage=TEXT, **_OUTCOME_FIELDS, spellings=ArrayType(_SPELLING_SCHEMA)
)
_RUN_SCHEMA = layout(run_no=INT, run_time=TIMESTAMP, stages=ArrayType(_STAGE_SCHEMA))


@dataclass(frozen=True)
class StageRecord:
    """Outcome of a stage: "success", "failed", "skipped" or "stopped" (ended early on request)."""

    stage: str
    status: str
    error: str | None = None
    seconds: float | None = None
    row_count: int | None = None
    spellings: Sequence[dict] = ()


@dataclass(frozen=True)
class RunRecord:
    """Run history stored as one immutable JSON file per run under ``<log_dir>/record``.

    Writes do not launch a Spark job, so a run is recorded even if no executors were available.
    """

    spark: SparkSession
    log_dir: str

    def add(self, run_time: datetime, stages: Sequence[StageRecord]) -> None:
        """Record a run under the next run number."""
        run_no = len(self._notes()) + 1
        metadata = {"run_no": run_no, "run_time": run_time.isoformat()}
        metadata["stages"] = list(map(asdict, stages))
        files.write_note(
            self.spark, f"{self.log_dir}/record/{run_no:09d}.json", metadata
        )

    def read(self) -> DataFrame:
        """Return an outcome row (``position`` 0) and any vehicle id spellings per run and stage."""
        runs_df = create_empty_dataframe(self.spark, _RUN_SCHEMA)
        if self._notes():
            runs_df = self.spark.read.schema(_RUN_SCHEMA).json(f"{self.log_dir}/record")
        keys = ["run_no", "run_time", "stage"]
        stages_df = runs_df.select("run_no", "run_time", inline("stages"))
        outcomes_df = stages_df.select(
            *keys, lit(0).alias("position"), *_OUTCOME_FIELDS
        )
        return union_all([outcomes_df, stages_df.select(*keys, inline("spellings"))])

    def _notes(self) -> list[str]:
        return files.glob_paths(self.spark, f"{self.log_dir}/record/*.json")

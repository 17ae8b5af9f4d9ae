"""Materialize intermediate DataFrames to the cluster's shared storage.

Results that are reused, or that end an iteration step, are written as Parquet under
``spark.checkpoint.dir``. This truncates their lineage, protects them from executor loss and gives
Spark accurate size statistics, so they are broadcast only if they really are small.
"""

import atexit
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fareflow.sources.files import resolve_hadoop_path


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; on one machine, a temporary one if unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="fareflow-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


class Scratch:
    """A unique scratch directory under the checkpoint directory.

    When used as a context manager, it deletes the directory on exit. Otherwise the directory is
    kept, because a DataFrame returned to the caller still reads from it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = f"{get_checkpoint_dir(spark)}/fareflow-{uuid4().hex}"

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the scratch directory."""
        return f"{self._root}/{name}"

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Eagerly write ``rows`` to Parquet and return a DataFrame that scans the result."""
        path = self.path(uuid4().hex)
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        fs, root = resolve_hadoop_path(self._spark, self._root)
        fs.delete(root, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch directory that outlives the call, and read them back."""
    return Scratch(rows.sparkSession).materialize(rows)

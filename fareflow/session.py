"""Spark session setup for the CLI, and concurrent execution of independent actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

BYTES_PER_PARTITION = 256 * 2**20

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These settings affect performance only, and ``spark-submit --conf`` overrides them.
_TUNING_CONFIG = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def get_spark_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and directories are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("fareflow")
    spark = builder.config(map={**_STARTUP_CONFIG, **(config or {})}).getOrCreate()
    for key, value in _TUNING_CONFIG.items():
        set_default_config(spark, key, value)
    return spark


def set_default_config(spark: SparkSession, key: str, value: str | int) -> None:
    """Set a session config value unless it is already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Target about 256 MB of input per shuffle partition, unless the count is already configured.

    Adaptive query execution can coalesce small partitions, but cannot split Spark's default
    200 partitions for a sort or an aggregation.
    """
    num_partitions = max(
        input_bytes // BYTES_PER_PARTITION, spark.sparkContext.defaultParallelism
    )
    set_default_config(spark, "spark.sql.shuffle.partitions", num_partitions)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``action`` concurrently on a small number of items so their jobs share the cluster.

    Waits for all actions to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}

"""Helpers for configuring and starting ``foreachBatch`` streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

_ROCKSDB_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: timedelta | None = None,
    preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
    single_pass: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(preprocess(df), batch)`` for each micro-batch.

    The query triggers every ``interval``. Without one, it processes the available data and stops.
    After a failure Spark replays a batch with the same id, so ``process_batch`` must be idempotent.

    Batches are cached and empty ones skipped, unless ``single_pass`` is set. In that case
    ``process_batch`` must fully consume every batch, even a replayed one, since doing so commits
    the streaming state.
    """

    def handle_uncached(df: DataFrame, batch: int) -> None:
        process_batch(preprocess(df), batch)

    def handle_cached(df: DataFrame, batch: int) -> None:
        df = preprocess(df).persist()
        try:
            # Counting commits the streaming state even if a replayed batch has nothing to write.
            if df.count():
                process_batch(df, batch)
        finally:
            df.unpersist()

    handler = handle_uncached if single_pass else handle_cached
    writer = stream_df.writeStream.outputMode("update").foreachBatch(handler)
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval.total_seconds()} seconds")
    return writer.option("checkpointLocation", checkpoint_dir).start()


@contextmanager
def state_settings(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Temporarily configure the state store and the number of state partitions.

    A query started in this context clones the session, so it retains these settings. State that is
    never evicted must stay off the heap, so RocksDB is used unless the session configures a store.
    """
    overrides = {
        name: value
        for name, value in _ROCKSDB_CONFIG.items()
        if spark.conf.get(name, None) is None
    }
    if partitions:
        overrides["spark.sql.shuffle.partitions"] = partitions
    previous_config = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_config.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

"""Run a streaming query over all available data, resuming from its last checkpoint."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quarterbook.sinks.outputs import Outputs

# Data can arrive arbitrarily late, so streams have no watermark and state is never evicted. RocksDB
# keeps state on disk instead of the heap, and changelog checkpointing keeps commits proportional to batch size.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def process_available_batches(
    stream_df: DataFrame, outputs: Outputs, handler: Callable[[str, DataFrame], object]
) -> None:
    """Pass each new micro-batch to ``handler`` with a unique name, blocking until all are processed.

    On restart, Spark replays the unfinished batch with the same rows and name. Handlers use that
    name as an idempotency key when merging, which gives exactly-once semantics.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State is only committed if the whole batch is computed, even if the handler has already processed it.
        batch_df.persist().count()
        try:
            handler(f"batch-{batch_id}", batch_df)
        finally:
            batch_df.unpersist()

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    spark = stream_df.sparkSession
    with _apply_default_settings(
        spark,
        {
            **STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(_state_partitions(spark)),
        },
    ):
        query = writer.option(
            "checkpointLocation", outputs.path("stream_checkpoint")
        ).start()
    query.awaitTermination()


def _state_partitions(spark: SparkSession) -> int:
    """Return the state partition count. It is fixed at the first run, so clusters get at least 200 to allow scaling."""
    sc = spark.sparkContext
    return (
        sc.defaultParallelism
        if sc.master.startswith("local")
        else max(sc.defaultParallelism, 200)
    )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are unset in the session. A streaming query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

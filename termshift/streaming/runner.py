"""Run streaming queries with exactly-once micro-batch semantics."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from termshift.session import apply_default_settings
from termshift.sources import stored
from termshift.sources.warehouse import Run, Warehouse

BATCH_COLUMN = "_batch"

# State never expires, so it is kept on disk rather than on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Stream setup modifies shared session state, so only one thread may do it at a time.
_STREAM_START_LOCK = threading.Lock()


def get_checkpoint_location(warehouse: Warehouse, name: str) -> str:
    """Return the directory that stores a stream's progress and state."""
    return f"{warehouse.folder}/streams/{name}"


@contextmanager
def _use_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store settings while a query starts and copies the session config.

    Adaptive query execution cannot repartition state, and each partition costs a commit per batch,
    so use one partition per core. With dynamic allocation, keep the session's shuffle partitions.
    """
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    applied_keys = apply_default_settings(spark, _STATE_STORE_SETTINGS)
    if spark.conf.get("spark.dynamicAllocation.enabled", "false") == "false":
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
        for key in applied_keys:
            spark.conf.unset(key)


def run_until_caught_up(
    warehouse: Warehouse, name: str, writer: DataStreamWriter
) -> None:
    """Resume a stream from its checkpoint and process all available data."""
    checkpoint = f"{get_checkpoint_location(warehouse, name)}/checkpoint"
    with _STREAM_START_LOCK, _use_state_settings(warehouse.spark):
        query = writer.trigger(availableNow=True).start(checkpointLocation=checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    output_mode: str,
    on_batch: Callable[[Run], object],
    sorted_by: Sequence[str] = (),
) -> None:
    """Pass each available micro-batch to ``on_batch`` as the ``batch`` step of a run.

    The run ID is derived from the batch ID, so a batch replayed after a crash resumes its run
    without publishing twice. If another job published in the meantime, the batch is reapplied to
    that job's version. Rows within each batch file are sorted by the ``sorted_by`` columns.
    """
    spark = warehouse.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_dir = f"{get_checkpoint_location(warehouse, name)}/batches/{batch_id}"
        if stored.find(spark, batch_dir):
            # Spark requires a replayed batch to be evaluated in order to commit its state.
            batch_df.write.format("noop").mode("append").save()
        if sorted_by:
            batch_df = batch_df.sortWithinPartitions(*sorted_by)
        tagged_df = batch_df.withColumn(BATCH_COLUMN, lit(batch_id).cast("bigint"))
        batch_table = stored.write_once(spark, batch_dir, tagged_df)

        def apply_batch(run: Run) -> None:
            run.steps["batch"] = batch_table
            on_batch(run)

        warehouse.run_once(name, f"{name}-{batch_id}", apply_batch)

    with _STREAM_START_LOCK:
        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            process_batch
        )
    run_until_caught_up(warehouse, name, writer)

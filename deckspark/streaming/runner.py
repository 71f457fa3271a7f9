"""Run streaming queries that write to versioned tables with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from deckspark.plans.staging import materialized_for_block
from deckspark.session import unless_set
from deckspark.sources.tables import Table

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def get_batch_limit_options(files_per_batch: int | None) -> dict:
    """Return the file source options that limit the micro-batch size, if a limit is set."""
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}


def run_stream(
    stream_df: DataFrame,
    tables: Sequence[Table],
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    prepare_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> None:
    """Call ``process_batch(batch_df, batch_id)`` on each micro-batch, after ``prepare_batch``.

    The checkpoint is stored in the first table's folder, so the two stay together. Spark replays
    an unfinished batch with the same id, so a ``process_batch`` that reads its tables with
    ``before=batch_id`` and writes them with ``version=batch_id`` is applied exactly once.
    Each batch is materialized first. This computes it only once, commits any upstream state even
    if every write is skipped, and lets ``process_batch`` run in the caller's session with AQE.
    """
    spark = stream_df.sparkSession

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized_for_block(prepare_batch(batch_df), spark) as materialized_df:
            process_batch(materialized_df, batch_id)
        for table in tables:
            table.expire()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(run_batch)
        .trigger(**trigger)
    )
    with unless_set(spark, STATE_STORE_CONF):
        query = writer.start(checkpointLocation=f"{tables[0].path}/_checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()

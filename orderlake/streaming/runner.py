"""Helpers for starting streaming queries from their checkpoints."""

from collections import defaultdict
from threading import Lock

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderlake.session import setting
from orderlake.sinks.journals import KeyedTable

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# If a session starts a second query on the same checkpoint, Spark stops the first, which then appears to have completed.
_checkpoint_locks = defaultdict(Lock)


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (e.g. ``"1 minute"``), or with ``availableNow`` if omitted."""
    writer = writer.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all data landed since the last run, retrying on checkpoint conflicts with a concurrent job."""
    with _checkpoint_locks[checkpoint]:
        while True:
            try:
                start(writer, checkpoint).awaitTermination()
                return
            except StreamingQueryException as error:
                if "Multiple streaming" not in str(error):
                    raise


def start_aggregation(
    aggregated_df: DataFrame, table: KeyedTable, every: str | None = None
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregation by upserting the rows changed in each micro-batch.

    Without a watermark, state is unbounded. RocksDB stores it on disk rather than on the executor heap,
    and changelog checkpointing writes only each micro-batch's changes rather than the full state.
    """
    spark = aggregated_df.sparkSession
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    with (
        setting(spark, f"{_STATE_STORE}.providerClass", _ROCKSDB),
        setting(
            spark, f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled", "true"
        ),
    ):
        return start(writer, f"{table.path}/checkpoint", every)

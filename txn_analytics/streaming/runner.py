"""Start streaming queries that write to warehouse tables with exactly-once semantics.

After a restart, Spark replays an unfinished batch with the same rows and batch ID. Tables commit the
batch ID atomically with the rows, so replays are idempotent. No stream uses a watermark, because
transactions and their duplicates can arrive arbitrarily late and must still be handled.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txn_analytics.runtime import defaulting_to, scratch_scope
from txn_analytics.sources.tables import MicroBatch
from txn_analytics.sources.warehouse import Warehouse

# State is unbounded without a watermark, so use RocksDB to keep it off the executor heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, MicroBatch], None],
    every_minutes: float | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch. Without a trigger interval, process the available data and stop."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, MicroBatch(name, batch_id))

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", warehouse.stream_folder(name)
    )
    if every_minutes:
        writer = writer.trigger(
            processingTime=f"{round(every_minutes * 60_000)} milliseconds"
        )
    else:
        writer = writer.trigger(availableNow=True)
    # A streaming query copies the session configuration when it starts.
    with defaulting_to(stream_df.sparkSession, _STATE_STORE_SETTINGS):
        return writer.foreachBatch(run_batch).start()

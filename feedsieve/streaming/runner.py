"""Start checkpointed streaming queries that can be stopped and resumed at any point.

No stream uses a watermark: rows may arrive days late and must not be dropped. State is therefore
retained indefinitely, in RocksDB or in tables, and results are updated when late data arrives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedsieve.session import scratch_scope
from feedsieve.sinks.tables import Warehouse

# Default to on-disk RocksDB state with changelog checkpointing, unless the session overrides it.
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows, with its batch ID, to `process_batch`.

    The query runs every `trigger_interval`, such as '1 minute'. If omitted, it processes the
    available input and terminates. On restart, Spark replays the unfinished batch with the same
    ID, which a `StoredTable` applies idempotently.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    writer = (
        stream_df.writeStream.foreachBatch(process_with_cleanup)
        .outputMode("update")
        .option("checkpointLocation", warehouse.checkpoint(name))
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
    )
    # A query copies the session config when it starts, so the defaults can be unset afterwards.
    conf = stream_df.sparkSession.conf
    missing_keys = [name for name in _STATE_DEFAULTS if conf.get(name, None) is None]
    try:
        for name in missing_keys:
            conf.set(name, _STATE_DEFAULTS[name])
        return writer.start()
    finally:
        for name in missing_keys:
            conf.unset(name)

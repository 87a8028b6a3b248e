"""Write a stream to a store with exactly-once semantics."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scoopflow.sources.paths import Location
from scoopflow.sources.store import Store

BatchHandler = Callable[[DataFrame, Mapping[str, int]], None]

# Streaming state can outgrow the heap, so keep it on disk in RocksDB with changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each new micro-batch to ``handler``.

    The handler must commit the progress markers it receives with the batch. The query stops once
    all available data is processed, unless ``interval`` sets a trigger interval such as "1 minute".
    The checkpoint is kept inside the store, so a restarted query resumes where it left off.
    """
    marker_key = f"streams.{name}"
    checkpoint_dir = store.stream_folder(name)
    if store.mark(marker_key) is not None and not Location(
        store.spark, checkpoint_dir
    ).exists("offsets"):
        raise FileNotFoundError(
            f"the store holds batches of {name}, but {checkpoint_dir} is missing"
        )
    # Micro-batches arrive in a cloned session with AQE disabled, and so without skew handling.
    # A union runs in the session of its left side, which moves the batch to the store's session.
    empty_df = store.spark.createDataFrame([], stream_df.schema).limit(0)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.mark(marker_key, -1):
            handler(empty_df.union(batch_df), {marker_key: batch_id})
        else:
            # Stateful operators commit their state only when the batch is consumed.
            batch_df.count()

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # A query captures its config at startup. Values set by the caller take precedence.
    conf = stream_df.sparkSession.conf
    unset_keys = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, STATE_SETTINGS[key])
        return writer.trigger(**trigger).start()
    finally:
        for key in unset_keys:
            conf.unset(key)

"""Shared streaming utilities: triggers, checkpoints, state store configuration and exactly-once commits."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forecourt.session import session_settings
from forecourt.sources import filesystem
from forecourt.sources.snapshots import ChangeSet, SnapshotStore

# These streams have no watermark, so their state outgrows the heap and is stored in RocksDB.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger configuration for a streaming query.

    If `trigger_seconds` is None, the query processes all available input and then stops. `state_partitions` is fixed
    on the first run for the lifetime of the checkpoint, so size it for the largest cluster that the query will run
    on. It defaults to the session's number of shuffle partitions.
    """

    checkpoint: str
    trigger_seconds: float | None = 10
    state_partitions: int | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if one exists."""
        if self.trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.trigger_seconds} seconds")
        partition_conf = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with session_settings(spark, STATE_STORE_CONF), session_settings(
            spark, partition_conf, override=True
        ):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def stream_id(self, spark: SparkSession) -> str:
        """Get or create the stream ID. It is scoped to the checkpoint, as a new checkpoint restarts batch IDs at 0."""
        path = f"{self.checkpoint}/stream_id"
        if not filesystem.exists(spark, path):
            filesystem.publish_text(spark, path, f"s{uuid.uuid4().hex[:16]}")
        return filesystem.read_text(spark, path)

    def batch_ids(self, spark: SparkSession, trigger_id: int, n_batches: int) -> range:
        """Allocate batch IDs for a trigger, continuing from the previous trigger. A replay gets the same IDs.

        Triggers with no allocation recorded in the checkpoint are treated as having one batch each.
        """
        current_path, next_path = (
            f"{self.checkpoint}/first_batch_ids/{i}"
            for i in (trigger_id, trigger_id + 1)
        )
        first_id = (
            int(filesystem.read_text(spark, current_path))
            if filesystem.exists(spark, current_path)
            else trigger_id
        )
        if not filesystem.exists(spark, next_path):
            filesystem.publish_text(spark, next_path, str(first_id + n_batches))
        return range(first_id, first_id + n_batches)


def commit_each_batch(
    df: DataFrame,
    output_mode: str,
    store: SnapshotStore,
    schedule: Schedule,
    process_batch: Callable[[DataFrame], ChangeSet],
) -> StreamingQuery:
    """Commit each micro-batch to the store exactly once.

    The batch ID is committed together with the changes, so a replayed batch is detected and not applied again.
    """
    stream_id = schedule.stream_id(store.spark)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get(stream_id, -1):
            # Force evaluation of the replayed batch: a stateful query saves its state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return

        def build_change_set() -> ChangeSet:
            replace, append, metadata = process_batch(batch_df)
            return ChangeSet(replace, append, {**(metadata or {}), stream_id: batch_id})

        store.update(build_change_set)
        store.merge_appends()

    return schedule.start(
        store.spark, df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    )

"""Write streams to warehouse tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import session_defaults
from tillhouse.storage.scratch import scratch_scope
from tillhouse.storage.warehouse import Warehouse
from tillhouse.suppression import exclude_erased_customers

_STREAM_SETTINGS = {
    # State grows with the data, so keep it on executor disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No job buffers output until the watermark advances, so no-data micro-batches would only write empty loads.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # No job chains stateful operators. Allowing that makes the late-row threshold lag the watermark by one batch.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}
# On a mounted file system, Spark's default checkpoint file manager spawns several shell processes per file commit.
_MOUNTED_STORAGE_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
# These settings are temporarily applied to the shared session, so queries must start one at a time.
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its checkpoint location and micro-batch handler.

    `commit` receives a micro-batch and its load ID. After a failure, Spark replays the same batch with the same ID,
    and warehouse tables skip loads they have already committed.
    """

    stream: DataFrame
    progress_folder: str
    commit: Callable[[DataFrame, int], None]

    def drain(self) -> None:
        """Process all input that has arrived since the last run, then stop."""
        self._start(availableNow=True).awaitTermination()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Process new input in the background until the returned query is stopped."""
        return self._start(processingTime=interval)

    def _start(self, **trigger_options) -> StreamingQuery:
        spark = self.stream.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                self.commit(batch_df, batch_id + 1)

        writer = self.stream.writeStream.foreachBatch(process_batch).trigger(
            **trigger_options
        )
        storage_settings = (
            _MOUNTED_STORAGE_SETTINGS
            if self.progress_folder.startswith("file:")
            else {}
        )
        # A query copies the session config at startup.
        with _START_LOCK, session_defaults(spark, _STREAM_SETTINGS | storage_settings):
            return writer.start(checkpointLocation=self.progress_folder)


def create_append_job(
    warehouse: Warehouse, table: str, stream_df: DataFrame
) -> StreamJob:
    """Create a job that appends a stream of sales or messages to `table`, excluding erased customers."""
    warehouse.create(table, stream_df.schema)

    def process_batch(batch_df: DataFrame, load_id: int) -> None:
        if not warehouse.append(
            table, exclude_erased_customers(warehouse, batch_df), load_id
        ):
            replay_for_state(batch_df)

    return StreamJob(stream_df, warehouse.folder(table).progress(), process_batch)


def replay_for_state(batch_df: DataFrame) -> None:
    """Write an already committed batch to the no-op sink, since only evaluating it restores the stream's state."""
    batch_df.write.save(format="noop", mode="append")

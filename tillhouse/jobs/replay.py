"""Replay recorded source data through the warehouse jobs."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import cached_property, partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.bronze import cells_to_bronze, messages_to_bronze
from tillhouse.operators.silver import clean_cells, clean_messages
from tillhouse.operators.unify import union_feeds, deduplicate_sales
from tillhouse.plans.refresh import Feeds, write_unified
from tillhouse.schemas import BRONZE_BATCH, BRONZE_STREAM, SILVER_BATCH, SILVER_STREAM
from tillhouse.session import balanced_scans, run_concurrently
from tillhouse.sources.csv_files import CsvFiles
from tillhouse.sources.drops import DropFolder
from tillhouse.sources.recording import Recording
from tillhouse.sources.topics import FolderTopic
from tillhouse.storage.scratch import materialize, new_scratch_path
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob

# Default cutoff timestamps that jobs use to split a recording of the first half of 2025.
MARCH, APRIL, MAY, JUNE = (
    datetime(2025, month, 1, tzinfo=UTC) for month in (3, 4, 5, 6)
)


class Layers:
    """Bronze and silver layers computed directly from a recording, for queries that need no persisted tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.recording = Recording(spark, data_dir)

    def cells(self) -> DataFrame:
        return cells_to_bronze(self.recording.export_rows())

    def messages(self, end: datetime | None = None) -> DataFrame:
        return messages_to_bronze(self.recording.messages(end=end))

    def booked(self) -> DataFrame:
        return clean_cells(self.cells())

    def streamed(self, end: datetime | None = None) -> DataFrame:
        return clean_messages(self.messages(end))

    def silver(self, end: datetime | None = None) -> DataFrame:
        """Return the union of both feeds before deduplication, including only messages that arrived before `end`."""
        return union_feeds(self.booked(), self.streamed(end))

    def unified(self, end: datetime | None = None) -> DataFrame:
        return deduplicate_sales(self.silver(end))

    def stored_sales(self, *columns: str) -> DataFrame:
        """Materialize the given columns of the unified sales, for reports that read them several times."""
        return materialize(self.unified().select(*columns))


class Replay(Layers):
    """Replay harness with an empty temporary warehouse and the recorded feeds in their source formats."""

    def __init__(self, spark: SparkSession, data_dir: str, keep_history: bool = False):
        super().__init__(spark, data_dir)
        self.warehouse = Warehouse.temporary(spark, keep_history)
        self.topic = FolderTopic(new_scratch_path(spark, "topic"))
        self.drops = DropFolder(new_scratch_path(spark, "drops"))

    @cached_property
    def export(self) -> CsvFiles:
        """The recorded export as CSV files. Spark writes one file per task, so they need not be splittable."""
        csv_files = CsvFiles(new_scratch_path(self.spark, "export"), multiline=True)
        csv_files.write(self.recording.export_rows())
        return csv_files

    def deliver(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> int:
        """Publish the messages recorded from `start` until `end` to the topic."""
        return self.topic.deliver(self.recording.messages(start, end))

    def feeds(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> Feeds:
        """Publish the messages from `start` until `end`, then return the full export and the topic."""
        with balanced_scans(self.spark):
            export, _ = run_concurrently(
                self.spark, lambda: self.export, lambda: self.deliver(start, end)
            )
        return Feeds(export, self.topic)

    def run_in_waves(
        self,
        job_factory: Callable[[], StreamJob],
        waves: int = 3,
        also_deliver: Callable[[datetime | None, datetime | None], None] | None = None,
    ) -> None:
        """Publish messages in batches by message time. After each, resume the job from its checkpoint and drain it."""
        stream_job = None
        for start, end in pairwise(
            [None, *self.recording.message_time_cuts(waves), None]
        ):
            self.deliver(start, end)
            if also_deliver:
                also_deliver(start, end)
            stream_job = stream_job or job_factory()
            stream_job.drain()

    def with_drops(self) -> DropFolder:
        """Write all recorded branch files to the drop folder and return it."""
        self.drops.deliver(self.recording.drop_lines())
        return self.drops

    def with_bronze(self) -> Warehouse:
        """Write both bronze tables and return the warehouse."""
        return self._holding(
            {BRONZE_BATCH: self.cells(), BRONZE_STREAM: self.messages()}
        )

    def with_silver(self) -> Warehouse:
        """Write both silver tables and return the warehouse."""
        return self._holding(
            {SILVER_BATCH: self.booked(), SILVER_STREAM: self.streamed()}
        )

    def with_unified(self) -> Warehouse:
        """Write the unified table and return the warehouse."""
        write_unified(self.warehouse, self.unified())
        return self.warehouse

    def table(self, name: str) -> DataFrame:
        """Read a table without its ingestion timestamps, which differ between runs."""
        return self.warehouse.read(name).drop("_ingestion_time")

    def _holding(self, tables: dict[str, DataFrame]) -> Warehouse:
        run_concurrently(
            self.spark,
            *(partial(self.warehouse.replace, name, df) for name, df in tables.items())
        )
        return self.warehouse

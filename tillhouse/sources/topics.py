"""The topic of sale events, on a Kafka broker or in a folder. Both deliver Kafka's seven envelope columns."""

from dataclasses import dataclass, field
from typing import Protocol
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from tillhouse.errors import InputError
from tillhouse.schemas import ENVELOPE_SCHEMA
from tillhouse.sources.file_streams import BYTES_PER_BATCH, create_file_stream_reader
from tillhouse.storage.files import HadoopFileSystem

# Parsing is expensive and a row group cannot be split across tasks, so small row groups spread a segment over all cores.
# Dictionary encoding is disabled because dictionaries are rebuilt per row group and do not help compress payloads.
_SEGMENT_OPTIONS = {
    "parquet.block.size": 2 * 1024**2,
    "parquet.enable.dictionary": False,
}


class Topic(Protocol):
    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest retained offset, skipping any that expire before they are read."""

    def check(self, spark: SparkSession) -> None:
        """Raise an error if the topic cannot be read."""

    def send(self, values_df: DataFrame) -> None:
        """Publish the binary column `value` as messages without keys."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires Spark's Kafka connector, which receives `client_options` unchanged."""

    servers: str
    name: str
    messages_per_batch: int = 100_000_000
    messages_per_task: int = 500_000
    client_options: dict[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            # Avoid skew: without this limit, a single task reads and parses a hot key's entire partition.
            "maxRecordsPerPartition": str(self.messages_per_task),
            **self.client_options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.load(format="kafka", **self.reader_options())

    def check(self, spark: SparkSession) -> None:
        try:
            self.stream(spark)
        except AnalysisException as error:
            raise InputError(
                "reading from a broker needs the spark-sql-kafka package"
            ) from error

    def send(self, values_df: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.client_options,
        }
        values_df.select("value").write.save(format="kafka", **options)


class FolderTopic:
    """A topic stored as Parquet files of envelopes, as written by archivers. Each write creates one segment folder."""

    def __init__(
        self, folder: str, name: str = "sales", bytes_per_batch: int = BYTES_PER_BATCH
    ):
        self.folder = folder
        self.name = name
        self.bytes_per_batch = bytes_per_batch
        self._own_segments: list[str] = []

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = create_file_stream_reader(spark, ENVELOPE_SCHEMA, self.bytes_per_batch)
        return reader.option("ignoreMissingFiles", True).parquet(self.folder)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""
        return spark.read.schema(ENVELOPE_SCHEMA).parquet(
            self.folder, recursiveFileLookup=True
        )

    def check(self, spark: SparkSession) -> None:
        if not HadoopFileSystem(spark, self.folder).exists(self.folder):
            raise InputError(f"there is no topic folder {self.folder}")
        if self.read(spark).inputFiles():
            expected_columns = {
                (column.name, column.dataType.simpleString())
                for column in StructType.fromDDL(ENVELOPE_SCHEMA)
            }
            if missing_columns := expected_columns - set(
                spark.read.parquet(self.folder, recursiveFileLookup=True).dtypes
            ):
                raise InputError(
                    f"{self.folder} lacks the envelope columns {sorted(missing_columns)}"
                )

    def send(self, values_df: DataFrame) -> None:
        spark = values_df.sparkSession
        HadoopFileSystem(spark, self.folder).make_folder(self.folder)
        next_offset = (
            self.read(spark).selectExpr("coalesce(max(offset) + 1, 0)").first()[0]
        )
        # The lower 33 bits of monotonically_increasing_id() hold the row index within the partition.
        row_index = monotonically_increasing_id() % 2**33
        envelopes_df = values_df.withColumns(
            {
                "key": lit(None).cast("binary"),
                "topic": lit(self.name),
                "partition": spark_partition_id(),
                "offset": row_index + next_offset,
                "timestamp": current_timestamp(),
                "timestampType": lit(0),
            }
        )
        self.deliver(envelopes_df)

    def deliver(self, envelopes_df: DataFrame) -> int:
        """Append messages that already have a topic, partition and offset. Return the segment index for `expire`."""
        segment_path = f"{self.folder}/segment-{uuid4().hex}"
        envelopes_df.write.options(**_SEGMENT_OPTIONS).parquet(segment_path)
        self._own_segments.append(segment_path)
        return len(self._own_segments) - 1

    def expire(self, spark: SparkSession, segment_index: int) -> None:
        """Delete a segment written by this instance, simulating the broker's retention policy."""
        HadoopFileSystem(spark, self.folder).remove(self._own_segments[segment_index])

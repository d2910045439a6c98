"""Stateless ingestion: each message or file is processed once and appended."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.bronze import cells_to_bronze, messages_to_bronze
from tillhouse.operators.silver import clean_messages
from tillhouse.schemas import BRONZE_STREAM, KAFKA_METADATA_COLUMNS
from tillhouse.sources.drops import DropFolder
from tillhouse.sources.topics import Topic
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob, create_append_job

BRONZE_DROPS = "bronze_drops"
SILVER_MESSAGES = "silver_messages"


def read_sales_stream(spark: SparkSession, topic: Topic) -> DataFrame:
    """Stream the topic's valid, cleaned sales with `topic`, `msg_partition`, `msg_offset` and `msg_time` columns."""
    column_map = KAFKA_METADATA_COLUMNS | {"_kafka_timestamp": "msg_time"}
    return clean_messages(
        messages_to_bronze(topic.stream(spark)), keep=list(column_map)
    ).withColumnsRenamed(column_map)


def message_ingestion(warehouse: Warehouse, topic: Topic) -> StreamJob:
    """Create a job that appends every raw message to the stream's bronze table."""
    return create_append_job(
        warehouse, BRONZE_STREAM, messages_to_bronze(topic.stream(warehouse.spark))
    )


def silver_ingestion(warehouse: Warehouse, topic: Topic) -> StreamJob:
    """Create a job that cleans each message once on arrival, whereas the refresh reparses the whole log every run."""
    return create_append_job(
        warehouse, SILVER_MESSAGES, read_sales_stream(warehouse.spark, topic)
    )


def create_drop_ingestion_job(
    warehouse: Warehouse, drop_folder: DropFolder
) -> StreamJob:
    """Create a job that appends the raw records of each new branch file, along with the source file name."""
    return create_append_job(
        warehouse, BRONZE_DROPS, cells_to_bronze(drop_folder.stream(warehouse.spark))
    )

"""Alert on messages that conflict with the booked sale, which unification would otherwise silently drop."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.operators.reconciliation import find_booking_conflicts
from tillhouse.operators.unify import deduplicate_sales
from tillhouse.schemas import KAFKA_METADATA_COLUMNS, SALE_COLUMNS
from tillhouse.sources.topics import Topic
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.ingest import read_sales_stream
from tillhouse.streaming.job import StreamJob
from tillhouse.suppression import exclude_erased_customers

BOOKED_SALES = "booked_sales"
BOOKING_CONFLICTS = "booking_conflicts"

_ALERT_SCHEMA = "topic string, msg_partition int, msg_offset bigint, sale_id string, stream_total double, booked_total double"


def write_bookings(warehouse: Warehouse, silver_batch_df: DataFrame) -> None:
    """Write the deduplicated bookings that messages are checked against. Call after each new export."""
    warehouse.replace(
        BOOKED_SALES, deduplicate_sales(silver_batch_df), bucket_by="sale_id"
    )


def create_conflict_alert_job(warehouse: Warehouse, topic: Topic) -> StreamJob:
    """Create a job that appends an alert for each message that differs from the booking stored when it arrives."""
    schema = StructType.fromDDL(_ALERT_SCHEMA)
    warehouse.create(BOOKING_CONFLICTS, schema)

    def process_batch(batch_df: DataFrame, load_id: int) -> None:
        sales_df = exclude_erased_customers(
            warehouse, materialize(batch_df, warehouse.spark)
        )
        conflicts_df = find_booking_conflicts(sales_df, warehouse.read(BOOKED_SALES))
        alerts_df = conflicts_df.withColumnRenamed("line_total", "stream_total").select(
            schema.names
        )
        warehouse.append(BOOKING_CONFLICTS, alerts_df, load_id)

    stream_df = read_sales_stream(warehouse.spark, topic).select(
        *KAFKA_METADATA_COLUMNS.values(), *SALE_COLUMNS
    )
    return StreamJob(
        stream_df, warehouse.folder(BOOKING_CONFLICTS).progress(), process_batch
    )

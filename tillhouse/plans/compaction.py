"""Compact the small files produced by streaming ingestion."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillhouse.functions.times import utc_month
from tillhouse.schemas import BRONZE_STREAM, KAFKA_METADATA_COLUMNS
from tillhouse.storage.warehouse import Warehouse

DEFAULT_FILE_BYTES = 128 * 1024 * 1024


def compact_messages(
    warehouse: Warehouse, target_file_bytes: int = DEFAULT_FILE_BYTES
) -> None:
    """Rewrite the bronze stream table, partitioned by arrival month, into files of roughly the target size.

    Rows and streaming progress are preserved. Do not run this while messages are being ingested.
    """
    messages = warehouse.read(BRONZE_STREAM).withColumn(
        "arrival_month", utc_month("_kafka_timestamp")
    )
    stored_bytes = warehouse.files.size(warehouse.folder(BRONZE_STREAM).current())

    # Estimate each month's share of the table size from its payload bytes plus a small per-message overhead.
    estimated_bytes = expr("sum(coalesce(octet_length(raw_payload), 0) + 32)")
    monthly_weights = messages.groupBy("arrival_month").agg(estimated_bytes).collect()
    total_weight = sum(weight for _, weight in monthly_weights)
    layout_rows, total_files = [], 0
    for month, weight in monthly_weights:
        file_count = math.ceil(stored_bytes * weight / total_weight / target_file_bytes)
        layout_rows.append(f"(date'{month}', {total_files}, {file_count})")
        total_files += file_count
    if not layout_rows:
        return

    # One row per calendar month, so the broadcast size does not grow with message volume.
    layout_df = warehouse.spark.sql(
        f"VALUES {', '.join(layout_rows)} AS files(arrival_month, first_file, file_count)"
    )
    partition_id = expr(
        f"first_file + pmod(hash({', '.join(KAFKA_METADATA_COLUMNS)}), file_count)"
    )
    compacted = (
        messages.join(broadcast(layout_df), "arrival_month")
        .repartitionById(total_files, partition_id)
        .sortWithinPartitions("arrival_month", "_kafka_timestamp")
        .select(messages.columns)
    )
    warehouse.replace(BRONZE_STREAM, compacted, folders_by="arrival_month")


def compute_monthly_file_stats(warehouse: Warehouse) -> DataFrame:
    """Return the message count, total payload length and file count for each arrival month."""
    aggregations = (
        "count(*) AS message_count",
        "sum(coalesce(length(raw_payload), 0)) AS payload_chars",
        "count(DISTINCT file_path) AS file_count",
    )
    month = utc_month("_kafka_timestamp").alias("arrival_month")
    messages = warehouse.read(BRONZE_STREAM).select(
        month, "raw_payload", "_metadata.file_path"
    )
    return messages.groupBy("arrival_month").agg(*map(expr, aggregations))

"""Warehouse table names and shared column definitions."""

BRONZE_BATCH = "bronze_batch"
BRONZE_STREAM = "bronze_stream"
SILVER_BATCH = "silver_batch"
SILVER_STREAM = "silver_stream"
SILVER_UNIFIED = "silver_unified"
GOLD_DAILY = "gold_daily_summary"
GOLD_CHANNEL = "gold_channel_performance"

MARTS = (GOLD_DAILY, GOLD_CHANNEL)
LAYER_TABLES = (
    BRONZE_BATCH,
    BRONZE_STREAM,
    SILVER_BATCH,
    SILVER_STREAM,
    SILVER_UNIFIED,
    *MARTS,
)

CORRECTIONS = "corrections"
ERASED_CUSTOMERS = "erased_customers"
QUARANTINE = "quarantine"
REPAIRED_SALES = "repaired_sales"
ROLLBACKS = "rollbacks"
SALE_HISTORY = "sale_history"
STRICT_FINDINGS = "strict_findings"
TILL_SALES = "till_sales"

# Write modes for row-level changes, set as properties on every table.
WRITE_MODE_PROPERTIES = {
    "write.delete.mode": "merge-on-read",
    "write.merge.mode": "merge-on-read",
    "write.update.mode": "merge-on-read",
}

# Values of the _source column.
BATCH_SOURCE = "BATCH_CSV"
STREAM_SOURCE = "STREAMING_KAFKA"
AMENDMENT_SOURCE = "AMENDMENT"

# Raw fields of a sale line item, common to all feeds.
SALE_FIELDS = (
    "sale_id",
    "sold_at",
    "customer_id",
    "product",
    "category",
    "price",
    "quantity",
    "channel",
)
TEXT_FIELDS = tuple(
    field for field in SALE_FIELDS if field not in ("price", "quantity")
)
SALE_CELLS_SCHEMA = ", ".join(f"{field} string" for field in SALE_FIELDS)

# A correction (UPSERT) carries the full new record; a cancellation (DELETE) carries only the sale ID.
AMENDMENT_SCHEMA = (
    f"change_id bigint, changed_at timestamp, change_type string, {SALE_CELLS_SCHEMA}"
)

# Columns of a line item after cleaning and type casting.
SALE_COLUMNS = (
    "sale_id",
    "sold_at",
    "customer_id",
    "product",
    "category",
    "unit_price",
    "quantity",
    "line_total",
    "channel",
)
LINEAGE_COLUMNS = ("_ingestion_time", "_source")
SILVER_COLUMNS = (*SALE_COLUMNS, *LINEAGE_COLUMNS)

# Columns that can conflict between records with the same sale ID. The line total is derived from these.
SALE_DETAILS = (
    "sold_at",
    "customer_id",
    "product",
    "category",
    "unit_price",
    "quantity",
    "channel",
)

# Message schema of Spark's Kafka source.
ENVELOPE_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"

# Bronze columns that identify a message, mapped to their aliases in reports.
KAFKA_METADATA_COLUMNS = {
    "_kafka_topic": "topic",
    "_kafka_partition": "msg_partition",
    "_kafka_offset": "msg_offset",
}

"""DuckDB reference queries for the `layers` jobs."""

from tillhouse.jobs.replay_sql import (
    LAYER_CTES,
    SALE_COLUMNS_SQL,
    union_marts_sql,
    total,
)

TOTALS_PER_TABLE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, split_part('{table}', '_', 1) AS layer, count(*) AS row_count,
        {total(revenue_expr)}::DOUBLE AS revenue FROM {table}"""
    for table, revenue_expr in {
        "bronze_batch": "NULL",
        "bronze_stream": "NULL",
        "silver_batch": "line_total",
        "silver_stream": "line_total",
        "silver_unified": "line_total",
        "gold_daily_summary": "revenue",
        "gold_channel_performance": "revenue",
    }.items()
)

TABLE_TOTALS = LAYER_CTES + TOTALS_PER_TABLE

BOTH_SILVER_TABLES = f"{LAYER_CTES} FROM silver_both"

UNIONED_MARTS = LAYER_CTES + union_marts_sql("silver_unified")

BRONZE_BATCH = f"{LAYER_CTES} SELECT *, 'BATCH_CSV' AS _source FROM bronze_batch"

BRONZE_STREAM = f"""{LAYER_CTES}
    SELECT raw_payload, topic AS _kafka_topic, msg_partition AS _kafka_partition, msg_offset AS _kafka_offset,
        msg_time AS _kafka_timestamp, 'STREAMING_KAFKA' AS _source
    FROM bronze_stream
"""

SILVER_BATCH = f"{LAYER_CTES} SELECT {SALE_COLUMNS_SQL} FROM silver_batch"

SILVER_STREAM = f"{LAYER_CTES} SELECT {SALE_COLUMNS_SQL} FROM silver_stream"

SILVER_UNIFIED = f"{LAYER_CTES} FROM silver_unified"

DAILY_SUMMARY = (
    f"{LAYER_CTES} FROM gold_daily_summary ORDER BY sale_date DESC, revenue DESC"
)

CHANNEL_PERFORMANCE = (
    f"{LAYER_CTES} FROM gold_channel_performance ORDER BY revenue DESC"
)

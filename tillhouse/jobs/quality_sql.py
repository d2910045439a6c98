"""DuckDB reference queries for the `quality` jobs."""

from tillhouse.jobs.replay_sql import (
    DETAIL_COLUMNS,
    LAYER_CTES,
    DEDUP_ORDER,
    parse_number_sql,
    parse_sale_time_sql,
    sum_or_zero_sql,
)
from tillhouse.schemas import SALE_DETAILS, SALE_FIELDS, TEXT_FIELDS

REJECTED_RECORDS = f"""{LAYER_CTES}
    SELECT _source, topic, msg_partition, msg_offset, sale_id,
        CASE WHEN unreadable THEN 'unreadable' WHEN sale_id IS NULL THEN 'missing_id'
            WHEN price IS NULL OR NOT isfinite(price) THEN 'missing_price'
            WHEN price <= 0 THEN 'price_not_positive' END AS reason
    FROM (SELECT *, 'BATCH_CSV' AS _source FROM export_fields
        UNION ALL BY NAME SELECT *, 'STREAMING_KAFKA' AS _source, payload IS NULL AS unreadable FROM bronze_stream)
    WHERE reason IS NOT NULL
"""

UNCASTABLE_VALUES = f"""{LAYER_CTES}, checked AS (FROM bronze_batch WHERE sale_id IS NOT NULL)
    SELECT *, count(*) AS occurrences FROM (
        SELECT 'BATCH_CSV' AS _source, 'sold_at' AS field, sold_at AS bad_value FROM checked
            WHERE {parse_sale_time_sql("sold_at")} IS NULL
        UNION ALL SELECT 'BATCH_CSV', 'price', price FROM checked WHERE {parse_number_sql("price")} IS NULL
        UNION ALL SELECT 'BATCH_CSV', 'quantity', quantity FROM checked
            WHERE try_cast(trunc({parse_number_sql("quantity")}) AS INTEGER) IS NULL
        UNION ALL SELECT 'STREAMING_KAFKA', 'sold_at', sold_at FROM bronze_stream
            WHERE sale_id IS NOT NULL AND price > 0 AND isfinite(price) AND {parse_sale_time_sql("sold_at")} IS NULL)
    WHERE bad_value IS NOT NULL GROUP BY ALL
"""

LAYER_RECONCILIATION = f"""{LAYER_CTES}
    SELECT _source, raw_rows, raw_rows - silver_rows AS rejected_rows, silver_rows,
        silver_rows - unified_rows AS duplicate_rows, unified_rows, silver_revenue, unified_revenue
    FROM (SELECT 'BATCH_CSV' AS _source, count(*) AS raw_rows FROM bronze_batch
            UNION ALL SELECT 'STREAMING_KAFKA', count(*) FROM bronze_stream) AS feed,
        (SELECT count(*) AS silver_rows, {sum_or_zero_sql("line_total")} AS silver_revenue
            FROM silver_both WHERE _source = feed._source),
        (SELECT count(*) AS unified_rows, {sum_or_zero_sql("line_total")} AS unified_revenue
            FROM silver_unified WHERE _source = feed._source)
"""

DUPLICATE_IDS = f"""{LAYER_CTES}
    SELECT sale_id, count(*) FILTER (_source = 'BATCH_CSV') AS batch_rows,
        count(*) FILTER (_source <> 'BATCH_CSV') AS stream_rows, count(DISTINCT ({DETAIL_COLUMNS})) AS variants,
        {sum_or_zero_sql("if(place > 1, line_total, 0)")} AS dropped_revenue
    FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY {DEDUP_ORDER}) AS place FROM silver_both)
    GROUP BY sale_id HAVING count(*) > 1
"""

_FIELD_DIFF_EXPRESSIONS = ", ".join(
    f"CASE WHEN b.{name} IS DISTINCT FROM s.{name} THEN '{name}' END"
    for name in SALE_DETAILS
)

FEED_COMPARISON = f"""{LAYER_CTES},
    firsts AS (FROM silver_both QUALIFY row_number() OVER (PARTITION BY sale_id, _source ORDER BY {DETAIL_COLUMNS}) = 1)
    SELECT coalesce(b.sale_id, s.sale_id) AS sale_id,
        CASE WHEN s.sale_id IS NULL THEN 'batch_only' WHEN b.sale_id IS NULL THEN 'stream_only'
            WHEN concat_ws(',', {_FIELD_DIFF_EXPRESSIONS}) = '' THEN 'equal' ELSE 'different' END AS status,
        CASE WHEN b.sale_id = s.sale_id THEN concat_ws(',', {_FIELD_DIFF_EXPRESSIONS}) END AS differing_fields,
        b.line_total AS batch_total, s.line_total AS stream_total
    FROM (FROM firsts WHERE _source = 'BATCH_CSV') AS b
        FULL JOIN (FROM firsts WHERE _source <> 'BATCH_CSV') AS s ON b.sale_id = s.sale_id
"""

FIELD_PROFILE = LAYER_CTES + " UNION ALL ".join(
    f"""SELECT '{source}' AS _source, '{field}' AS field, count(*) AS row_count,
        count(*) - count({field}) AS null_count, count(*) FILTER (trim({field}, ' ') = '') AS blank_count,
        count(*) FILTER (trim({field}, ' ') <> '' AND ({field} LIKE ' %' OR {field} LIKE '% ')) AS padded_count,
        count(DISTINCT {field}) AS distinct_count, max(length({field}))::INTEGER AS max_length FROM {table}"""
    for source, table, fields in (
        ("BATCH_CSV", "bronze_batch", SALE_FIELDS),
        ("STREAMING_KAFKA", "bronze_stream", TEXT_FIELDS),
    )
    for field in fields
)

PAYLOAD_MEMBERS = f"""{LAYER_CTES}
    SELECT key AS member_name,
        CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
            WHEN 'DOUBLE' THEN 'decimal' ELSE lower(type) END AS json_type,
        count(*) AS message_count, min(msg_time) AS first_seen, max(msg_time) AS last_seen,
        key IN {SALE_FIELDS} AS in_schema
    FROM all_messages, json_each(payload) GROUP BY ALL
"""

# DuckDB supports NFC but not NFKC, so only the most common compatibility character, the no-break space, is normalised.
NEAR_DUPLICATE_LABELS = rf"""{LAYER_CTES},
    labels AS (
        SELECT field, label, count(*) AS sale_count,
            trim(nfc_normalize(replace(label, chr(160), ' ')), E' \t\r\n') AS looks
        FROM (UNPIVOT silver_unified ON category, channel INTO NAME field VALUE label) GROUP BY field, label)
    SELECT field, label, first(label) OVER (PARTITION BY field, looks ORDER BY sale_count DESC, label) AS usual_label,
        sale_count
    FROM labels QUALIFY count(*) OVER (PARTITION BY field, looks) > 1
"""

OFFSET_GAPS = f"""{LAYER_CTES}
    SELECT topic, msg_partition, lag(msg_offset) OVER log + 1 AS gap_start, msg_offset - 1 AS gap_end,
        msg_offset - lag(msg_offset) OVER log - 1 AS missing_count, lag(msg_time) OVER log AS time_before,
        msg_time AS time_after
    FROM all_messages WINDOW log AS (PARTITION BY topic, msg_partition ORDER BY msg_offset) QUALIFY missing_count > 0
"""

LATENESS_BY_DAY = f"""{LAYER_CTES}
    SELECT msg_time::DATE AS arrival_date,
        CASE WHEN sold_at IS NULL THEN 'unknown' WHEN msg_time < sold_at THEN 'early'
            WHEN msg_time < sold_at + INTERVAL 1 MINUTE THEN 'minute'
            WHEN msg_time < sold_at + INTERVAL 1 HOUR THEN 'hour'
            WHEN msg_time < sold_at + INTERVAL 24 HOUR THEN 'day'
            WHEN msg_time < sold_at + INTERVAL 168 HOUR THEN 'week' ELSE 'older' END AS band,
        count(*) AS message_count, {sum_or_zero_sql("line_total")} AS revenue
    FROM silver_stream GROUP BY ALL
"""

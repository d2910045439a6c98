"""DuckDB SQL equivalents of the maintenance jobs in `upkeep`."""

from tillhouse.jobs.files_sql import FILE_DROP_CTES
from tillhouse.jobs.layers_sql import TABLE_TOTALS, TOTALS_PER_TABLE
from tillhouse.jobs.replay_sql import (
    DETAIL_COLUMNS,
    LAYER_CTES,
    SALE_COLUMNS_SQL,
    DEDUP_ORDER,
    clean_sales_sql,
    build_layer_ctes,
    parse_number_sql,
    cast_fields_sql,
)

FILE_DROP_SALES_CTES = f"""{FILE_DROP_CTES},
    drop_fields AS ({cast_fields_sql("drop_records")}),
    drop_sales AS ({clean_sales_sql("drop_fields", "BATCH_CSV")})
"""

AMENDMENT_CTES = f"""
    amendment_cells AS (
        SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(changed_at)) AS changed_at) FROM sale_amendments),
    upsert_fields AS ({cast_fields_sql("amendment_cells")} WHERE change_type = 'UPSERT'),
    amendments AS (
        FROM ({clean_sales_sql("upsert_fields", "AMENDMENT")})
        UNION ALL BY NAME SELECT trim(sale_id, ' ') AS sale_id, change_id, changed_at, change_type
        FROM amendment_cells WHERE change_type = 'DELETE' AND amendment_cells.sale_id <> '')
"""


def apply_file_drops_sql(layer_ctes: str) -> str:
    return f"""{layer_ctes}, {FILE_DROP_SALES_CTES},
    incoming AS (
        FROM drop_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY file_name DESC, {DETAIL_COLUMNS}) = 1)
    SELECT {SALE_COLUMNS_SQL}, if(sale_id IN (SELECT sale_id FROM silver_unified), 'replaced', 'inserted') AS outcome FROM incoming
    UNION ALL SELECT *, 'kept' FROM silver_unified ANTI JOIN incoming USING (sale_id)"""


def apply_amendments_sql(layer_ctes: str, amendments_where: str = "true") -> str:
    return f"""{layer_ctes}, {AMENDMENT_CTES},
    deciding AS (
        FROM amendments WHERE {amendments_where}
        QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY changed_at DESC, change_id DESC) = 1)
    SELECT {SALE_COLUMNS_SQL} FROM deciding WHERE change_type = 'UPSERT'
    UNION ALL FROM silver_unified ANTI JOIN deciding USING (sale_id)"""


SALES_AFTER_FILE_DROPS = apply_file_drops_sql(LAYER_CTES)

SALES_AFTER_AMENDMENTS = apply_amendments_sql(LAYER_CTES)

SALE_STATES = f"""{LAYER_CTES}, {AMENDMENT_CTES}
    SELECT {SALE_COLUMNS_SQL}, change_id, changed_at AS valid_from,
        lead(changed_at) OVER (PARTITION BY sale_id ORDER BY changed_at NULLS FIRST, change_id) AS valid_to,
        valid_to IS NULL AS is_current
    FROM (FROM silver_unified UNION ALL BY NAME FROM amendments) QUALIFY change_type IS DISTINCT FROM 'DELETE'
"""

SALES_WITH_FILLED_CATEGORIES = f"""{LAYER_CTES},
    usual AS (
        SELECT product, category AS usual_category FROM silver_unified WHERE product <> '' AND category <> ''
        GROUP BY product, category
        QUALIFY row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, category) = 1),
    flagged AS (
        SELECT *, coalesce(category, '') = '' AND usual_category IS NOT NULL AS updated
        FROM silver_unified LEFT JOIN usual USING (product))
    SELECT * EXCLUDE (usual_category) REPLACE (if(updated, usual_category, category) AS category) FROM flagged
"""

_NOT_ERASED_PREDICATE = """coalesce(trim(customer_id, ' '), '') NOT IN (
    SELECT trim(r.customer_id, ' ') FROM erasure_requests AS r WHERE trim(r.customer_id, ' ') <> '')"""

TOTALS_AROUND_ERASURE = f"""
    SELECT table_name, earlier.row_count AS rows_before, later.row_count AS rows_after, later.revenue AS revenue_after
    FROM ({TABLE_TOTALS}) AS earlier
        JOIN ({build_layer_ctes(customers_where=_NOT_ERASED_PREDICATE)} {TOTALS_PER_TABLE}) AS later USING (table_name)
"""

SALES_AFTER_FULL_CYCLE = f"""{build_layer_ctes(customers_where=_NOT_ERASED_PREDICATE)}, {FILE_DROP_SALES_CTES}, {AMENDMENT_CTES}
    SELECT {SALE_COLUMNS_SQL} FROM (
        FROM (FROM silver_unified UNION ALL BY NAME FROM drop_sales UNION ALL BY NAME FROM amendments)
        WHERE {_NOT_ERASED_PREDICATE}
        QUALIFY row_number() OVER (
            PARTITION BY sale_id ORDER BY changed_at DESC, change_id DESC, file_name DESC, {DETAIL_COLUMNS}) = 1)
    WHERE change_type IS DISTINCT FROM 'DELETE'
"""

_PRICE_REPAIR_TEMPLATE = r"replace(regexp_replace(trim({}, ' '), '^\$', ''), ',', '.')"

SALES_AFTER_PRICE_REPAIRS = f"""{LAYER_CTES},
    repaired_cells AS ({cast_fields_sql(f"(SELECT * REPLACE ({_PRICE_REPAIR_TEMPLATE.format('price')} AS price) FROM bronze_batch)")}),
    repaired_messages AS (
        SELECT * REPLACE ({parse_number_sql(_PRICE_REPAIR_TEMPLATE.format("payload ->> 'price'"))} AS price)
        FROM bronze_stream WHERE json_type(payload, 'price') = 'VARCHAR'),
    survivors AS (
        FROM (FROM silver_both
            UNION ALL SELECT {SALE_COLUMNS_SQL} FROM ({clean_sales_sql("repaired_cells", "BATCH_CSV")})
            UNION ALL SELECT {SALE_COLUMNS_SQL} FROM ({clean_sales_sql("repaired_messages", "STREAMING_KAFKA")}))
        QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY {DEDUP_ORDER}) = 1)
    SELECT *, 'kept' AS outcome FROM (FROM survivors INTERSECT FROM silver_unified)
    UNION ALL SELECT *, if(sale_id IN (SELECT sale_id FROM silver_unified), 'replaced', 'inserted')
    FROM (FROM survivors EXCEPT FROM silver_unified)
"""

_IN_MARCH_PREDICATE = "coalesce(sale_date BETWEEN '2025-03-01' AND '2025-03-31', false)"

BACKFILLED_DAILY_MART = f"""
    SELECT *, true AS backfilled FROM ({LAYER_CTES} FROM gold_daily_summary) WHERE {_IN_MARCH_PREDICATE}
    UNION ALL SELECT *, false FROM ({build_layer_ctes("msg_time < '2025-04-01'")} FROM gold_daily_summary) WHERE NOT {_IN_MARCH_PREDICATE}
"""

WIDE_SILVER_STREAM = f"""{LAYER_CTES}
    SELECT {SALE_COLUMNS_SQL}, payload ->> 'coupon' AS coupon, payload ->> '$.shipping.method' AS shipping_method,
        CASE WHEN json_type(payload, '$.shipping.fee') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (payload ->> '$.shipping.fee')::DOUBLE END AS shipping_fee
    FROM silver_stream
"""

# The file count of 1 assumes each month's data is smaller than the target file size.
MONTHLY_MESSAGE_FILES = f"""{LAYER_CTES}
    SELECT date_trunc('month', msg_time)::DATE AS arrival_month, count(*) AS message_count,
        coalesce(sum(length(raw_payload)), 0)::BIGINT AS payload_chars, 1::BIGINT AS file_count
    FROM all_messages GROUP BY 1
"""

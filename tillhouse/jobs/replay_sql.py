"""DuckDB SQL definitions of the warehouse tables, as CTEs over a recording's tables."""

SALE_COLUMNS_SQL = "sale_id, sold_at, customer_id, product, category, unit_price, quantity, line_total, channel, _source"
DETAIL_COLUMNS = (
    "sold_at, customer_id, product, category, unit_price, quantity, channel"
)
DEDUP_ORDER = f"_source <> 'BATCH_CSV', {DETAIL_COLUMNS}"


def parse_number_sql(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def parse_sale_time_sql(expr: str) -> str:
    datetime_pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return rf"""CASE
        WHEN regexp_full_match({expr}, ' *(\d{{4}}-\d\d-\d\d|{datetime_pattern}) *')
            THEN try_cast(trim({expr}, ' ') AS TIMESTAMP)
        WHEN regexp_full_match({expr}, ' *{datetime_pattern}(Z|[+-]\d\d:\d\d) *')
            THEN make_timestamp(epoch_us(try_cast(trim({expr}, ' ') AS TIMESTAMPTZ)))
        END"""


def total(amount: str) -> str:
    return f"sum(({amount})::DECIMAL(30, 2))"


def sum_or_zero_sql(amount: str) -> str:
    return f"coalesce({total(amount)}, 0)::DOUBLE"


def rounded_mean_sql(amount: str) -> str:
    """Return SQL for the mean rounded half away from zero to two decimals, using integer arithmetic on millionths."""
    scaled_sum = f"sum(({amount}::VARCHAR::DECIMAL(30, 6) * 1000000)::HUGEINT)"
    value_count = f"nullif(count({amount}), 0)"
    return f"(sign({scaled_sum}) * ((abs({scaled_sum}) + 5000 * {value_count}) // (10000 * {value_count})) / 100)::DOUBLE"


def cast_fields_sql(raw_table: str) -> str:
    string_columns = ", ".join(
        f"nullif({field}, '') AS {field}"
        for field in ("sale_id", "customer_id", "product", "category", "channel")
    )
    return f"""SELECT * REPLACE ({string_columns}, {parse_number_sql("price")} AS price,
        try_cast(trunc({parse_number_sql("quantity")}) AS INTEGER) AS quantity) FROM {raw_table}"""


def clean_sales_sql(typed_table: str, source: str) -> str:
    return f"""
        SELECT * EXCLUDE (price) REPLACE (
                trim(sale_id, ' ') AS sale_id, {parse_sale_time_sql("sold_at")} AS sold_at,
                trim(customer_id, ' ') AS customer_id, trim(product, ' ') AS product,
                upper(trim(category, ' ')) AS category, upper(trim(channel, ' ')) AS channel),
            price AS unit_price,
            round(price::VARCHAR::DECIMAL(27, 9) * quantity, 2)::DOUBLE AS line_total,
            '{source}' AS _source
        FROM {typed_table} WHERE sale_id IS NOT NULL AND price > 0 AND isfinite(price)"""


def daily_mart_sql(sales_table: str) -> str:
    return f"""
        SELECT sold_at::DATE AS sale_date, category, count(DISTINCT sale_id) AS order_count,
            sum(quantity)::BIGINT AS units_sold, {total("line_total")}::DOUBLE AS revenue,
            {rounded_mean_sql("line_total")} AS avg_line_total
        FROM {sales_table} GROUP BY ALL"""


def channel_mart_sql(sales_table: str) -> str:
    return f"""
        SELECT channel, category, count(DISTINCT sale_id) AS order_count, {total("line_total")}::DOUBLE AS revenue,
            {rounded_mean_sql("unit_price")} AS avg_unit_price
        FROM {sales_table} GROUP BY ALL"""


def union_marts_sql(sales_table: str) -> str:
    return f"""
        SELECT mart, sale_date, channel, category, order_count, units_sold, revenue, avg_line_total, avg_unit_price
        FROM (SELECT 'daily' AS mart, * FROM ({daily_mart_sql(sales_table)})
            UNION ALL BY NAME SELECT 'channel' AS mart, * FROM ({channel_mart_sql(sales_table)}))"""


def build_layer_ctes(
    messages_where: str = "true", customers_where: str = "true"
) -> str:
    """Build a WITH clause that defines all seven tables, filtered by the message and customer predicates."""
    return f"""
    WITH all_messages AS MATERIALIZED (
        SELECT topic, msg_partition, msg_offset, make_timestamp(epoch_us(msg_time)) AS msg_time,
            coalesce(try(decode(msg_value)), {_LOSSY_DECODE_EXPR}) AS raw_payload,
            CASE WHEN json_valid(raw_payload) THEN CASE json_type(raw_payload) WHEN 'OBJECT' THEN raw_payload END END
                AS payload
        FROM topic_messages),
    all_payloads AS MATERIALIZED (
        SELECT *, payload ->> 'sale_id' AS sale_id, payload ->> 'sold_at' AS sold_at,
            payload ->> 'customer_id' AS customer_id, payload ->> 'product' AS product,
            payload ->> 'category' AS category, payload ->> 'channel' AS channel,
            CASE WHEN json_type(payload, 'price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (payload ->> 'price')::DOUBLE END AS price,
            CASE WHEN json_type(payload, 'quantity') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(payload ->> 'quantity' AS INTEGER) END AS quantity
        FROM all_messages),
    bronze_stream AS (SELECT * FROM all_payloads WHERE ({messages_where}) AND ({customers_where})),
    bronze_batch AS (SELECT nullif(COLUMNS(*), '') FROM export_rows WHERE {customers_where}),
    export_fields AS ({cast_fields_sql("bronze_batch")}),
    silver_batch AS MATERIALIZED ({clean_sales_sql("export_fields", "BATCH_CSV")}),
    silver_stream AS MATERIALIZED ({clean_sales_sql("bronze_stream", "STREAMING_KAFKA")}),
    silver_both AS (SELECT {SALE_COLUMNS_SQL} FROM silver_batch UNION ALL SELECT {SALE_COLUMNS_SQL} FROM silver_stream),
    silver_unified AS MATERIALIZED (
        SELECT * FROM silver_both QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY {DEDUP_ORDER}) = 1),
    gold_daily_summary AS ({daily_mart_sql("silver_unified")}),
    gold_channel_performance AS ({channel_mart_sql("silver_unified")})
    """


# DuckDB replaces invalid bytes with '?', so this is exact only if the malformed payload has no literal question mark.
_LOSSY_DECODE_EXPR = "replace(decode(msg_value, 'replace'), '?', chr(65533))"

LAYER_CTES = build_layer_ctes()

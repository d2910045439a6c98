"""DuckDB SQL equivalents of the jobs in `rules`."""

from tillhouse.jobs.replay_sql import LAYER_CTES, parse_number_sql, parse_sale_time_sql
from tillhouse.schemas import SALE_FIELDS

ACCEPTED_FIELDS = f"""{LAYER_CTES}
    FROM (SELECT 'BATCH_CSV' AS _source, {", ".join(SALE_FIELDS)} FROM export_fields
        UNION ALL SELECT 'STREAMING_KAFKA', {", ".join(SALE_FIELDS)} FROM bronze_stream)
    WHERE sale_id IS NOT NULL AND price > 0 AND isfinite(price)
"""

NORMALISED_VALUES = f"""
    SELECT field, raw_value,
        trim(if(field IN ('category', 'channel'), upper(raw_value), raw_value), ' ') AS clean_value,
        count(*) AS record_count
    FROM (UNPIVOT ({ACCEPTED_FIELDS})
        ON sale_id, customer_id, product, category, channel INTO NAME field VALUE raw_value)
    WHERE raw_value <> clean_value GROUP BY ALL
"""

TIME_FORMATS = rf"""
    SELECT _source, regexp_replace(sold_at, '\d+', '9', 'g') AS shape, count(*) AS record_count,
        count(sale_date) AS read_count, min(sale_date) AS first_date, max(sale_date) AS last_date
    FROM (SELECT *, ({parse_sale_time_sql("sold_at")})::DATE AS sale_date FROM ({ACCEPTED_FIELDS})) GROUP BY ALL
"""

NUMBER_FORMATS = rf"""{LAYER_CTES},
    cells AS (
        SELECT 'price' AS field, price AS cell, {parse_number_sql("price")} AS reading FROM bronze_batch
        UNION ALL SELECT 'quantity', quantity, try_cast(trunc({parse_number_sql("quantity")}) AS INTEGER) FROM bronze_batch)
    SELECT field, regexp_replace(cell, '\d+', '9', 'g') AS shape, count(*) AS record_count,
        count(reading) AS read_count, count(*) FILTER (reading <> {parse_number_sql("cell")}) AS truncated_count
    FROM cells GROUP BY ALL
"""

ROUNDED_LINES = f"""{LAYER_CTES}
    SELECT sale_id, unit_price, quantity, line_total,
        round(line_total::DECIMAL(22, 2) - price * quantity, 6)::DOUBLE AS rounding
    FROM (SELECT *, unit_price::VARCHAR::DECIMAL(27, 9) AS price FROM silver_unified)
    WHERE price <> round(price, 2) AND quantity IS NOT NULL
"""

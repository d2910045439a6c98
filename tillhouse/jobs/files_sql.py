"""DuckDB reference queries for the `files` jobs."""

from tillhouse.jobs.replay_sql import LAYER_CTES, parse_number_sql, parse_sale_time_sql
from tillhouse.schemas import SALE_FIELDS

FILE_DROP_CTES = rf"""
    split_lines AS (
        SELECT file_name, line_no = min(line_no) OVER file AS is_header,
            line_text = arg_min(line_text, line_no) OVER file AS equals_header,
            [nullif(if(field LIKE '"%"', regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g'), field), '')
                FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1)] AS fields
        FROM drop_lines WHERE trim(line_text, ' ') <> '' WINDOW file AS (PARTITION BY file_name)),
    drop_records AS (
        SELECT file_name, {", ".join(f"fields[{n}] AS {field}" for n, field in enumerate(SALE_FIELDS, 1))},
            len(fields) <> 8 AS ragged
        FROM split_lines WHERE NOT is_header)
"""

TILL_ENTRIES_TWICE = """
    SELECT nullif(product, '') AS product, unnest([price, price]) AS price FROM till_entries WHERE price > 0
"""

FILE_DROP_RECORDS = f"WITH {FILE_DROP_CTES} FROM drop_records"

COLUMN_TYPES = rf"""
    WITH {FILE_DROP_CTES},
    cells AS (SELECT *, generate_subscripts(fields, 1)::INTEGER AS column_no, unnest(fields) AS cell FROM split_lines),
    readings AS (
        SELECT file_name, column_no, count(*) AS value_count,
            bool_and(regexp_full_match(cell, ' *[+-]?\d+ *')) AS whole,
            bool_and(try_cast(cell AS INTEGER) IS NOT NULL) AS fits_32,
            bool_and(try_cast(cell AS BIGINT) IS NOT NULL) AS fits_64,
            bool_and({parse_number_sql("cell")} IS NOT NULL) AS numbers, bool_and({parse_sale_time_sql("cell")} IS NOT NULL) AS times
        FROM cells WHERE NOT equals_header AND cell IS NOT NULL GROUP BY ALL)
    SELECT file_name, column_no, cell AS column_name,
        CASE WHEN whole AND fits_32 THEN 'int' WHEN whole AND fits_64 THEN 'bigint' WHEN numbers THEN 'double'
            WHEN times THEN 'timestamp' ELSE 'string' END AS inferred_type,
        coalesce(value_count, 0) AS value_count
    FROM cells LEFT JOIN readings USING (file_name, column_no) WHERE is_header
"""

PAYLOAD_FIELDS = f"{LAYER_CTES} SELECT topic, msg_partition, msg_offset, {', '.join(SALE_FIELDS)} FROM bronze_stream"

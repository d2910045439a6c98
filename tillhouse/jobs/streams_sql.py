"""DuckDB SQL for the final results of the jobs in `streams`. Results that equal a batch table are in `layers_sql`."""

from tillhouse.jobs.replay_sql import (
    DETAIL_COLUMNS,
    LAYER_CTES,
    SALE_COLUMNS_SQL,
    union_marts_sql,
    sum_or_zero_sql,
)
from tillhouse.jobs.upkeep_sql import (
    AMENDMENT_CTES,
    FILE_DROP_SALES_CTES,
    SALES_AFTER_AMENDMENTS,
)
from tillhouse.schemas import SALE_DETAILS

SALES_WITH_OFFSETS = f"{LAYER_CTES} SELECT topic, msg_partition, msg_offset, {SALE_COLUMNS_SQL} FROM silver_stream"

CHANNEL_WINDOWS = f"""{LAYER_CTES}
    SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, channel, count(*) AS sale_count,
        {sum_or_zero_sql("line_total")} AS revenue
    FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, sold_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
        FROM (SELECT DISTINCT {SALE_COLUMNS_SQL} FROM silver_stream WHERE sold_at IS NOT NULL))
    GROUP BY ALL
"""

CUSTOMER_SESSIONS = f"""{LAYER_CTES},
    marked AS (
        SELECT *, sold_at > lag(sold_at) OVER (PARTITION BY customer_id ORDER BY sold_at) + INTERVAL 30 MINUTE AS opens
        FROM (SELECT DISTINCT {SALE_COLUMNS_SQL} FROM silver_stream WHERE sold_at IS NOT NULL AND customer_id <> '')),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY sold_at) AS session_no FROM marked)
    SELECT customer_id, min(sold_at) AS session_start, max(sold_at) AS session_end, count(*) AS sale_count,
        {sum_or_zero_sql("line_total")} AS revenue
    FROM numbered GROUP BY customer_id, session_no
"""

BOOKING_CONFLICTS = f"""{LAYER_CTES},
    booked AS (FROM silver_batch QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY {DETAIL_COLUMNS}) = 1)
    SELECT topic, msg_partition, msg_offset, sale_id, s.line_total AS stream_total, b.line_total AS booked_total
    FROM silver_stream AS s JOIN booked AS b USING (sale_id)
    WHERE {" OR ".join(f"s.{name} IS DISTINCT FROM b.{name}" for name in SALE_DETAILS)}
"""

PROMPT_AMENDMENTS = f"""{LAYER_CTES}, {AMENDMENT_CTES}
    SELECT change_id, sale_id, change_type, changed_at, count(*) AS message_count, max(msg_time) AS last_msg_time
    FROM amendments JOIN silver_stream USING (sale_id)
    WHERE sale_id <> '' AND changed_at BETWEEN msg_time AND msg_time + INTERVAL 24 HOUR GROUP BY ALL
"""

FILE_TOTALS = f"""WITH {FILE_DROP_SALES_CTES}
    SELECT file_name, record_count, ragged_count, count(sale_id) AS valid_count,
        {sum_or_zero_sql("line_total")} AS revenue
    FROM (SELECT file_name, count(*) AS record_count, count(*) FILTER (ragged) AS ragged_count
        FROM drop_records GROUP BY ALL) LEFT JOIN drop_sales USING (file_name)
    GROUP BY ALL
"""

MARTS_AFTER_AMENDMENTS = union_marts_sql(f"({SALES_AFTER_AMENDMENTS})")

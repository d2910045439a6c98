"""DuckDB reference queries for the `drills` jobs."""

from tillhouse.jobs.layers_sql import TABLE_TOTALS, TOTALS_PER_TABLE
from tillhouse.jobs.replay_sql import (
    LAYER_CTES,
    channel_mart_sql,
    daily_mart_sql,
    build_layer_ctes,
    total,
)
from tillhouse.jobs.upkeep_sql import SALES_WITH_FILLED_CATEGORIES

_LAYERS_BEFORE_APRIL = build_layer_ctes("msg_time < '2025-04-01'")
_SECOND_STAGE_PREDICATE = (
    "table_name IN ('silver_unified', 'gold_daily_summary', 'gold_channel_performance')"
)

DAILY_MART_PER_RUN = f"""
    SELECT 1 AS run_no, * FROM ({_LAYERS_BEFORE_APRIL} FROM gold_daily_summary)
    UNION ALL SELECT unnest([2, 3]), * FROM ({LAYER_CTES} FROM gold_daily_summary)
"""

CHANNEL_MART_OF_RETAINED_INPUT = (
    build_layer_ctes("msg_time >= '2025-03-01'") + "FROM gold_channel_performance"
)

TOTALS_AROUND_A_FAILURE = f"""
    WITH whole AS ({TABLE_TOTALS}), early AS ({_LAYERS_BEFORE_APRIL} {TOTALS_PER_TABLE})
    SELECT 'stopped' AS phase, * EXCLUDE (layer) FROM early WHERE {_SECOND_STAGE_PREDICATE}
    UNION ALL SELECT 'stopped', * EXCLUDE (layer) FROM whole WHERE NOT {_SECOND_STAGE_PREDICATE}
    UNION ALL SELECT 'recovered', * EXCLUDE (layer) FROM whole
"""

RUN_PER_MESSAGE = f"""{LAYER_CTES}
    SELECT topic, msg_partition, msg_offset,
        CASE WHEN msg_time < '2025-03-01' THEN 1 WHEN msg_time < '2025-06-01' THEN 3 ELSE 4 END AS run_no
    FROM bronze_stream
"""

OFFSET_COVERAGE_WITHOUT_MARCH = f"""{build_layer_ctes("msg_time < '2025-03-01' OR msg_time >= '2025-04-01'")}
    SELECT topic, msg_partition, count(*) AS message_count, min(msg_offset) AS first_offset,
        max(msg_offset) AS last_offset, max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets
    FROM bronze_stream GROUP BY ALL
"""

TABLES_AFTER_FIRST_STAGE = f"""
    SELECT table_name, NOT {_SECOND_STAGE_PREDICATE} AS present, CASE WHEN present THEN row_count END AS row_count
    FROM ({TABLE_TOTALS})
"""

WRITE_MODES = f"""
    SELECT table_name, unnest(['write.delete.mode', 'write.merge.mode', 'write.update.mode']) AS property_name,
        'merge-on-read' AS property_value
    FROM ({TABLE_TOTALS})
"""


def _mart_totals_sql(sales_query: str) -> str:
    aggregates = f"count(*) AS row_count, {total('revenue')}::DOUBLE AS revenue"
    return f"""SELECT 'gold_daily_summary' AS table_name, {aggregates} FROM ({daily_mart_sql(f"({sales_query})")})
        UNION ALL SELECT 'gold_channel_performance', {aggregates} FROM ({channel_mart_sql(f"({sales_query})")})"""


COMMITTED_MART_TOTALS = f"""
    WITH early AS ({_mart_totals_sql(f"{_LAYERS_BEFORE_APRIL} FROM silver_unified")}),
        whole AS ({_mart_totals_sql(f"{LAYER_CTES} FROM silver_unified")}),
        filled AS ({_mart_totals_sql(SALES_WITH_FILLED_CATEGORIES)})
    SELECT unnest(['refresh', 'both']) AS during, *, 'before' AS version FROM early
    UNION ALL SELECT 'refresh', *, 'after' FROM whole WHERE EXISTS (FROM whole EXCEPT FROM early)
    UNION ALL SELECT 'merge', *, 'before' FROM whole
    UNION ALL SELECT 'merge', *, 'after' FROM filled WHERE EXISTS (FROM filled EXCEPT FROM whole)
"""

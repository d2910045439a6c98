"""DuckDB SQL reference queries for the jobs in `versions`."""

from tillhouse.jobs.replay_sql import (
    LAYER_CTES,
    SALE_COLUMNS_SQL,
    channel_mart_sql,
    build_layer_ctes,
    total,
)
from tillhouse.jobs.upkeep_sql import (
    AMENDMENT_CTES,
    SALES_AFTER_FILE_DROPS,
    apply_amendments_sql,
    apply_file_drops_sql,
)

VERSIONS_CTE = """
    versions AS (
        SELECT (row_number() OVER commits - 1)::INTEGER AS version_no, snapshot_id,
            lag(snapshot_id) OVER commits AS parent_snapshot_id, committed_at,
            lag(committed_at) OVER commits AS parent_committed_at
        FROM (SELECT snapshot_id, make_timestamp(epoch_us(committed_at)) AS committed_at FROM snapshot_log)
        WINDOW commits AS (ORDER BY committed_at, snapshot_id))
"""

COMMITS = f"""{LAYER_CTES}, {VERSIONS_CTE}
    SELECT version_no, snapshot_id, parent_snapshot_id, committed_at,
        (SELECT count(*) FROM bronze_stream
            WHERE msg_time <= committed_at AND coalesce(msg_time > parent_committed_at, true)) AS added_rows
    FROM versions
"""

ROWS_PER_VERSION = f"""{LAYER_CTES}, {VERSIONS_CTE}
    SELECT version_no, snapshot_id, (SELECT count(*) FROM silver_stream WHERE msg_time <= committed_at) AS row_count
    FROM versions
"""

SILVER_STREAM_IN_MAY = f"""{LAYER_CTES}, {VERSIONS_CTE}
    SELECT snapshot_id, {SALE_COLUMNS_SQL}
    FROM silver_stream JOIN (FROM versions WHERE committed_at <= '2025-05-01' ORDER BY version_no DESC LIMIT 1)
        ON msg_time <= committed_at
"""

VERSIONS_AFTER_EXPIRY = f"""{LAYER_CTES}, {VERSIONS_CTE}
    SELECT version_no, snapshot_id, committed_at, expired,
        CASE WHEN NOT expired THEN count(sale_id) END AS row_count,
        CASE WHEN NOT expired THEN coalesce({total("line_total")}, 0)::DOUBLE END AS revenue
    FROM (SELECT *, coalesce(lead(committed_at) OVER (ORDER BY version_no) <= '2025-05-01', false) AS expired
        FROM versions) LEFT JOIN silver_stream ON msg_time <= committed_at
    GROUP BY version_no, snapshot_id, committed_at, expired
"""


def _amended_version_sql(snapshot_predicate: str, side: str) -> str:
    cutoff = f"(SELECT make_timestamp(epoch_us(max(committed_at))) FROM snapshot_log WHERE {snapshot_predicate})"
    aliased_columns = (
        f"{name} AS {name.removeprefix('_')}_{side}"
        for name in SALE_COLUMNS_SQL.split(", ")[1:]
    )
    sales_sql = apply_amendments_sql(
        build_layer_ctes(f"msg_time <= {cutoff}"), f"changed_at <= {cutoff}"
    )
    return f"(SELECT sale_id, ({SALE_COLUMNS_SQL}) AS {side}_row, {', '.join(aliased_columns)} FROM ({sales_sql}))"


_COMMITTED_BY_APRIL_PREDICATE = "make_timestamp(epoch_us(committed_at)) <= '2025-04-01'"
_LATEST_SNAPSHOT_ID_QUERY = (
    "SELECT arg_max(snapshot_id, (committed_at, snapshot_id)) FROM snapshot_log"
)

CHANGES_SINCE_APRIL = f"""
    SELECT ({_LATEST_SNAPSHOT_ID_QUERY} WHERE {_COMMITTED_BY_APRIL_PREDICATE}) AS from_snapshot_id, ({_LATEST_SNAPSHOT_ID_QUERY}) AS to_snapshot_id, sale_id,
        CASE WHEN before_row IS NULL THEN 'inserted' WHEN after_row IS NULL THEN 'deleted' ELSE 'replaced' END outcome,
        * EXCLUDE (sale_id, before_row, after_row)
    FROM {_amended_version_sql(_COMMITTED_BY_APRIL_PREDICATE, "before")} FULL JOIN {_amended_version_sql("true", "after")} USING (sale_id)
    WHERE before_row IS DISTINCT FROM after_row
"""

CHANNEL_MART_AROUND_A_ROLLBACK = f"""
    WITH restored AS (SELECT {SALE_COLUMNS_SQL} FROM ({apply_file_drops_sql(build_layer_ctes("msg_time < '2025-06-01'"))})), {AMENDMENT_CTES},
    mistaken AS (
        FROM (FROM restored UNION ALL BY NAME FROM amendments)
        QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY changed_at DESC, change_id DESC) = 1
            AND change_type IS DISTINCT FROM 'DELETE')
    SELECT 'mistaken' AS phase, * FROM ({channel_mart_sql("mistaken")})
    UNION ALL SELECT 'restored', * FROM ({channel_mart_sql("restored")})
    UNION ALL SELECT 'refreshed', * FROM ({channel_mart_sql(f"({SALES_AFTER_FILE_DROPS})")})
"""

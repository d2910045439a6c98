"""DuckDB reference queries for the `browse` jobs."""

from tillhouse.jobs.replay_sql import LAYER_CTES, total

REVENUE_PER_CHANNEL = f"""{LAYER_CTES}
    SELECT channel, {total("line_total")}::DOUBLE AS revenue FROM silver_unified GROUP BY channel
"""

LATEST_SALES = f"""{LAYER_CTES}
    SELECT row_number() OVER (ORDER BY sold_at DESC, sale_id)::INTEGER AS place, *, count(*) OVER () AS total_sales
    FROM silver_unified QUALIFY place <= 10
"""

SALES_BY_ID = f"{LAYER_CTES} SELECT row_number() OVER (ORDER BY sale_id) AS place, * FROM silver_unified"

SALES_WITHOUT_CUSTOMERS = f"{LAYER_CTES} SELECT * EXCLUDE (customer_id, unit_price, quantity) FROM silver_unified"

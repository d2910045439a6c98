"""DuckDB reference query for price elasticity, the only `learning` job with a closed-form solution."""

from tillhouse.jobs.replay_sql import LAYER_CTES
from tillhouse.jobs.reports_sql import OUTLIERS_CTE

PRICE_ELASTICITY = f"""{LAYER_CTES}, {OUTLIERS_CTE},
    centred AS (
        SELECT category, product, ln(unit_price) - avg(ln(unit_price)) OVER alike AS x,
            ln(quantity) - avg(ln(quantity)) OVER alike AS y, unit_price > min(unit_price) OVER alike AS dearer
        FROM silver_unified ANTI JOIN outliers USING (sale_id)
        WHERE quantity > 0 AND product <> '' AND category <> '' WINDOW alike AS (PARTITION BY category, product))
    SELECT category, count(*) AS sale_count, count(DISTINCT product) AS product_count,
        CASE WHEN bool_or(dearer) THEN round(sum(x * y) / sum(x * x), 6) END AS elasticity
    FROM centred GROUP BY category
"""

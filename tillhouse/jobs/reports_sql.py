"""DuckDB SQL equivalents of the jobs in `reports`."""

from tillhouse.jobs.replay_sql import (
    LAYER_CTES,
    SALE_COLUMNS_SQL,
    DEDUP_ORDER,
    total,
    sum_or_zero_sql,
)
from tillhouse.jobs.versions_sql import VERSIONS_CTE

SUBTOTALS = f"""{LAYER_CTES}
    SELECT grouping(sale_month, channel, category)::INTEGER AS total_level, sale_month, channel, category,
        count(*) AS order_count, count(DISTINCT nullif(customer_id, '')) AS customer_count,
        sum(quantity)::BIGINT AS units_sold, {total("line_total")}::DOUBLE AS revenue
    FROM (SELECT *, date_trunc('month', sold_at)::DATE AS sale_month FROM silver_unified)
    GROUP BY CUBE (sale_month, channel, category) HAVING count(*) > 0
"""

REVENUE_TRENDS = f"""{LAYER_CTES},
    days AS (
        SELECT sale_date, category, coalesce(revenue, 0) AS revenue FROM gold_daily_summary WHERE sale_date IS NOT NULL)
    SELECT d.sale_date, d.category, d.revenue,
        {sum_or_zero_sql("if(d.sale_date - e.sale_date < 7, e.revenue, 0)")} AS revenue_7d,
        {sum_or_zero_sql("if(e.sale_date >= date_trunc('month', d.sale_date), e.revenue, 0)")} AS month_to_date,
        d.revenue / nullif(max(e.revenue) FILTER (d.sale_date - e.sale_date = 7), 0) AS week_ratio
    FROM days AS d JOIN days AS e ON d.category IS NOT DISTINCT FROM e.category AND e.sale_date <= d.sale_date
    GROUP BY d.sale_date, d.category, d.revenue
"""

RESTATED_DAYS = f"""{LAYER_CTES}, {VERSIONS_CTE},
    version_sales AS (
        SELECT version_no, {SALE_COLUMNS_SQL}
        FROM versions JOIN (FROM silver_batch UNION ALL BY NAME FROM silver_stream)
            ON msg_time IS NULL OR msg_time <= committed_at
        QUALIFY row_number() OVER (PARTITION BY version_no, sale_id ORDER BY {DEDUP_ORDER}) = 1),
    compared AS (
        SELECT version_no + earlier AS version_no, sold_at::DATE AS sale_date,
            count(*) FILTER (earlier = 1) AS orders_before, count(*) FILTER (earlier = 0) AS orders_after,
            {sum_or_zero_sql("if(earlier = 1, line_total, 0)")} AS revenue_before,
            {sum_or_zero_sql("if(earlier = 0, line_total, 0)")} AS revenue_after
        FROM (SELECT *, unnest([0, 1]) AS earlier FROM version_sales) GROUP BY 1, 2)
    SELECT compared.* FROM compared JOIN versions USING (version_no)
    WHERE sale_date < parent_committed_at::DATE AND (orders_before <> orders_after OR revenue_before <> revenue_after)
"""

CUSTOMER_SCORES = f"""{LAYER_CTES}
    SELECT *,
        (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
        (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
        (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS revenue_score
    FROM (SELECT customer_id, (DATE '2025-07-01' - max(sold_at)::DATE)::INTEGER AS recency_days,
            count(*) AS order_count, {sum_or_zero_sql("line_total")} AS revenue
        FROM silver_unified WHERE customer_id <> '' AND sold_at < '2025-07-01' GROUP BY ALL)
"""

COHORT_ACTIVITY = f"""{LAYER_CTES},
    dated AS (
        SELECT *, date_trunc('month', min(sold_at) OVER (PARTITION BY customer_id))::DATE AS cohort_month
        FROM silver_unified WHERE customer_id <> '' AND sold_at IS NOT NULL),
    cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL)
    SELECT cohort_month, date_diff('month', cohort_month, sold_at)::INTEGER AS months_since,
        count(DISTINCT customer_id) AS active_customers, cohort_size,
        count(DISTINCT customer_id) / cohort_size AS retention, {sum_or_zero_sql("line_total")} AS revenue
    FROM dated JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""

CHANNEL_TRANSITIONS = f"""{LAYER_CTES},
    moves AS (
        SELECT customer_id, channel AS to_channel,
            lag(channel) OVER (PARTITION BY customer_id ORDER BY sold_at, channel) AS from_channel
        FROM (SELECT DISTINCT customer_id, sold_at, channel FROM silver_unified
            WHERE customer_id <> '' AND channel <> '' AND sold_at IS NOT NULL))
    SELECT from_channel, to_channel, count(*) AS move_count, count(DISTINCT customer_id) AS customer_count,
        count(*) / sum(count(*)) OVER (PARTITION BY from_channel) AS share
    FROM moves WHERE from_channel IS NOT NULL GROUP BY from_channel, to_channel
"""

IDENTITY_GROUPS = f"""
    WITH RECURSIVE reports AS ({LAYER_CTES} SELECT DISTINCT * FROM silver_both WHERE customer_id <> ''),
    links AS (
        SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
        FROM reports AS a JOIN reports AS b USING (sale_id, sold_at, product) WHERE sale_id <> '' AND product <> ''),
    reached AS (
        SELECT customer_id, customer_id AS member FROM reports
        UNION SELECT customer_id, other FROM reached JOIN links ON member = one)
    SELECT customer_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
"""

BEST_SELLERS = f"""{LAYER_CTES}
    SELECT sale_month, category,
        row_number() OVER (PARTITION BY sale_month, category ORDER BY revenue DESC, product)::INTEGER AS place,
        product, order_count, revenue
    FROM (SELECT date_trunc('month', sold_at)::DATE AS sale_month, category, product, count(*) AS order_count,
            {sum_or_zero_sql("line_total")} AS revenue
        FROM silver_unified WHERE product <> '' AND sold_at IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 10
"""

ABC_CLASSES = f"""{LAYER_CTES},
    ranked AS (
        SELECT *, row_number() OVER places AS place, sum(earned) OVER places AS so_far, sum(earned) OVER () AS overall
        FROM (SELECT product, {total("line_total")} AS earned FROM silver_unified WHERE product <> '' GROUP BY ALL)
        WHERE earned > 0 WINDOW places AS (ORDER BY earned DESC, product))
    SELECT product, place, earned::DOUBLE AS revenue, so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
        CASE WHEN (so_far - earned) * 100 < overall * 80 THEN 'A'
            WHEN (so_far - earned) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
    FROM ranked
"""

OUTLIERS_CTE = """
    outliers AS (
        SELECT sale_id, product, unit_price, median_price,
            CASE WHEN unit_price > 4 * median_price THEN 'high' WHEN unit_price < median_price / 4 THEN 'low' END
                AS direction
        FROM silver_unified JOIN (
            SELECT product, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
            FROM silver_unified WHERE product <> '' GROUP BY product HAVING count(*) >= 5) USING (product)
        WHERE direction IS NOT NULL)
"""

PRICE_OUTLIERS = f"{LAYER_CTES}, {OUTLIERS_CTE} FROM outliers"

_BASKET_ITEMS = f"""{LAYER_CTES}
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, sold_at) AS basket, product
    FROM silver_unified WHERE customer_id <> '' AND product <> '' AND sold_at IS NOT NULL
"""

PRODUCT_PAIRS = f"""
    WITH items AS (SELECT *, count(*) OVER (PARTITION BY product) AS baskets FROM ({_BASKET_ITEMS}))
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_baskets, a.baskets AS baskets_a,
        b.baskets AS baskets_b, count(*) * (SELECT max(basket) FROM items) / a.baskets / b.baskets AS lift
    FROM items AS a JOIN items AS b ON a.basket = b.basket AND a.product < b.product
    GROUP BY a.product, b.product, a.baskets, b.baskets HAVING count(*) >= 2
"""

FREQUENT_ITEMSETS = f"""
    WITH RECURSIVE items AS MATERIALIZED (SELECT *, max(basket) OVER () AS baskets FROM ({_BASKET_ITEMS})),
    contained AS (
        SELECT basket, baskets, [product] AS products FROM items
        UNION ALL SELECT basket, items.baskets, list_append(products, product) AS longer
        FROM contained JOIN items USING (basket) WHERE product > products[-1]
        QUALIFY count(*) OVER (PARTITION BY longer) >= greatest(3, items.baskets / 10000))
    SELECT products, len(products)::INTEGER AS set_size, count(*) AS basket_count, count(*) / baskets AS support
    FROM contained WHERE len(products) > 1 GROUP BY products, baskets
"""

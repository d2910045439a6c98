"""Estimation of the price elasticity of demand."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.analytics.products import flag_price_outliers


def estimate_elasticity_by_category(sales: DataFrame) -> DataFrame:
    """Return each category's within-product least-squares slope of log quantity on log price.

    Price outliers are excluded. Each product's centred sums are computed in one aggregation, which avoids joining
    sales back to product means. The slope is null if no product in the category was sold at more than one price.
    """
    flagged = flag_price_outliers(
        sales.select("product", "category", "unit_price", "quantity")
    )
    product_aggs = (
        "count(*) AS sales",
        "min(unit_price) < max(unit_price) AS price_varies",
        "regr_sxy(ln(quantity), ln(unit_price)) AS xy",
        "regr_sxx(ln(quantity), ln(unit_price)) AS xx",
    )
    category_aggs = (
        "sum(sales) AS sale_count",
        "count(*) AS product_count",
        "round(try_divide(sum(if(price_varies, xy, 0)), sum(if(price_varies, xx, 0))), 6) AS elasticity",
    )
    return (
        flagged.filter(
            "direction IS NULL AND quantity > 0 AND product <> '' AND category <> ''"
        )
        .groupBy("category", "product")
        .agg(*map(expr, product_aggs))
        .groupBy("category")
        .agg(*map(expr, category_aggs))
    )

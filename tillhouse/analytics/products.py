"""Product analytics: best sellers, ABC classification and price outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from tillhouse.functions import money
from tillhouse.functions.times import utc_month
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordering import with_running_totals, top_n_per_key


def best_sellers(sales: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` products by revenue for each month and category."""
    totals = (
        sales.filter("product <> '' AND sold_at IS NOT NULL")
        .groupBy(utc_month("sold_at").alias("sale_month"), "category", "product")
        .agg(
            F.count("*").alias("order_count"),
            money.sum_or_zero("line_total").alias("revenue"),
        )
    )
    ranked = top_n_per_key(
        totals, ["sale_month", "category"], [desc("revenue"), "product"], count, "place"
    )
    return ranked.select(
        "sale_month", "category", "place", "product", "order_count", "revenue"
    )


def abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the revenue share of those ranked above them."""
    product_revenue = (
        sales.filter("product <> ''")
        .groupBy("product")
        .agg(money.add(money.tally("line_total")).alias("tally"))
        .select(
            "product",
            "tally.*",
            money.value("tally").alias("revenue"),
            lit(1).alias("products"),
        )
        .filter("revenue > 0")
    )

    def prior_share_below(percent: int) -> str:
        excess_terms = (
            f"(running_{part} - {part}) * 100 - total_{part} * {percent}"
            for part in ("exact", "beyond")
        )
        return f"{' + '.join(f'double({term})' for term in excess_terms)} < 0"

    order_by = [desc("revenue"), desc("exact"), "product"]
    return with_running_totals(
        product_revenue, [], order_by, ["exact", "beyond", "products"]
    ).selectExpr(
        "product",
        "running_products AS place",
        "revenue",
        "(running_exact + running_beyond) / (total_exact + total_beyond) AS cumulative_share",
        f"CASE WHEN {prior_share_below(a_percent)} THEN 'A' WHEN {prior_share_below(b_percent)} THEN 'B' ELSE 'C' END abc_class",
    )


def compute_median_prices(sales: DataFrame, min_sales: int) -> DataFrame:
    """Compute the exact lower median unit price of each product with at least `min_sales` sales."""
    price_counts = (
        sales.filter("product <> ''").groupBy("product", "unit_price").count()
    )
    return (
        with_running_totals(price_counts, ["product"], ["unit_price"], ["count"])
        .filter(f"total_count >= {min_sales}")
        .filter(
            "2 * (running_count - count) < total_count AND total_count <= 2 * running_count"
        )
        .selectExpr("product", "unit_price AS median_price")
    )


def flag_price_outliers(
    sales: DataFrame, factor: float = 4, min_sales: int = 5
) -> DataFrame:
    """Add `median_price`, and a `direction` of `high` or `low` for prices more than `factor` times off the median."""
    direction_expr = f"""
        CASE
            WHEN unit_price > median_price * {factor} THEN 'high'
            WHEN unit_price * {factor} < median_price THEN 'low'
        END
    """
    with_medians = join_lookup(
        sales, compute_median_prices(sales, min_sales), ["product"], "left"
    )
    return with_medians.withColumn("direction", expr(direction_expr))


def unusual_prices(
    sales: DataFrame, factor: float = 4, min_sales: int = 5
) -> DataFrame:
    """Return the sales flagged by `flag_price_outliers`, such as those with a misplaced decimal point."""
    output_cols = ["sale_id", "product", "unit_price"]
    flagged = flag_price_outliers(sales.select(output_cols), factor, min_sales)
    return flagged.filter("direction IS NOT NULL").select(
        *output_cols, "median_price", "direction"
    )

"""Exact (non-approximate) reports on revenue, customers and products."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import baskets, customers, products, revenue
from tillhouse.jobs.replay import Layers
from tillhouse.operators.gold import build_daily_summary
from tillhouse.operators.silver import clean_messages
from tillhouse.storage.scratch import materialize


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers, units and revenue over a cube of month, channel and category."""
    return revenue.subtotals(Layers(spark, data_dir).unified())


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mart's revenue with rolling 7-day, month-to-date and week-over-week metrics."""
    return revenue.with_trends(build_daily_summary(Layers(spark, data_dir).unified()))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find already published days whose order count or revenue was changed by a later commit."""
    layers = Layers(spark, data_dir)
    stream_df = clean_messages(layers.messages(), keep=["_kafka_timestamp"])
    commit_times = [snapshot.committed_at for snapshot in layers.recording.snapshots()]
    return revenue.find_restated_days(layers.booked(), stream_df, commit_times)


def customer_value(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 7, 1)
) -> DataFrame:
    """Compute each customer's RFM (recency, frequency, monetary) scores, from 1 to 5 relative to all customers."""
    return customers.compute_rfm_scores(Layers(spark, data_dir).unified(), as_of)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each cohort of new customers."""
    return customers.cohort_activity(Layers(spark, data_dir).unified())


def channel_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count channel transitions between each customer's consecutive purchases."""
    return customers.channel_moves(Layers(spark, data_dir).unified())


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that belong to the same person, based on sales reported under multiple ids."""
    silver_df = Layers(spark, data_dir).silver()
    return customers.resolve_customer_identities(
        materialize(silver_df.select("sale_id", "sold_at", "product", "customer_id"))
    )


def top_products(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top `count` products by revenue for each month and category."""
    return products.best_sellers(Layers(spark, data_dir).unified(), count)


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share, for assortment and inventory decisions."""
    return products.abc_classes(Layers(spark, data_dir).unified())


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales priced above four times, or below a quarter of, the product's median price."""
    return products.unusual_prices(
        Layers(spark, data_dir).stored_sales("sale_id", "product", "unit_price")
    )


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of products bought in the same basket."""
    return baskets.bought_together(Layers(spark, data_dir).unified())


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size across baskets, as candidates for product bundles."""
    return baskets.find_frequent_itemsets(Layers(spark, data_dir).unified())

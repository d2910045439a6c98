"""Machine learning jobs. Predictive models are trained up to a cutoff so that later data can serve as a holdout set."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.jobs.replay import JUNE, Layers
from tillhouse.models.categories import predict_categories
from tillhouse.models.elasticity import estimate_elasticity_by_category
from tillhouse.models.forecast import forecast_orders
from tillhouse.models.recommendations import recommend
from tillhouse.models.repeat_purchase import predict_repeat_purchases
from tillhouse.models.segments import segment_customers
from tillhouse.operators.gold import build_daily_summary
from tillhouse.storage.scratch import materialize


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 7, 1)
) -> DataFrame:
    """Cluster customers into five segments by recency, order count and revenue (RFM)."""
    return segment_customers(Layers(spark, data_dir).unified(), as_of)


def product_recommendations(
    spark: SparkSession, data_dir: str, train_cutoff: datetime = JUNE
) -> DataFrame:
    """Recommend ten products per customer, excluding those they have already purchased."""
    return recommend(
        Layers(spark, data_dir).unified().filter(col("sold_at") < train_cutoff)
    )


def category_classifier(
    spark: SparkSession, data_dir: str, train_cutoff: datetime = JUNE
) -> DataFrame:
    """Train a classifier on product names and predict categories for later sales and unlabelled sales."""
    sales_df = (
        Layers(spark, data_dir)
        .stored_sales("sale_id", "product", "category", "sold_at")
        .filter("product <> ''")
    )
    is_training_row = coalesce(
        (col("sold_at") < train_cutoff) & (col("category") != ""), lit(False)
    )
    return predict_categories(
        sales_df.filter(is_training_row),
        sales_df.filter(~is_training_row).drop("sold_at"),
    )


def daily_order_forecast(
    spark: SparkSession,
    data_dir: str,
    train_start: date = date(2025, 1, 1),
    train_end: date = date(2025, 6, 16),
) -> DataFrame:
    """Forecast daily orders per category for the two weeks after `train_end`, alongside the actuals."""
    return forecast_orders(
        materialize(build_daily_summary(Layers(spark, data_dir).unified())),
        train_start,
        train_end,
    )


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 6, 1)
) -> DataFrame:
    """Predict each known customer's probability of a repeat purchase within 30 days."""
    return predict_repeat_purchases(Layers(spark, data_dir).unified(), as_of)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    return estimate_elasticity_by_category(
        Layers(spark, data_dir).stored_sales(
            "product", "category", "unit_price", "quantity"
        )
    )

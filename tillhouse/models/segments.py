"""RFM customer segmentation by recency, order count and revenue."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillhouse.analytics.customers import compute_rfm_metrics
from tillhouse.models.clustering import assign_clusters
from tillhouse.storage.scratch import materialize

# Log-transform so that outliers such as resellers and the guest account do not dominate the clustering.
_FEATURES = (
    "log1p(recency_days)",
    "log1p(order_count)",
    "log1p(least(greatest(revenue, 0), 1e308))",
)


def segment_customers(
    sales: DataFrame, as_of: date, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a k-means `segment` to the output of `compute_rfm_metrics`. Features are standardised for equal weight."""
    customers = materialize(compute_rfm_metrics(sales, as_of))
    stats = customers.selectExpr(
        *(f"struct(avg({x}), stddev_pop({x}), min({x}) < max({x}))" for x in _FEATURES)
    )
    scaled_features = [
        (expr(feature) - mean) / stddev if has_variance else lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(
            _FEATURES, stats.first(), strict=True
        )
    ]
    return assign_clusters(
        customers,
        "customer_id",
        scaled_features,
        num_segments,
        "segment",
        seed,
        passes=50,
    )

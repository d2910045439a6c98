"""Approximate metrics from mergeable sketches and samples. Only fixed-size summaries are shuffled, not the sales."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_union_agg,
    xxhash64,
)

from tillhouse.functions.times import utc_date
from tillhouse.operators.ordering import with_row_number, top_n_per_key

# Distinct-count sketches of 2**14 entries have a standard error below 1%.
_SKETCH_LG_K = 14
_ACTIVE_WINDOW_DAYS = (1, 7, 28)
# For low-cardinality keys, pre-merge the sketches per group of partitions so that no single task merges them all.
_PARTITION_GROUP_EXPR = "spark_partition_id() div 256 AS lane"


def active_customers(sales: DataFrame) -> DataFrame:
    """Return each sale date's order count and estimated distinct customers over the trailing 1, 7 and 28 days."""
    daily_sketches = (
        sales.filter("customer_id <> '' AND sold_at IS NOT NULL")
        .groupBy(utc_date("sold_at").alias("day"))
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_id", _SKETCH_LG_K).alias("buyers"),
        )
    )
    estimate_exprs = (
        f"hll_sketch_estimate(hll_union_agg(buyers) FILTER (WHERE age < {window_days})) AS customers_{window_days}d"
        for window_days in _ACTIVE_WINDOW_DAYS
    )
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {max(_ACTIVE_WINDOW_DAYS) - 1})) AS age"
        )
        .groupBy(expr("day + age AS sale_date"))
        .agg(
            expr("sum(orders) FILTER (WHERE age = 0) AS order_count"),
            *map(expr, estimate_exprs),
        )
        .filter("order_count IS NOT NULL")
    )


def estimate_line_total_quantiles(
    sales: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of line totals per channel and category."""
    quantiles = percentile_approx(
        "line_total", [0.5, 0.9, 0.99], math.ceil(1 / rank_error)
    )
    return (
        sales.filter("line_total IS NOT NULL")
        .groupBy("channel", "category")
        .agg(count("*").alias("value_count"), quantiles.alias("q"))
        .selectExpr(
            "channel",
            "category",
            "value_count",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
        )
    )


def find_heavy_hitters(silver_sales: DataFrame, min_share: float = 0.0025) -> DataFrame:
    """Find the sale ids, customers and products that account for an estimated `min_share` of the rows or more.

    The frequent-items sketch is sized to keep its error below a tenth of that share.
    """
    top_k = math.ceil(1 / min_share) + 1
    max_tracked = 40 * top_k
    return (
        silver_sales.unpivot(
            [], ["sale_id", "customer_id", "product"], "field", "value"
        )
        .selectExpr("*", _PARTITION_GROUP_EXPR)
        .groupBy("field", "lane")
        .agg(
            expr("count(*) AS all_rows"),
            expr(f"approx_top_k_accumulate(value, {max_tracked}) AS sketch"),
        )
        .groupBy("field")
        .agg(
            expr("sum(all_rows) AS all_rows"),
            expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        )
        .selectExpr(
            "*",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (key_value, estimated_rows)",
        )
        .filter(f"key_value IS NOT NULL AND estimated_rows >= {min_share} * all_rows")
        .select("field", "key_value", "estimated_rows")
    )


def estimate_channel_overlap(sales: DataFrame) -> DataFrame:
    """Estimate the sizes of the union and intersection of the customer sets for each pair of channels."""
    sketches = (
        sales.filter("customer_id <> '' AND channel <> ''")
        .selectExpr("channel", "customer_id", _PARTITION_GROUP_EXPR)
        .groupBy("channel", "lane")
        .agg(theta_sketch_agg("customer_id", _SKETCH_LG_K).alias("buyers"))
        .groupBy("channel")
        .agg(theta_union_agg("buyers", _SKETCH_LG_K).alias("buyers"))
    )
    channels = with_row_number(sketches, ["channel"], "place")
    left = channels.selectExpr("place", "channel AS channel_a", "buyers AS buyers_a")
    right = channels.filter("place > 1").selectExpr(
        "channel AS channel_b",
        "buyers AS buyers_b",
        "explode(sequence(1, place - 1)) AS place",
    )
    union_size = (
        f"theta_sketch_estimate(theta_union(buyers_a, buyers_b, {_SKETCH_LG_K}))"
    )
    intersection_size = "theta_sketch_estimate(theta_intersection(buyers_a, buyers_b))"
    return right.join(left, "place").selectExpr(
        "channel_a",
        "channel_b",
        f"{union_size} AS either_customers",
        f"least({intersection_size}, {union_size}) AS shared_customers",
    )


def stratified_sample(
    sales: DataFrame, seed: int, rows_per_group: int = 20
) -> DataFrame:
    """Sample up to `rows_per_group` unified sales per channel and category, using a seeded hash of the sale id."""
    keyed_sales = sales.withColumn("_group", struct("channel", "category"))
    sample_hash = xxhash64(xxhash64("sale_id"), lit(seed))
    sampled = top_n_per_key(
        keyed_sales,
        ["channel", "category"],
        [sample_hash, "sale_id"],
        rows_per_group,
        "draw_no",
    )
    sizes = sales.groupBy("channel", "category").agg(count("*").alias("group_size"))
    return sampled.join(
        sizes.selectExpr("struct(channel, category) AS _group", "group_size"), "_group"
    ).drop("_group")

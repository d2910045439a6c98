"""Revenue analytics by period: subtotals, trends and restatements."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    trunc,
    try_divide,
    unix_date,
    zeroifnull,
)

from tillhouse.functions import money
from tillhouse.functions.times import lower_bound_index, utc_date, utc_month
from tillhouse.operators.ordering import first_per_key
from tillhouse.operators.unify import survivor_order
from tillhouse.storage.scratch import materialize


def subtotals(sales: DataFrame, cells_per_task: int = 100_000) -> DataFrame:
    """Compute a cube of orders, customers, units and revenue over month, channel and category.

    `total_level` is a grouping id bitmask: 4 if month is rolled up, 2 for channel and 1 for category. It
    distinguishes a subtotal from a group whose key is null. `cells_per_task` is the approximate number of (customer,
    month, channel, category) combinations per task in the distinct customer count; it does not affect the result.
    """
    dimension_bits = {"sale_month": 4, "channel": 2, "category": 1}
    agg_exprs = (
        F.sum("order_count").alias("order_count"),
        F.sum("units_sold").alias("units_sold"),
        money.add("revenue").alias("revenue"),
    )
    per_customer = materialize(
        sales.withColumns({"sale_month": utc_month("sold_at"), "order_count": lit(1)})
        .withColumns(
            {"units_sold": col("quantity"), "revenue": money.tally("line_total")}
        )
        .groupBy(*dimension_bits, "customer_id")
        .agg(*agg_exprs)
    )
    masked_dimensions = {
        name: expr(f"if(total_level & {bit} = 0, {name}, NULL)")
        for name, bit in dimension_bits.items()
    }

    def expand_grouping_sets(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "total_level", expr("explode(sequence(0, 7))")
        ).withColumns(masked_dimensions)

    # Spark's cube would shuffle eight copies of these rows to count distinct customers. Partitioning by customer
    # lets each task expand and deduplicate locally. The count is explicit because Spark would ignore the expansion.
    num_partitions = max(
        per_customer.count() // cells_per_task + 1,
        sales.sparkSession.sparkContext.defaultParallelism,
    )
    identified = per_customer.filter("customer_id <> ''").select(
        *dimension_bits, "customer_id"
    )
    distinct_customers = expand_grouping_sets(
        identified.repartition(num_partitions, "customer_id")
    ).distinct()
    return (
        expand_grouping_sets(per_customer.groupBy(*dimension_bits).agg(*agg_exprs))
        .unionByName(
            distinct_customers.groupBy("total_level", *dimension_bits).count(),
            allowMissingColumns=True,
        )
        .groupBy("total_level", *dimension_bits)
        .agg(*agg_exprs, expr("nvl(sum(count), 0) AS customer_count"))
        .withColumn("revenue", money.value("revenue"))
        .select(
            "total_level",
            *dimension_bits,
            "order_count",
            "customer_count",
            "units_sold",
            "revenue",
        )
    )


def with_trends(daily_mart: DataFrame) -> DataFrame:
    """Return each dated mart row's revenue with its trailing 7-day sum, month-to-date sum and week-over-week ratio."""
    day_window = Window.partitionBy("category").orderBy(unix_date("sale_date"))
    month_window = Window.partitionBy("category", trunc("sale_date", "month")).orderBy(
        "sale_date"
    )
    daily_revenue = daily_mart.filter("sale_date IS NOT NULL").withColumn(
        "revenue", zeroifnull("revenue")
    )
    return daily_revenue.select(
        "sale_date",
        "category",
        "revenue",
        money.total("revenue", day_window.rangeBetween(-6, 0)).alias("revenue_7d"),
        money.total("revenue", month_window).alias("month_to_date"),
        try_divide(
            "revenue", F.max("revenue").over(day_window.rangeBetween(-7, -7))
        ).alias("week_ratio"),
    )


def find_restated_days(
    batch_sales: DataFrame, stream_sales: DataFrame, commit_times: Sequence[datetime]
) -> DataFrame:
    """Find the days that had ended by one commit but whose order count or revenue changed in the next.

    Version n unifies `batch_sales` with the `stream_sales` rows whose `_kafka_timestamp` is at or before commit n.
    No version is materialized: a single pass finds the versions in which each row survives deduplication.
    """
    commit_array = lit(sorted(commit_times)).cast("array<timestamp>")
    first_version = lower_bound_index(commit_times, col("_kafka_timestamp"))
    records = (
        batch_sales.withColumn("since", lit(0))
        .unionByName(
            stream_sales.withColumn("since", first_version).drop("_kafka_timestamp")
        )
        .filter(f"since < {len(commit_times)}")
    )
    higher_priority_window = (
        Window.partitionBy("sale_id")
        .orderBy(*survivor_order(), "since")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    deltas = (
        first_per_key(records, ["sale_id", "since"], survivor_order())
        .withColumn("displaced_in", F.min("since").over(higher_priority_window))
        .filter(
            "sold_at IS NOT NULL AND (displaced_in IS NULL OR displaced_in > since)"
        )
        .selectExpr(
            "sold_at",
            "line_total",
            "stack(2, since, 1, displaced_in, -1) AS (version_no, sign)",
        )
        .filter("version_no IS NOT NULL")
        .groupBy("version_no", utc_date("sold_at").alias("sale_date"))
        .agg(
            F.sum("sign").alias("orders"),
            money.add(money.tally(expr("sign * line_total"))).alias("moved"),
        )
    )
    running_window = Window.partitionBy("sale_date").orderBy("version_no")
    return (
        deltas.withColumns(
            {
                "orders_after": F.sum("orders").over(running_window),
                "reached": money.add("moved", running_window),
            }
        )
        .withColumn("published_on", utc_date(get(commit_array, expr("version_no - 1"))))
        .filter(
            expr("sale_date < published_on")
            & (expr("orders <> 0") | (money.value("moved") != 0))
        )
        .select(
            "version_no",
            "sale_date",
            expr("orders_after - orders AS orders_before"),
            "orders_after",
            money.difference("reached", "moved").alias("revenue_before"),
            zeroifnull(money.value("reached")).alias("revenue_after"),
        )
    )

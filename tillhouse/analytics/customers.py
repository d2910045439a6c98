"""Customer analytics: RFM scoring, cohort retention, channel transitions and identity resolution."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    count,
    count_distinct,
    date_diff,
    lit,
    when,
)

from tillhouse.functions import money
from tillhouse.functions.times import SECONDS_PER_HOUR, time_bucket, utc_date, utc_month
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordering import with_running_totals, with_previous_row
from tillhouse.storage.scratch import materialize

# The metric behind each score, signed so that higher is better.
_RFM_SCORE_EXPRESSIONS = {
    "recency_score": "-recency_days",
    "frequency_score": "order_count",
    "revenue_score": "revenue",
}


def compute_rfm_metrics(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's recency in days, order count and revenue from the sales before `as_of`."""
    return (
        sales.withColumn("days_ago", date_diff(lit(as_of), utc_date("sold_at")))
        .filter("customer_id <> '' AND days_ago > 0")
        .groupBy("customer_id")
        .agg(
            F.min("days_ago").alias("recency_days"),
            count("*").alias("order_count"),
            money.sum_or_zero("line_total").alias("revenue"),
        )
    )


def compute_rfm_scores(sales: DataFrame, as_of: date) -> DataFrame:
    """Score each metric of `compute_rfm_metrics` from 1 to 5, by the share of customers who rank strictly lower."""
    rfm_metrics = materialize(compute_rfm_metrics(sales, as_of))
    value_counts = (
        rfm_metrics.selectExpr(
            *(
                f"double({expr}) AS {name}"
                for name, expr in _RFM_SCORE_EXPRESSIONS.items()
            )
        )
        .unpivot([], list(_RFM_SCORE_EXPRESSIONS), "score_name", "merit")
        .groupBy("score_name", "merit")
        .count()
    )
    # There are at most five thresholds per score, so collect them instead of joining the ranks back to customers.
    thresholds = (
        with_running_totals(value_counts, ["score_name"], ["merit"], ["count"])
        .groupBy(
            "score_name",
            F.expr("1 + 5 * (running_count - count) div total_count AS score"),
        )
        .agg(F.min("merit"))
        .collect()
    )

    def build_score(score_name: str) -> Column:
        metric = F.expr(_RFM_SCORE_EXPRESSIONS[score_name])
        candidates = [
            when(metric >= cutoff, score)
            for name, score, cutoff in thresholds
            if name == score_name
        ]
        return array_max(array(lit(1), *candidates))

    return rfm_metrics.withColumns(
        {score_name: build_score(score_name) for score_name in _RFM_SCORE_EXPRESSIONS}
    )


def cohort_activity(sales: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each cohort, defined by first purchase month."""
    return (
        sales.filter("customer_id <> '' AND sold_at IS NOT NULL")
        .groupBy("customer_id", utc_month("sold_at").alias("sale_month"))
        .agg(money.sum_or_zero("line_total").alias("spent"))
        .selectExpr(
            "*", "min(sale_month) OVER (PARTITION BY customer_id) AS cohort_month"
        )
        .groupBy(
            "cohort_month",
            F.expr("int(months_between(sale_month, cohort_month)) AS months_since"),
        )
        .agg(
            count("*").alias("active_customers"), money.total("spent").alias("revenue")
        )
        .selectExpr(
            "*", "max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size"
        )
        .selectExpr(
            "cohort_month",
            "months_since",
            "active_customers",
            "cohort_size",
            "active_customers / cohort_size AS retention",
            "revenue",
        )
    )


def channel_moves(sales: DataFrame) -> DataFrame:
    """Count transitions between consecutive visits, and their customers, per channel pair (including same-channel)."""
    visits = (
        sales.filter("customer_id <> '' AND channel <> '' AND sold_at IS NOT NULL")
        .select("customer_id", "sold_at", "channel")
        .distinct()
    )
    return (
        with_previous_row(
            visits,
            ["customer_id"],
            ["sold_at", "channel"],
            ["channel"],
            [time_bucket("sold_at", SECONDS_PER_HOUR)],
        )
        .filter("previous IS NOT NULL")
        .groupBy(
            F.expr("previous.channel AS from_channel"), F.expr("channel AS to_channel")
        )
        .agg(
            count("*").alias("move_count"),
            count_distinct("customer_id").alias("customer_count"),
        )
        .selectExpr(
            "*",
            "move_count / sum(move_count) OVER (PARTITION BY from_channel) AS share",
        )
    )


def resolve_customer_identities(silver_sales: DataFrame) -> DataFrame:
    """Map each customer id to its identity group, returning the group's smallest id and its size.

    Two ids are linked if the feeds report the same sale (id, time and product) under both, and links are
    transitive. `silver_sales` holds the feeds' rows before unification.
    """
    sale_key = ["sale_id", "sold_at", "product"]
    identified = silver_sales.filter("customer_id <> ''")
    records = identified.filter(
        "sale_id <> '' AND sold_at IS NOT NULL AND product <> ''"
    ).select(*sale_key, "customer_id")
    # Linking each of a sale's customer ids to the smallest gives the same components as linking all pairs.
    id_bounds = records.groupBy(*sale_key).agg(
        F.min("customer_id").alias("a"), F.max("customer_id").alias("last")
    )
    edges = join_lookup(
        records, id_bounds.filter("a <> last").drop("last"), sale_key
    ).selectExpr("a", "customer_id b")

    components = materialize(connected_components(edges.filter("a <> b").distinct()))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    id_mapping = join_lookup(components, groups, ["component"]).withColumnRenamed(
        "node", "customer_id"
    )
    return (
        identified.select("customer_id")
        .distinct()
        .join(id_mapping, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(group_id, customer_id) group_id",
            "coalesce(group_size, 1) group_size",
        )
    )

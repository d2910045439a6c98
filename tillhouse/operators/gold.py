"""Gold layer: aggregated data marts. A null date, category or channel forms its own group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, desc_nulls_last, isnull, when

from tillhouse.functions import money
from tillhouse.functions.times import utc_date
from tillhouse.operators.summaries import SUMS_COLUMN, SummarySpec


def _daily_measures(sign: Column) -> dict[str, Column]:
    return {
        "units": sign * col("quantity"),
        "with_units": _signed_non_null_count("quantity", sign),
        **_revenue_measures(sign),
    }


def _daily_metrics(sums: Column) -> dict[str, Column]:
    return {
        "order_count": sums["sales"],
        "units_sold": when(sums["with_units"] > 0, sums["units"]),
        "revenue": _revenue(sums),
        "avg_line_total": money.mean(sums["revenue"], sums["with_revenue"]),
    }


def _channel_measures(sign: Column) -> dict[str, Column]:
    return {
        "prices": money.tally(sign * col("unit_price"), money.PRICE_SCALE),
        **_revenue_measures(sign),
    }


def _channel_metrics(sums: Column) -> dict[str, Column]:
    mean_price = money.mean(sums["prices"], sums["sales"])
    return {
        "order_count": sums["sales"],
        "revenue": _revenue(sums),
        "avg_unit_price": mean_price,
    }


DAILY_SUMMARY = SummarySpec(("sale_date", "category"), _daily_measures, _daily_metrics)
CHANNEL_SUMMARY = SummarySpec(
    ("channel", "category"), _channel_measures, _channel_metrics
)


def with_sale_date(sales: DataFrame) -> DataFrame:
    return sales.withColumn("sale_date", utc_date("sold_at"))


def build_daily_summary(sales: DataFrame, ids_repeat: bool = False) -> DataFrame:
    """Aggregate orders, units, revenue and mean line total by sale date and category."""
    return _aggregate_metrics(DAILY_SUMMARY, with_sale_date(sales), ids_repeat)


def build_channel_performance(sales: DataFrame, ids_repeat: bool = False) -> DataFrame:
    """Aggregate orders, revenue and mean unit price (not weighted by quantity) by channel and category."""
    return _aggregate_metrics(CHANNEL_SUMMARY, sales, ids_repeat)


def union_marts(daily_mart: DataFrame, channel_mart: DataFrame) -> DataFrame:
    """Union both marts with a `mart` discriminator column, filling missing columns with nulls."""
    daily_df = daily_mart.selectExpr("'daily' AS mart", "*")
    channel_df = channel_mart.selectExpr("'channel' AS mart", "*")
    metric_columns = [
        "order_count",
        "units_sold",
        "revenue",
        "avg_line_total",
        "avg_unit_price",
    ]
    return daily_df.unionByName(channel_df, True).select(
        "mart", "sale_date", "channel", "category", *metric_columns
    )


def revenue_per_channel(channel_mart: DataFrame) -> DataFrame:
    return channel_mart.groupBy("channel").agg(money.total("revenue").alias("revenue"))


def sort_by_date_desc(daily_mart: DataFrame) -> DataFrame:
    """Sort the daily mart by date, then revenue, descending. Stored tables are unordered, so marts are sorted on read."""
    return daily_mart.orderBy(desc_nulls_last("sale_date"), desc_nulls_last("revenue"))


def sort_by_revenue_desc(mart: DataFrame) -> DataFrame:
    return mart.orderBy(desc_nulls_last("revenue"))


def _aggregate_metrics(
    spec: SummarySpec, sales: DataFrame, ids_repeat: bool
) -> DataFrame:
    """Aggregate by `spec`. Orders are distinct sale ids; when ids are unique, a row count avoids shuffling them."""
    if not ids_repeat:
        return spec.of(sales).drop(SUMS_COLUMN)
    aggregated_df = spec.of(sales, count_distinct("sale_id").alias("_ids"))
    return aggregated_df.withColumn("order_count", col("_ids")).drop(
        SUMS_COLUMN, "_ids"
    )


def _revenue_measures(sign: Column) -> dict[str, Column]:
    return {
        "revenue": money.tally(sign * col("line_total")),
        "with_revenue": _signed_non_null_count("line_total", sign),
    }


def _revenue(sums: Column) -> Column:
    return when(sums["with_revenue"] > 0, money.value(sums["revenue"]))


def _signed_non_null_count(column: str, sign: Column) -> Column:
    return when(isnull(column), 0).otherwise(sign)

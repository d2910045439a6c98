"""Reconciliation of record counts and revenue across layers, and of mismatches between feeds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, min_by, struct, when

from tillhouse.functions import money
from tillhouse.operators.joins import join_lookup, filter_by_ids
from tillhouse.operators.silver import is_valid_sale, parse_cells
from tillhouse.operators.unify import deduplicate_sales, survivor_rank
from tillhouse.schemas import BATCH_SOURCE, SALE_COLUMNS, SALE_DETAILS, STREAM_SOURCE


def reconcile_layers(
    cells: DataFrame, messages: DataFrame, silver: DataFrame, unified: DataFrame
) -> DataFrame:
    """Return raw, rejected, duplicate and retained row counts and revenue per feed, including empty feeds."""

    def aggregate_layer(sales: DataFrame, layer: str) -> DataFrame:
        revenue = money.total("line_total").alias(f"{layer}_revenue")
        return sales.groupBy("_source").agg(count("*").alias(f"{layer}_rows"), revenue)

    def count_raw(df: DataFrame, source: str) -> DataFrame:
        return df.selectExpr(f"'{source}' AS _source", "count(*) AS raw_rows")

    return (
        count_raw(cells, BATCH_SOURCE)
        .union(count_raw(messages, STREAM_SOURCE))
        .join(aggregate_layer(silver, "silver"), "_source", "left")
        .join(aggregate_layer(unified, "unified"), "_source", "left")
        .fillna(0)
        .selectExpr(
            "_source",
            "raw_rows",
            "raw_rows - silver_rows AS rejected_rows",
            "silver_rows",
            "silver_rows - unified_rows AS duplicate_rows",
            "unified_rows",
            "silver_revenue",
            "unified_revenue",
        )
    )


def compute_file_totals(records: DataFrame) -> DataFrame:
    """Return the total, ragged and valid record counts and the valid sales' revenue for each branch file."""
    line_total = when(is_valid_sale(), money.line_total(col("price"), col("quantity")))
    return (
        parse_cells(records)
        .groupBy("file_name")
        .agg(
            count("*").alias("record_count"),
            count_if("ragged").alias("ragged_count"),
            count_if(is_valid_sale()).alias("valid_count"),
            money.sum_or_zero(line_total).alias("revenue"),
        )
    )


def find_duplicate_ids(silver: DataFrame) -> DataFrame:
    """Find duplicate sale ids, with row counts per feed, the variant count and the revenue dropped by deduplication."""
    variants = (
        silver.groupBy(*SALE_COLUMNS)
        .agg(
            expr(f"count_if(_source = '{BATCH_SOURCE}') AS batch_rows"),
            expr("count(*) AS copies"),
            expr("min(_ingestion_time) AS _ingestion_time"),
            money.add(money.tally("line_total")).alias("revenue"),
        )
        .withColumn(
            "_source", expr(f"if(batch_rows > 0, '{BATCH_SOURCE}', '{STREAM_SOURCE}')")
        )
    )
    survivor_revenue = money.tally(min_by("line_total", survivor_rank()))
    totals_by_id = variants.groupBy("sale_id").agg(
        expr("sum(batch_rows) AS batch_rows"),
        expr("sum(copies - batch_rows) AS stream_rows"),
        expr("count(*) AS variants"),
        money.difference(money.add("revenue"), survivor_revenue).alias(
            "dropped_revenue"
        ),
    )
    return totals_by_id.filter("batch_rows + stream_rows > 1")


def compare_feeds(batch_df: DataFrame, stream_df: DataFrame) -> DataFrame:
    """Report which feeds contain each sale id and, if both do, which fields differ after deduplication."""

    def deduplicate_feed(sales: DataFrame, feed: str) -> DataFrame:
        return deduplicate_sales(sales).select(
            "sale_id", struct(*SALE_DETAILS, "line_total").alias(feed)
        )

    diff_exprs = ", ".join(
        f"if(batch.{name} <=> stream.{name}, NULL, '{name}')" for name in SALE_DETAILS
    )
    status_expr = """
        CASE
            WHEN stream IS NULL THEN 'batch_only'
            WHEN batch IS NULL THEN 'stream_only'
            WHEN differing_fields = '' THEN 'equal'
            ELSE 'different'
        END AS status
    """
    return (
        deduplicate_feed(batch_df, "batch")
        .join(deduplicate_feed(stream_df, "stream"), "sale_id", "full")
        .selectExpr(
            "*",
            f"if(batch IS NULL OR stream IS NULL, NULL, concat_ws(',', {diff_exprs})) AS differing_fields",
        )
        .withColumns(
            {
                "batch_total": col("batch.line_total"),
                "stream_total": col("stream.line_total"),
            }
        )
        .selectExpr(
            "sale_id", status_expr, "differing_fields", "batch_total", "stream_total"
        )
    )


def find_booking_conflicts(stream_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return stream rows that differ from their sale's single batch row, adding its line total as `booked_total`."""
    details_expr = f"struct({', '.join(SALE_DETAILS)})"
    matched_df = filter_by_ids(batch_df, stream_df, "sale_id")
    batch_lookup = matched_df.selectExpr(
        "sale_id", f"{details_expr} AS _booked", "line_total AS booked_total"
    )
    return (
        join_lookup(stream_df, batch_lookup, ["sale_id"])
        .filter(f"{details_expr} <> _booked")
        .drop("_booked")
    )

"""Exploratory queries for inspecting tables after a refresh."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import layers
from tillhouse.jobs.replay import Layers, Replay
from tillhouse.operators import explore, gold
from tillhouse.operators.unify import deduplicate_sales_unordered
from tillhouse.plans.marts import rebuild_mart
from tillhouse.schemas import GOLD_CHANNEL, SALE_COLUMNS, SILVER_UNIFIED


def channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored channel mart to total revenue per channel for charting."""
    warehouse = Replay(spark, data_dir).with_unified()
    rebuild_mart(warehouse, GOLD_CHANNEL)
    return gold.revenue_per_channel(warehouse.read(GOLD_CHANNEL))


def latest_sales(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the most recent unified sales along with the total sale count."""
    return explore.most_recent(
        Layers(spark, data_dir).unified().select(*SALE_COLUMNS, "_source"), count
    )


def sorted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all unified sales sorted by id, with row numbers."""
    return explore.listed_by_id(
        Layers(spark, data_dir).unified().drop("_ingestion_time")
    )


def preview_rows(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Preview `count` rows of the bronze batch table with all columns."""
    return explore.preview(layers.bronze_batch(spark, data_dir), count)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the stored unified table by its qualified name, selecting a column subset that omits customer ids."""
    table_name = (
        Replay(spark, data_dir).with_unified().namespace.qualified(SILVER_UNIFIED)
    )
    return spark.sql(
        f"SELECT sale_id, sold_at, product, category, line_total, channel, _source FROM {table_name}"
    )


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate both feeds by sale id, for use cases where it does not matter which row is kept."""
    return deduplicate_sales_unordered(
        Layers(spark, data_dir).silver().drop("_ingestion_time")
    )

"""Jobs that build the seven medallion tables: end to end, by stage, or individually."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.replay import Replay
from tillhouse.operators import gold
from tillhouse.plans import refresh
from tillhouse.plans.inventory import compute_table_totals
from tillhouse.plans.marts import rebuild_mart
from tillhouse.schemas import (
    BRONZE_BATCH,
    BRONZE_STREAM,
    GOLD_CHANNEL,
    GOLD_DAILY,
    SILVER_BATCH,
    SILVER_STREAM,
    SILVER_UNIFIED,
)
from tillhouse.streaming.ingest import message_ingestion


def run_all_layers(
    spark: SparkSession, data_dir: str, clean: bool = False
) -> DataFrame:
    """Process both feeds through bronze, silver and gold, and report each table's row count and revenue."""
    replay = Replay(spark, data_dir)
    refresh.refresh_all(replay.warehouse, replay.feeds(), clean=clean)
    return compute_table_totals(replay.warehouse).drop("present")


def refresh_bronze_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first stage and return the union of both silver tables, including duplicates."""
    replay = Replay(spark, data_dir)
    refresh.refresh_first_stage(replay.warehouse, replay.feeds())
    return replay.table(SILVER_BATCH).unionByName(replay.table(SILVER_STREAM))


def refresh_unified_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the second stage on committed silver tables and return the union of both marts."""
    warehouse = Replay(spark, data_dir).with_silver()
    refresh.refresh_second_stage(warehouse)
    return gold.union_marts(warehouse.read(GOLD_DAILY), warehouse.read(GOLD_CHANNEL))


def bronze_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV export into bronze, preserving the raw values."""
    replay = Replay(spark, data_dir)
    refresh.load_export(replay.warehouse, replay.export)
    return replay.table(BRONZE_BATCH)


def bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all available messages into bronze as raw payloads with their Kafka metadata."""
    replay = Replay(spark, data_dir)
    replay.deliver()
    message_ingestion(replay.warehouse, replay.topic).drain()
    return replay.table(BRONZE_STREAM)


def silver_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export and write its valid sales to silver, normalised, typed and with line totals."""
    replay = Replay(spark, data_dir)
    refresh.load_export(replay.warehouse, replay.export)
    refresh.rebuild_silver_batch(replay.warehouse)
    return replay.table(SILVER_BATCH)


def silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all available messages, then parse the payloads and apply the same cleaning rules as for the export."""
    replay = Replay(spark, data_dir)
    replay.deliver()
    message_ingestion(replay.warehouse, replay.topic).drain()
    refresh.rebuild_silver_stream(replay.warehouse)
    return replay.table(SILVER_STREAM)


def silver_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both silver tables and deduplicate deterministically by sale id."""
    replay = Replay(spark, data_dir)
    refresh.rebuild_unified(replay.with_silver())
    return replay.table(SILVER_UNIFIED)


def gold_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish orders, units, revenue and mean line total per sale date and category."""
    warehouse = Replay(spark, data_dir).with_unified()
    rebuild_mart(warehouse, GOLD_DAILY)
    return gold.sort_by_date_desc(warehouse.read(GOLD_DAILY))


def gold_channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish orders, revenue and mean unit price per channel and category."""
    warehouse = Replay(spark, data_dir).with_unified()
    rebuild_mart(warehouse, GOLD_CHANNEL)
    return gold.sort_by_revenue_desc(warehouse.read(GOLD_CHANNEL))

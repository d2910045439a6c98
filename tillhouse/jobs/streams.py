"""Streaming jobs that replay the recording in batches, stopping and resuming between batches."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.replay import Replay
from tillhouse.operators import gold
from tillhouse.operators.reconciliation import compute_file_totals
from tillhouse.operators.unify import deduplicate_sales
from tillhouse.plans.marts import rebuild_mart
from tillhouse.plans.refresh import Feeds, refresh_all, write_unified
from tillhouse.schemas import (
    KAFKA_METADATA_COLUMNS,
    GOLD_CHANNEL,
    GOLD_DAILY,
    SALE_COLUMNS,
    SILVER_UNIFIED,
)
from tillhouse.sources.file_streams import read_amendment_stream
from tillhouse.storage.scratch import new_scratch_path
from tillhouse.streaming import (
    amendments,
    conflicts,
    dedup,
    ingest,
    sessions,
    unified,
    windows,
)
from tillhouse.streaming.job import StreamJob


def stream_silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each message once as it arrives and append it to a silver table."""
    replay = Replay(spark, data_dir)
    replay.run_in_waves(lambda: ingest.silver_ingestion(replay.warehouse, replay.topic))
    return replay.table(ingest.SILVER_MESSAGES).select(
        *KAFKA_METADATA_COLUMNS.values(), *SALE_COLUMNS, "_source"
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by sale id, regardless of how often or how late a sale is redelivered."""
    replay = Replay(spark, data_dir)
    replay.run_in_waves(lambda: dedup.lasting_dedup(replay.warehouse, replay.topic))
    return replay.table(dedup.FIRST_DELIVERIES)


def stream_bounded_dedup(
    spark: SparkSession, data_dir: str, horizon: timedelta = timedelta(days=7)
) -> DataFrame:
    """Deduplicate with bounded state. Return rows marked `passed`, or `set_aside` if they arrived too late to check."""
    replay = Replay(spark, data_dir)
    replay.run_in_waves(
        lambda: dedup.bounded_dedup(replay.warehouse, replay.topic, horizon)
    )
    return replay.table(dedup.SCREENED_SALES)


def stream_unified_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the unified table from the export and upsert each micro-batch of messages into it."""
    replay = Replay(spark, data_dir)
    write_unified(replay.warehouse, deduplicate_sales(replay.booked()))
    replay.run_in_waves(lambda: unified.sale_merging(replay.warehouse, replay.topic))
    return replay.table(SILVER_UNIFIED)


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the daily mart from the export and update only the groups affected by each micro-batch."""
    replay = Replay(spark, data_dir)
    write_unified(replay.warehouse, deduplicate_sales(replay.booked()))
    rebuild_mart(replay.warehouse, GOLD_DAILY)
    replay.run_in_waves(lambda: unified.sale_merging(replay.warehouse, replay.topic))
    return replay.table(GOLD_DAILY)


def stream_all_layers(spark: SparkSession, data_dir: str, waves: int = 2) -> DataFrame:
    """Stream messages and out-of-order amendments through all seven tables, and return the union of both marts."""
    replay = Replay(spark, data_dir)
    warehouse = replay.warehouse
    amendments_dir = new_scratch_path(spark, "amendments")
    bucket_ids = iter(range(waves))
    replay.topic.deliver(replay.recording.messages().limit(0))
    refresh_all(warehouse, Feeds(replay.export, replay.topic))

    def merge_next_amendment_batch(*_: datetime | None) -> None:
        amendments_df = replay.recording.amendments().filter(
            f"pmod(hash(change_id), {waves}) = {next(bucket_ids)}"
        )
        amendments_df.write.parquet(amendments_dir, mode="append")
        unified.create_amendment_merge_job(
            warehouse, read_amendment_stream(spark, amendments_dir)
        ).drain()

    replay.run_in_waves(
        lambda: unified.sale_merging(warehouse, replay.topic),
        waves,
        merge_next_amendment_batch,
    )
    return gold.union_marts(replay.table(GOLD_DAILY), replay.table(GOLD_CHANNEL))


def stream_channel_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and revenue per channel over one-hour event-time windows that slide every 15 minutes."""
    replay = Replay(spark, data_dir)
    replay.run_in_waves(lambda: windows.window_tracking(replay.warehouse, replay.topic))
    return replay.table(windows.CHANNEL_WINDOWS)


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's streamed purchases with a 30-minute inactivity gap."""
    replay = Replay(spark, data_dir)
    replay.run_in_waves(
        lambda: sessions.session_tracking(replay.warehouse, replay.topic)
    )
    return replay.table(sessions.CUSTOMER_SESSIONS)


def stream_booking_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each incoming message that conflicts with the sale booked in the export."""
    replay = Replay(spark, data_dir)
    conflicts.write_bookings(replay.warehouse, replay.booked())
    replay.run_in_waves(
        lambda: conflicts.create_conflict_alert_job(replay.warehouse, replay.topic)
    )
    return replay.table(conflicts.BOOKING_CONFLICTS)


def stream_amendment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the amendment and sales streams to find sales amended within 24 hours of their message time."""
    replay = Replay(spark, data_dir)
    amendments_dir = new_scratch_path(spark, "amendments")

    def deliver_amendments(start: datetime | None, end: datetime | None) -> None:
        replay.recording.amendments(start, end).write.parquet(
            amendments_dir, mode="append"
        )

    def create_matching_job() -> StreamJob:
        return amendments.create_amendment_matching_job(
            replay.warehouse, replay.topic, read_amendment_stream(spark, amendments_dir)
        )

    replay.run_in_waves(create_matching_job, also_deliver=deliver_amendments)
    return replay.table(amendments.PROMPT_AMENDMENTS)


def stream_file_ingest(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Ingest each branch file exactly once as files arrive over several runs, and return per-file totals."""
    replay = Replay(spark, data_dir)
    lines_df = replay.recording.drop_lines()
    for run in range(runs):
        replay.drops.deliver(lines_df.filter(f"pmod(hash(file_name), {runs}) = {run}"))
        ingest.create_drop_ingestion_job(replay.warehouse, replay.drops).drain()
    return compute_file_totals(replay.warehouse.read(ingest.BRONZE_DROPS))

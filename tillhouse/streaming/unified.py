"""Incrementally update the refresh's output tables between refreshes, writing only each micro-batch's changes.

Merging sales and amendments is idempotent, so retried batches need no extra tracking.
"""

from dataclasses import replace
from threading import Lock

from pyspark.sql import DataFrame

from tillhouse.plans.corrections import merge_amendments
from tillhouse.plans.marts import revise_marts
from tillhouse.plans.refresh import extend_silver_stream
from tillhouse.plans.upserts import upsert_sales
from tillhouse.schemas import CORRECTIONS, SILVER_STREAM, SILVER_UNIFIED
from tillhouse.sources.topics import Topic
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.ingest import message_ingestion
from tillhouse.streaming.job import StreamJob

# Both streams write to the unified table and the marts, so their writes must be serialized.
_WRITE_LOCK = Lock()


def sale_merging(warehouse: Warehouse, topic: Topic) -> StreamJob:
    """Create a job that loads messages through bronze and silver into the unified table and any existing marts.

    The job shares its checkpoint with the refresh, so each message is processed once, by whichever runs first.
    """
    warehouse.require(SILVER_UNIFIED)
    ingestion_job = message_ingestion(warehouse, topic)

    def process_batch(batch_df: DataFrame, load_id: int) -> None:
        ingestion_job.commit(batch_df, load_id)
        extend_silver_stream(warehouse)
        with _WRITE_LOCK:
            upsert_sales(warehouse, warehouse.read_loads(SILVER_STREAM, load_id))
            revise_marts(warehouse)

    return replace(ingestion_job, commit=process_batch)


def create_amendment_merge_job(
    warehouse: Warehouse, amendments_df: DataFrame
) -> StreamJob:
    """Create a job that merges amendments, possibly out of order, into the unified table and any existing marts."""
    warehouse.require(SILVER_UNIFIED)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with _WRITE_LOCK:
            merge_amendments(warehouse, batch_df)
            revise_marts(warehouse)

    return StreamJob(
        amendments_df,
        warehouse.folder(CORRECTIONS).progress(numbers_loads=False),
        process_batch,
    )

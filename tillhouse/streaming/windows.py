"""Aggregate sales per channel over sliding event-time windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from tillhouse.functions import money
from tillhouse.functions.times import SECONDS_PER_DAY, time_bucket
from tillhouse.operators.summaries import SUMS_COLUMN, SummarySpec
from tillhouse.sources.topics import Topic
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.days import collect_surrounding_days
from tillhouse.streaming.dedup import deduplicate_sales_stream
from tillhouse.streaming.ingest import read_sales_stream
from tillhouse.streaming.job import StreamJob
from tillhouse.suppression import exclude_erased_customers

CHANNEL_WINDOWS = "channel_windows"

_WINDOW_SUMMARY = SummarySpec(
    ("window_start", "window_end", "channel", "_day"),
    terms=lambda sign: {"revenue": money.tally(sign * col("line_total"))},
    figures=lambda sums: {
        "sale_count": sums["sales"],
        "revenue": zeroifnull(money.value(sums["revenue"])),
    },
)


def channel_windows(sales_df: DataFrame, length: str, step: str) -> DataFrame:
    """Compute the sale count and revenue per channel and window. Sales with a null `sold_at` are excluded."""
    window = col("window")
    window_cols = {
        "window_start": window["start"],
        "window_end": window["end"],
        "_day": time_bucket(window["start"], SECONDS_PER_DAY),
    }
    return _WINDOW_SUMMARY.of(
        sales_df.withColumn("window", F.window("sold_at", length, step)).withColumns(
            window_cols
        )
    )


def window_tracking(
    warehouse: Warehouse, topic: Topic, length: str = "1 hour", step: str = "15 minutes"
) -> StreamJob:
    """Create a job that maintains `channel_windows`. There is no watermark, so late sales are always counted."""
    sales_df = read_sales_stream(warehouse.spark, topic).filter("sold_at IS NOT NULL")
    stream_df = deduplicate_sales_stream(
        sales_df, "sold_at", "customer_id", "channel", "line_total"
    )
    schema = channel_windows(stream_df, length, step).schema
    warehouse.create(
        CHANNEL_WINDOWS,
        schema,
        keys=["window_start", "channel"],
        sort_by="_day",
        hidden=["_day", SUMS_COLUMN],
    )

    def process_batch(batch_df: DataFrame, load_id: int) -> None:
        new_sales_df = exclude_erased_customers(
            warehouse, materialize(batch_df, warehouse.spark)
        )
        delta_df = channel_windows(new_sales_df, length, step)
        existing_df = warehouse.read(CHANNEL_WINDOWS, with_hidden=True).filter(
            col("_day").isin(collect_surrounding_days(delta_df))
        )
        warehouse.merge(
            CHANNEL_WINDOWS, _WINDOW_SUMMARY.changes(existing_df, delta_df), load_id
        )

    return StreamJob(
        stream_df, warehouse.folder(CHANNEL_WINDOWS).progress(), process_batch
    )

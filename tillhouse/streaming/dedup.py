"""Streaming deduplication of redelivered messages.

Spark's streaming deduplication shuffles all rows for a key to one task, so each task first deduplicates locally.
"""

from collections.abc import Iterable
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.schemas import SALE_COLUMNS, SILVER_COLUMNS
from tillhouse.sources.topics import Topic
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.ingest import read_sales_stream
from tillhouse.streaming.job import StreamJob, create_append_job
from tillhouse.suppression import exclude_erased_customers

FIRST_DELIVERIES = "first_deliveries"
SCREENED_SALES = "screened_sales"
_SCREENING_CLOCK_TABLE = "screened_sales_clock"


def deduplicate_sales_stream(sales_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate streamed sales on all cleaned sale columns and select `columns`.

    The state store holds a 256-bit hash per row instead of the full row.
    """
    hash_inputs = ", ".join(
        "unix_micros(sold_at)" if name == "sold_at" else name for name in SALE_COLUMNS
    )
    hashed_df = sales_df.selectExpr(
        *columns, f"unhex(sha2(to_json(struct({hash_inputs})), 256)) AS _digest"
    )
    return _deduplicate_by_key(hashed_df, "_digest").drop("_digest")


def lasting_dedup(warehouse: Warehouse, topic: Topic) -> StreamJob:
    """Create a job that appends one row per sale ID, however late duplicates arrive. State grows with each new ID."""
    deduplicated_df = _deduplicate_by_key(
        read_sales_stream(warehouse.spark, topic), "sale_id"
    )
    return create_append_job(
        warehouse, FIRST_DELIVERIES, deduplicated_df.select(*SILVER_COLUMNS)
    )


def bounded_dedup(
    warehouse: Warehouse, topic: Topic, horizon: timedelta = timedelta(days=7)
) -> StreamJob:
    """Create a deduplication job whose state holds only the sale IDs from the last `horizon` of message time.

    Rows are appended with a `disposition`: `passed` if the ID is not in the state store, or `set_aside` if it may
    have been evicted. The latter applies when the message was sent more than `horizon` after the sale, or arrives
    behind the watermark. Only duplicates of a stored row are dropped.
    """
    spark = warehouse.spark
    horizon_micros = horizon // timedelta(milliseconds=1) * 1000
    # Sale times can be years off, so use message time, capped so producer clock skew cannot advance the watermark.
    sales_df = read_sales_stream(spark, topic).selectExpr(
        "*",
        "least(msg_time, _ingestion_time) AS _clock",
        f"coalesce(unix_micros(msg_time) - unix_micros(sold_at) > {horizon_micros}, false) AS _overdue",
    )
    deduplicated_df = (
        _pre_deduplicate(sales_df.filter("NOT _overdue"), "sale_id", greatest="_clock")
        .withWatermark("_clock", f"{horizon_micros} microseconds")
        .dropDuplicatesWithinWatermark(["sale_id"])
    )
    # Spark silently drops rows behind the watermark, so a copy of every row bypasses the stateful operator.
    stream_df = deduplicated_df.selectExpr("*", "true AS _unseen").unionByName(
        sales_df.selectExpr("*", "false AS _unseen")
    )
    columns = [name for name in sales_df.columns if name not in ("_clock", "_overdue")]
    output_exprs = [*columns, "if(_unseen, 'passed', 'set_aside') AS disposition"]
    warehouse.create(SCREENED_SALES, stream_df.selectExpr(*output_exprs).schema)

    def process_batch(batch_df: DataFrame, load_id: int) -> None:
        df = materialize(batch_df, spark)
        prev_max_micros = (
            warehouse.read(_SCREENING_CLOCK_TABLE).first().micros if load_id > 1 else 0
        )
        # This threshold matches Spark's watermark, which starts at the epoch and has millisecond precision.
        is_late = f"_overdue OR unix_micros(_clock) <= {max(prev_max_micros - horizon_micros, 0)}"
        screened_df = df.filter(f"_unseen <> ({is_late})").selectExpr(*output_exprs)
        warehouse.append(
            SCREENED_SALES, exclude_erased_customers(warehouse, screened_df), load_id
        )
        batch_max_sql = "max(unix_millis(_clock)) FILTER (WHERE NOT _overdue) * 1000"
        warehouse.replace(
            _SCREENING_CLOCK_TABLE,
            df.selectExpr(f"greatest({batch_max_sql}, {prev_max_micros}) AS micros"),
        )

    return StreamJob(
        stream_df, warehouse.folder(SCREENED_SALES).progress(), process_batch
    )


def _deduplicate_by_key(sales_df: DataFrame, key: str) -> DataFrame:
    return _pre_deduplicate(sales_df, key).dropDuplicates([key])


def _pre_deduplicate(
    sales_df: DataFrame, key: str, greatest: str | None = None
) -> DataFrame:
    """Keep one row per key in each Arrow batch. Structured Streaming has no built-in stateless equivalent.

    If `greatest` is set, keep the row with the maximum value in that column: if that row is late, so are the others.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = (
                batch.sort_by([(greatest, "descending")]) if greatest else batch
            )
            yield sorted_batch.take(
                pc.index_in(pc.unique(sorted_batch[key]), sorted_batch[key])
            )

    return sales_df.mapInArrow(deduplicate_batches, sales_df.schema)

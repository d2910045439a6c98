"""Sessionization of customer sales with support for late-arriving data.

Spark's session windows either drop late rows or emit every session in every batch, and they shuffle all of a
customer's rows to one task. Here each micro-batch is pre-aggregated into a few spans per customer, which are then
merged with the stored sessions from the surrounding days.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when, zeroifnull

from tillhouse.functions import money
from tillhouse.functions.times import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    time_bucket,
)
from tillhouse.sources.topics import Topic
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.days import collect_surrounding_days
from tillhouse.streaming.dedup import deduplicate_sales_stream
from tillhouse.streaming.ingest import read_sales_stream
from tillhouse.streaming.job import StreamJob
from tillhouse.suppression import exclude_erased_customers

CUSTOMER_SESSIONS = "customer_sessions"


def session_tracking(
    warehouse: Warehouse, topic: Topic, gap_seconds: int = 30 * SECONDS_PER_MINUTE
) -> StreamJob:
    """Create a job that maintains `customer_sessions`. Inactivity longer than `gap_seconds` ends a session."""
    sales_df = read_sales_stream(warehouse.spark, topic).filter(
        "sold_at IS NOT NULL AND customer_id <> ''"
    )
    stream_df = deduplicate_sales_stream(
        sales_df, "customer_id", "sold_at", "line_total"
    )
    layout_options = {
        "keys": ["customer_id", "session_start"],
        "sort_by": "_day",
        "hidden": ["_revenue", "_day"],
    }
    warehouse.create(
        CUSTOMER_SESSIONS,
        build_activity_spans(stream_df, gap_seconds).schema,
        **layout_options,
    )
    gap_days = math.ceil(gap_seconds / SECONDS_PER_DAY)

    def process_batch(batch_df: DataFrame, load_id: int) -> None:
        spans_df = exclude_erased_customers(
            warehouse,
            materialize(build_activity_spans(batch_df, gap_seconds), warehouse.spark),
        )
        # A span lasts up to one gap and can merge with sessions within one gap on either side.
        # A session with a non-null `_day` may extend into the next day.
        days = collect_surrounding_days(
            spans_df.withColumn("_day", time_bucket("session_start", SECONDS_PER_DAY)),
            gap_days + 1,
            2 * gap_days,
        )
        nearby_df = warehouse.read(CUSTOMER_SESSIONS, with_hidden=True).filter(
            col("_day").isin(days) | isnull("_day")
        )
        existing_df = nearby_df.join(
            spans_df.select("customer_id").distinct(), "customer_id", "left_semi"
        )
        warehouse.merge(
            CUSTOMER_SESSIONS,
            session_changes(existing_df, spans_df, gap_seconds),
            load_id,
        )

    return StreamJob(
        stream_df, warehouse.folder(CUSTOMER_SESSIONS).progress(), process_batch
    )


def build_activity_spans(sales_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate sales into one span per customer and time bucket of `gap_seconds`.

    Sales in the same bucket always share a session. The number of spans per customer is bounded by the time range,
    regardless of sales volume.
    """
    return _with_session_columns(
        sales_df.groupBy(
            "customer_id", time_bucket("sold_at", gap_seconds).alias("_slot")
        )
        .agg(
            F.min("sold_at").alias("session_start"),
            F.max("sold_at").alias("session_end"),
            count("*").alias("sale_count"),
            money.add(money.tally("line_total")).alias("_revenue"),
        )
        .drop("_slot")
    )


def session_changes(
    existing_df: DataFrame, spans_df: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the sessions that new spans start, extend or merge, plus the superseded ones flagged `_removed`."""
    window_prefix = "PARTITION BY customer_id ORDER BY session_start, _stored ROWS BETWEEN UNBOUNDED PRECEDING"
    gap_sql = f"unix_micros(session_start) - unix_micros(max(session_end) OVER ({window_prefix} AND 1 PRECEDING))"
    affected_df = (
        existing_df.withColumn("_stored", lit(True))
        .unionByName(spans_df.withColumn("_stored", lit(False)))
        .selectExpr("*", f"{gap_sql} > {gap_seconds * MICROS_PER_SECOND} AS _opens")
        .selectExpr(
            "*", f"count_if(_opens) OVER ({window_prefix} AND CURRENT ROW) AS _session"
        )
        .selectExpr(
            "*",
            "bool_and(_stored) OVER (PARTITION BY customer_id, _session) AS _unchanged",
        )
        .filter("NOT _unchanged")
    )
    # Emit each existing session twice: once as input to the merged session and once as its own delete record.
    explode_sql = "explode(if(_stored, array(NULL, session_start), array(NULL))) AS _removed_start"
    return (
        affected_df.selectExpr("*", explode_sql)
        .groupBy("customer_id", "_session", "_removed_start")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("sale_count").alias("sale_count"),
            money.add("_revenue").alias("_revenue"),
        )
        .transform(_with_session_columns)
        .selectExpr(*spans_df.columns, "_removed_start IS NOT NULL AS _removed")
    )


def _with_session_columns(sessions: DataFrame) -> DataFrame:
    """Add `revenue` and `_day`, which is the session's start day, or null if it extends beyond the next day."""
    start_day = time_bucket("session_start", SECONDS_PER_DAY)
    end_day = time_bucket("session_end", SECONDS_PER_DAY)
    revenue = zeroifnull(money.value("_revenue"))
    return sessions.withColumns(
        {"revenue": revenue, "_day": when(end_day <= start_day + 1, start_day)}
    )

"""Detect sales that are corrected or cancelled shortly after they were sent.

A stream-stream join would pair every message for a sale ID with every amendment for it, which is quadratic for hot
keys such as placeholder IDs. Instead, both streams are unioned into one timeline per ID, and an amendment's match
count is the difference between two running counts.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, timestamp_micros
from pyspark.sql.types import StructType

from tillhouse.functions.times import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    time_bucket,
)
from tillhouse.operators.changes import filter_valid_amendments
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.topics import Topic
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.days import collect_surrounding_days, expand_days
from tillhouse.streaming.ingest import read_sales_stream
from tillhouse.streaming.job import StreamJob
from tillhouse.suppression import exclude_erased_customers

PROMPT_AMENDMENTS = "prompt_amendments"
_TIMELINE_TABLE = "amendment_timeline"
_BLOCK_MICROS = 5 * SECONDS_PER_MINUTE * MICROS_PER_SECOND
_MATCH_SCHEMA = (
    "change_id bigint, sale_id string, change_type string, changed_at timestamp, message_count bigint, "
    "last_msg_time timestamp"
)


def create_amendment_matching_job(
    warehouse: Warehouse,
    topic: Topic,
    amendments_df: DataFrame,
    within_seconds: int = SECONDS_PER_DAY,
) -> StreamJob:
    """Create a job that maintains `prompt_amendments` from sales and amendments, which may arrive in either order."""
    within_micros = within_seconds * MICROS_PER_SECOND
    events_df = build_event_timeline(
        read_sales_stream(warehouse.spark, topic), amendments_df
    )
    within_days = math.ceil(within_seconds / SECONDS_PER_DAY)
    warehouse.create(
        PROMPT_AMENDMENTS, StructType.fromDDL(_MATCH_SCHEMA), keys=["change_id"]
    )
    warehouse.create(_TIMELINE_TABLE, _with_event_day(events_df).schema, sort_by="_day")

    def process_batch(batch_df: DataFrame, load_id: int) -> None:
        warehouse.tidy(_TIMELINE_TABLE)
        warehouse.append(
            _TIMELINE_TABLE,
            _with_event_day(exclude_erased_customers(warehouse, batch_df)),
            load_id,
        )
        new_events_df = warehouse.read_loads(_TIMELINE_TABLE, load_id)
        # A new event only affects amendments with the same sale ID, from its day to the end of the match window.
        affected_days = collect_surrounding_days(new_events_df, after=within_days)
        lookback_df = warehouse.read(_TIMELINE_TABLE).filter(
            col("_day").isin(expand_days(affected_days, within_days, 0))
        )
        candidates_df = lookback_df.filter(
            isnull("change_id") | col("_day").isin(affected_days)
        )
        amended_ids_df = (
            candidates_df.filter("change_id IS NOT NULL").select("sale_id").distinct()
        )
        affected_ids_df = amended_ids_df.join(
            new_events_df.select("sale_id").distinct(), "sale_id"
        )
        matches_df = prompt_amendments(
            join_lookup(candidates_df, affected_ids_df, ["sale_id"], "left_semi"),
            within_micros,
        )
        warehouse.merge(
            PROMPT_AMENDMENTS, matches_df.withColumn("_removed", lit(False)), load_id
        )

    return StreamJob(
        events_df, warehouse.folder(PROMPT_AMENDMENTS).progress(), process_batch
    )


def build_event_timeline(sales_df: DataFrame, amendments_df: DataFrame) -> DataFrame:
    """Union sales and valid amendments into events (sale_id, customer_id, micros, messages, change_id, change_type)."""
    sale_events_df = sales_df.selectExpr(
        "sale_id", "customer_id", "unix_micros(msg_time) AS micros", "1L AS messages"
    )
    amendment_events_df = filter_valid_amendments(amendments_df).selectExpr(
        "sale_id",
        "customer_id",
        "unix_micros(changed_at) AS micros",
        "0L AS messages",
        "change_id",
        "change_type",
    )
    return sale_events_df.unionByName(
        amendment_events_df, allowMissingColumns=True
    ).filter("sale_id <> ''")


def prompt_amendments(events_df: DataFrame, within_micros: int) -> DataFrame:
    """Return amendments at most `within_micros` after a message for their sale, with message count and latest time."""
    # A message yields one point. An amendment yields two: at its timestamp and just before its lookback window.
    points_sql = (
        f"array(struct(micros, 1), struct(micros - {within_micros} - 1 AS micros, -1))"
    )
    points_df = (
        _deduplicate_events(events_df)
        .selectExpr(
            "*",
            f"inline(slice({points_sql}, 1, if(change_id IS NULL, 1, 2))) AS (at, sign)",
        )
        .selectExpr(
            "*",
            f"at div {_BLOCK_MICROS} AS block",
            "if(change_id IS NULL, micros, NULL) AS last_sent",
        )
    )
    # Running counts are partitioned into short time blocks, each seeded with a row that totals the earlier blocks.
    prior_blocks_window = "PARTITION BY sale_id ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prior_totals_df = (
        points_df.groupBy("sale_id", "block")
        .agg(F.sum("messages").alias("messages"), F.max("last_sent").alias("last_sent"))
        .selectExpr(
            "sale_id",
            "block",
            f"coalesce(sum(messages) OVER ({prior_blocks_window}), 0) AS messages",
            f"max(last_sent) OVER ({prior_blocks_window}) AS last_sent",
        )
    )
    window = "PARTITION BY sale_id, block ORDER BY at NULLS FIRST"
    return (
        points_df.unionByName(prior_totals_df, allowMissingColumns=True)
        .selectExpr(
            "*",
            f"sum(messages) OVER ({window}) AS counted",
            f"max(last_sent) OVER ({window}) AS latest",
        )
        .filter("change_id IS NOT NULL")
        .groupBy(
            "change_id",
            "sale_id",
            "change_type",
            timestamp_micros("micros").alias("changed_at"),
        )
        .agg(
            expr("sum(sign * counted) AS message_count"),
            expr("timestamp_micros(max(latest)) AS last_msg_time"),
        )
        .filter("message_count > 0")
    )


def _with_event_day(events_df: DataFrame) -> DataFrame:
    return _deduplicate_events(events_df).withColumn(
        "_day", time_bucket(timestamp_micros("micros"), SECONDS_PER_DAY)
    )


def _deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Return one row per amendment, and one row of summed message counts per sale ID and timestamp."""
    return events_df.groupBy("sale_id", "micros", "change_id", "change_type").agg(
        F.sum("messages").alias("messages")
    )

"""Completeness and latency metrics for Kafka message delivery."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, isnull, shiftright, unix_micros, when

from tillhouse.functions import money
from tillhouse.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    utc_date,
)
from tillhouse.operators.ordering import with_previous_row
from tillhouse.operators.silver import clean_messages
from tillhouse.schemas import KAFKA_METADATA_COLUMNS

# Exclusive upper bounds in seconds. A delay is assigned to the first band that matches.
LATENESS_BANDS = {
    "early": 0,
    "minute": SECONDS_PER_MINUTE,
    "hour": SECONDS_PER_HOUR,
    "day": SECONDS_PER_DAY,
    "week": 7 * SECONDS_PER_DAY,
}


def compute_offset_coverage(bronze_messages: DataFrame) -> DataFrame:
    """Return the message count, offset range and number of missing offsets for each Kafka partition."""
    agg_exprs = (
        "count(*) AS message_count",
        "min(msg_offset) AS first_offset",
        "max(msg_offset) AS last_offset",
    )
    return (
        bronze_messages.withColumnsRenamed(KAFKA_METADATA_COLUMNS)
        .groupBy("topic", "msg_partition")
        .agg(*map(expr, agg_exprs))
        .selectExpr(
            "*", "last_offset - first_offset - (message_count - 1) AS missing_offsets"
        )
    )


def missing_offset_ranges(
    bronze_messages: DataFrame, block_bits: int = 13
) -> DataFrame:
    """Return each offset gap between two stored messages, with the timestamps of those messages.

    Adjacent messages are compared within blocks of `2**block_bits` offsets, so no task sorts a whole Kafka partition.
    """
    messages = bronze_messages.select(*KAFKA_METADATA_COLUMNS, "_kafka_timestamp").toDF(
        *KAFKA_METADATA_COLUMNS.values(), "msg_time"
    )
    block_keys = [
        shiftright("msg_offset", bits) for bits in (block_bits, 2 * block_bits)
    ]
    return (
        with_previous_row(
            messages,
            ["topic", "msg_partition"],
            ["msg_offset"],
            ["msg_offset", "msg_time"],
            block_keys,
        )
        .selectExpr(
            "topic",
            "msg_partition",
            "previous.msg_offset + 1 AS gap_start",
            "msg_offset - 1 AS gap_end",
            "msg_offset - previous.msg_offset - 1 AS missing_count",
            "previous.msg_time AS time_before",
            "msg_time AS time_after",
        )
        .filter("missing_count > 0")
    )


def lateness_by_day(bronze_messages: DataFrame) -> DataFrame:
    """Aggregate valid message count and revenue by arrival date and lateness band (delay since the sale)."""
    delay_micros = unix_micros("_kafka_timestamp") - unix_micros("sold_at")
    band = when(isnull("sold_at"), "unknown")
    for name, limit_seconds in LATENESS_BANDS.items():
        band = band.when(delay_micros < limit_seconds * MICROS_PER_SECOND, name)
    return (
        clean_messages(bronze_messages, keep=["_kafka_timestamp"])
        .groupBy(
            utc_date("_kafka_timestamp").alias("arrival_date"),
            band.otherwise("older").alias("band"),
        )
        .agg(
            count("*").alias("message_count"),
            money.sum_or_zero("line_total").alias("revenue"),
        )
    )

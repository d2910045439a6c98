"""Library settings read from the Spark session configuration."""

from pyspark.sql import SparkSession

from tillhouse.errors import InputError
from tillhouse.schemas import SALE_FIELDS

BROADCAST_LIMIT_KEY = "spark.tillhouse.broadcastLimitBytes"
BUCKETS = "spark.tillhouse.buckets"
FIELD_NAMES_KEY = "spark.tillhouse.fieldNames"


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(64 * 1024 * 1024)))


def get_bucket_count(spark: SparkSession) -> int:
    """Return the number of buckets to use when overwriting a table."""
    return int(spark.conf.get(BUCKETS, None) or get_shuffle_partitions(spark))


def get_field_names(spark: SparkSession) -> tuple[str, ...]:
    """Return the source field names used in the export header and JSON payloads, in `SALE_FIELDS` order."""
    names = tuple(
        name.strip()
        for name in spark.conf.get(FIELD_NAMES_KEY, ",".join(SALE_FIELDS)).split(",")
    )
    if len(names) != len(SALE_FIELDS) or len(set(names)) != len(names):
        raise InputError(
            f"{FIELD_NAMES_KEY} must give a different name to each of {', '.join(SALE_FIELDS)}"
        )
    return names


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))

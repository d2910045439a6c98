"""Streaming file sources that process every file in a folder exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillhouse.schemas import AMENDMENT_SCHEMA

BYTES_PER_BATCH = 32 * 1024**3


def create_file_stream_reader(
    spark: SparkSession, schema: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataStreamReader:
    # Copied files keep their modification time, and by default Spark skips files over a week older than the newest.
    discovery_options = {"recursiveFileLookup": True, "maxFileAge": "3650000d"}
    return spark.readStream.schema(schema).options(
        **discovery_options, maxBytesPerTrigger=bytes_per_batch
    )


def read_amendment_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream amendments from a folder of Parquet files."""
    return create_file_stream_reader(spark, AMENDMENT_SCHEMA).parquet(folder)

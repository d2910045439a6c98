"""Bronze layer: raw records with ingestion time and source metadata."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit

from tillhouse.schemas import BATCH_SOURCE, STREAM_SOURCE


def add_lineage_columns(df: DataFrame, source: str) -> DataFrame:
    """Add the ingestion timestamp and source label."""
    return df.withColumns(
        {"_ingestion_time": current_timestamp(), "_source": lit(source)}
    )


def cells_to_bronze(csv_records: DataFrame) -> DataFrame:
    """Convert raw CSV records to bronze rows without filtering or casting them."""
    return add_lineage_columns(csv_records, BATCH_SOURCE)


def messages_to_bronze(kafka_records: DataFrame) -> DataFrame:
    """Convert Kafka records to bronze rows with a string payload and Kafka metadata. Invalid UTF-8 becomes U+FFFD."""
    messages = kafka_records.selectExpr(
        "make_valid_utf8(string(value)) AS raw_payload",
        *(
            f"{column} AS _kafka_{column}"
            for column in ("topic", "partition", "offset", "timestamp")
        ),
    )
    return add_lineage_columns(messages, STREAM_SOURCE)

"""Serialisation of cleaned sales back into the producer message format."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.times import format_time
from tillhouse.schemas import SALE_FIELDS
from tillhouse.settings import get_field_names


def encode_sales(sales: DataFrame) -> DataFrame:
    """Encode each silver row as a message `value`: a single-line UTF-8 JSON object."""
    formatted_df = sales.withColumns(
        {"sold_at": format_time("sold_at"), "price": col("unit_price")}
    )
    payload_df = formatted_df.select(*SALE_FIELDS).toDF(
        *get_field_names(sales.sparkSession)
    )
    return payload_df.selectExpr("binary(to_json(struct(*))) AS value")

"""Audits of how each cleaning rule affects the data, for evaluating a rule before relying on it or changing it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    regexp_replace,
    trim,
    when,
)

from tillhouse.functions import money
from tillhouse.functions.numbers import parse_number, parse_quantity
from tillhouse.functions.text import clean_label, empty_as_null
from tillhouse.functions.times import parse_time, utc_date
from tillhouse.operators.silver import is_valid_sale, parse_cells, read_payloads
from tillhouse.schemas import SALE_FIELDS


def select_valid_raw_fields(
    bronze_cells: DataFrame, bronze_messages: DataFrame
) -> DataFrame:
    """Return the records from both feeds that pass the validity filter, with their raw text unchanged."""
    feeds = parse_cells(bronze_cells), read_payloads(bronze_messages)
    batch_df, stream_df = (
        feed.filter(is_valid_sale()).select("_source", *SALE_FIELDS) for feed in feeds
    )
    return batch_df.union(stream_df)


def audit_text_normalisation(raw_df: DataFrame) -> DataFrame:
    """List each id, product and label changed by trimming or upper-casing, with its cleaned value and record count."""
    is_label = col("field").isin("category", "channel")
    clean_value = when(is_label, clean_label("raw_value")).otherwise(trim("raw_value"))
    return (
        raw_df.unpivot(
            [],
            ["sale_id", "customer_id", "product", "category", "channel"],
            "field",
            "raw_value",
        )
        .withColumn("clean_value", clean_value)
        .filter("raw_value <> clean_value")
        .groupBy("field", "raw_value", "clean_value")
        .agg(count("*").alias("record_count"))
    )


def profile_time_formats(raw_df: DataFrame) -> DataFrame:
    """Return the record count, parseable count and date range per feed and `sold_at` format."""
    return (
        raw_df.select(
            "_source",
            _format_pattern("sold_at"),
            utc_date(parse_time("sold_at")).alias("sale_date"),
        )
        .groupBy("_source", "shape")
        .agg(
            count("*").alias("record_count"),
            count("sale_date").alias("read_count"),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
        )
    )


def profile_number_formats(bronze_cells: DataFrame) -> DataFrame:
    """Count the total, parseable and truncated values for each price and quantity format in the CSV export."""
    text = col("text")
    parsed_value = when(col("field") == "price", parse_number(text)).otherwise(
        parse_quantity(text)
    )
    return (
        bronze_cells.unpivot([], ["price", "quantity"], "field", "text")
        .groupBy("field", _format_pattern(empty_as_null(text)))
        .agg(
            count("*").alias("record_count"),
            count(parsed_value).alias("read_count"),
            count_if(parsed_value != parse_number(text)).alias("truncated_count"),
        )
    )


def audit_line_rounding(sales: DataFrame) -> DataFrame:
    """Return the sales priced in fractions of a cent, with the signed rounding error of each line total."""
    exact_total = col("unit_price").try_cast("decimal(27,18)") * col("quantity")
    rounding_error = F.round(
        col("line_total").try_cast("decimal(22,2)") - exact_total, 6
    ).cast("double")
    sub_cent_df = sales.filter(
        (money.to_cents("unit_price") / 100 != col("unit_price"))
        & isnotnull("quantity")
    )
    return sub_cent_df.select(
        "sale_id",
        "unit_price",
        "quantity",
        "line_total",
        rounding_error.alias("rounding"),
    )


def _format_pattern(text: Column | str) -> Column:
    """Derive a format pattern by replacing each run of digits with a single 9."""
    return regexp_replace(text, r"\d+", "9").alias("shape")

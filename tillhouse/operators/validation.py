"""Data quality checks for the records that lenient cleaning drops and the values it sets to null."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when

from tillhouse.functions.numbers import parse_number, parse_quantity
from tillhouse.functions.times import parse_time
from tillhouse.operators.silver import is_valid_sale, parse_cells, read_payloads
from tillhouse.schemas import KAFKA_METADATA_COLUMNS, LINEAGE_COLUMNS, SALE_FIELDS

_REJECTION_REASON = """
    CASE
        WHEN NOT readable THEN 'unreadable'
        WHEN sale_id IS NULL THEN 'missing_id'
        WHEN price IS NULL OR abs(price) = double('infinity') THEN 'missing_price'
        WHEN price <= 0 THEN 'price_not_positive'
    END AS reason
"""


def find_rejected_records(
    bronze_cells: DataFrame, bronze_messages: DataFrame, repair_prices: bool = False
) -> DataFrame:
    """Return each record rejected from silver, with its raw data (`raw_cells` or `raw_payload`) and first failed check."""
    common_columns = [*LINEAGE_COLUMNS, "sale_id", _REJECTION_REASON]
    raw_df = bronze_cells.withColumns(
        {"raw_cells": struct(*SALE_FIELDS), "readable": lit(True)}
    )
    cells = parse_cells(raw_df, repair_prices)
    messages = read_payloads(
        bronze_messages, repair_prices=repair_prices
    ).withColumnsRenamed(KAFKA_METADATA_COLUMNS)
    return (
        messages.selectExpr(
            *common_columns, *KAFKA_METADATA_COLUMNS.values(), "raw_payload"
        )
        .unionByName(
            cells.selectExpr(*common_columns, "raw_cells"), allowMissingColumns=True
        )
        .filter("reason IS NOT NULL")
    )


def split_quarantined_records(rejected_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `find_rejected_records` into CSV cells and messages for reprocessing."""
    cells = rejected_df.filter("raw_cells IS NOT NULL").select(
        "raw_cells.*", *LINEAGE_COLUMNS
    )
    return cells, rejected_df.filter("raw_cells IS NULL").select(
        "raw_payload", *KAFKA_METADATA_COLUMNS.values(), *LINEAGE_COLUMNS
    )


def find_unparseable_values(
    bronze_cells: DataFrame, bronze_messages: DataFrame
) -> DataFrame:
    """Return the raw values that are present but parse to null, with the record count for each."""
    parsed_columns = {
        "sold_at": parse_time("sold_at"),
        "price": parse_number(col("price")),
        "quantity": parse_quantity(col("quantity")),
    }
    unparseable_columns = {
        field: when(isnull(value), col(field))
        for field, value in parsed_columns.items()
    }
    cell_errors = (
        bronze_cells.filter("sale_id <> ''")
        .withColumns(unparseable_columns)
        .unpivot("_source", list(parsed_columns), "field", "bad_value")
        .filter("bad_value <> ''")
    )
    message_errors = (
        read_payloads(bronze_messages)
        .filter(is_valid_sale() & isnotnull(unparseable_columns["sold_at"]))
        .selectExpr("_source", "'sold_at' AS field", "sold_at AS bad_value")
    )
    parse_errors = cell_errors.unionByName(message_errors)
    return parse_errors.groupBy("_source", "field", "bad_value").agg(
        count("*").alias("occurrences")
    )

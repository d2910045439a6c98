"""Exclude erased customers' rows from the warehouse, even if the source feeds still contain them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import trim

from tillhouse.operators.joins import join_lookup
from tillhouse.operators.silver import parse_payload_customer_ids
from tillhouse.schemas import ERASED_CUSTOMERS
from tillhouse.storage.warehouse import Warehouse


def has_customer_data(df: DataFrame) -> bool:
    return "customer_id" in df.columns or "raw_payload" in df.columns


def exclude_erased_customers(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Filter out erased customers' rows by `customer_id`, or by the raw record's ID if that column is absent."""
    if not has_customer_data(df) or not warehouse.exists(ERASED_CUSTOMERS):
        return df
    if "customer_id" in df.columns:
        keyed_df = df.withColumn("_customer", trim("customer_id"))
    else:
        fallback_id_expr = (
            "_row.raw_cells.customer_id" if "raw_cells" in df.columns else "NULL"
        )
        parsed_df = parse_payload_customer_ids(
            df.selectExpr("struct(*) AS _row", "raw_payload")
        )
        keyed_df = parsed_df.selectExpr(
            "_row.*", f"trim(coalesce(customer_id, {fallback_id_expr})) AS _customer"
        )
    erased_ids_df = warehouse.read(ERASED_CUSTOMERS).selectExpr(
        "customer_id AS _customer"
    )
    return join_lookup(keyed_df, erased_ids_df, ["_customer"], "left_anti").select(
        df.columns
    )

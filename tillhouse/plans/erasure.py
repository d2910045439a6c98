"""Process customer data erasure requests."""

from pyspark.sql import DataFrame

from tillhouse.plans import refresh
from tillhouse.schemas import ERASED_CUSTOMERS, SILVER_UNIFIED
from tillhouse.session import map_concurrently
from tillhouse.storage.warehouse import Warehouse
from tillhouse.suppression import has_customer_data, exclude_erased_customers


def erase_customers(warehouse: Warehouse, requests: DataFrame) -> list[str]:
    """Delete all rows for each `customer_id` in `requests` from every table and suppress them in future loads.

    The second stage runs last and is rebuilt rather than filtered, because a different record or correction may now
    take precedence for a sale. The IDs are recorded first, so rerunning completes an interrupted erasure.

    Returns the warehouse's `leftovers`: orphaned directories from earlier runs that may still contain erased rows. No
    table or snapshot references them, but this job only removes what its own run wrote, so the caller must delete them.
    """
    erased_ids = requests.selectExpr("trim(customer_id) AS customer_id").filter(
        "customer_id <> ''"
    )
    if warehouse.exists(ERASED_CUSTOMERS):
        erased_ids = erased_ids.union(warehouse.read(ERASED_CUSTOMERS))

    def erase_from_table(table_name: str) -> None:
        df = warehouse.read(table_name, with_hidden=True)
        if has_customer_data(df):
            warehouse.rewrite(table_name, exclude_erased_customers(warehouse, df))

    with refresh.keeping_export_loaded(warehouse):
        warehouse.replace(ERASED_CUSTOMERS, erased_ids.distinct())
        map_concurrently(
            warehouse.spark,
            set(warehouse.stored_names()) - {SILVER_UNIFIED, ERASED_CUSTOMERS},
            erase_from_table,
        )
    # Silver was rewritten, so this does a full rebuild. Incremental mode also records lineage for the next refresh.
    refresh.refresh_second_stage(warehouse, incremental=True)

    for table_name in warehouse.stored_names():
        warehouse.purge(table_name)
    return warehouse.leftovers()

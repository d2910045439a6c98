"""Log of all merged amendments and branch records, reapplied on every refresh.

Superseded corrections are retained because they take effect if a higher-priority one is erased or rolled back. Each
row's `_merge_no` is the ID of the unified table load that merged it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.schemas import CORRECTIONS, ROLLBACKS, SILVER_UNIFIED
from tillhouse.storage.warehouse import Warehouse
from tillhouse.suppression import exclude_erased_customers


def get_next_unified_load_id(warehouse: Warehouse) -> int:
    return warehouse.folder(SILVER_UNIFIED).last_load() + 1


def log_corrections(warehouse: Warehouse, corrections: DataFrame) -> DataFrame:
    """Append corrections to the log, excluding erased customers, and return the stored rows."""
    merge_no = lit(get_next_unified_load_id(warehouse)).cast("bigint")
    warehouse.append(
        CORRECTIONS,
        exclude_erased_customers(warehouse, corrections).withColumn(
            "_merge_no", merge_no
        ),
    )
    return warehouse.read_loads(
        CORRECTIONS, warehouse.folder(CORRECTIONS).last_appended()
    )


def log_rollback(warehouse: Warehouse, restored_load_id: int) -> None:
    """Record a rollback that resets the active corrections to those in effect at `restored_load_id`."""
    load_columns_sql = f"{get_next_unified_load_id(warehouse)}L AS load_id, {restored_load_id}L AS restored_load"
    rollback_no = warehouse.folder(ROLLBACKS).last_load() + 1
    warehouse.append(
        ROLLBACKS,
        warehouse.spark.sql(
            f"SELECT {rollback_no}L AS rollback_no, {load_columns_sql}"
        ),
    )


def read_active_corrections(warehouse: Warehouse) -> DataFrame | None:
    """Return the logged corrections that have not been rolled back, or None if the log does not exist."""
    if not warehouse.exists(CORRECTIONS):
        return None
    corrections = warehouse.read(CORRECTIONS)
    cutoff_load_id = float("inf")
    rollbacks = (
        warehouse.read(ROLLBACKS).collect() if warehouse.exists(ROLLBACKS) else []
    )
    # Iterate from newest to oldest to skip any rollback that was itself rolled back.
    for _, load_id, restored_load_id in sorted(rollbacks, reverse=True):
        if load_id <= cutoff_load_id:
            corrections = corrections.filter(
                f"_merge_no <= {restored_load_id} OR _merge_no > {load_id}"
            )
            cutoff_load_id = restored_load_id
    return corrections

"""Recover sales that were quarantined only because of a malformed price."""

from pyspark.sql.functions import col

from tillhouse.operators.silver import clean_cells, clean_messages
from tillhouse.operators.validation import (
    split_quarantined_records,
    find_rejected_records,
)
from tillhouse.plans.marts import revise_marts
from tillhouse.plans.refresh import (
    has_evolved_schema,
    rebuild_silver_batch,
    rebuild_silver_stream,
)
from tillhouse.plans.upserts import upsert_sales
from tillhouse.schemas import (
    BATCH_SOURCE,
    QUARANTINE,
    REPAIRED_SALES,
    SILVER_BATCH,
    SILVER_STREAM,
    STREAM_SOURCE,
)
from tillhouse.session import map_concurrently
from tillhouse.storage.warehouse import Warehouse

_TABLE_TO_SOURCE = {SILVER_BATCH: BATCH_SOURCE, SILVER_STREAM: STREAM_SOURCE}


def replay_quarantine(warehouse: Warehouse) -> None:
    """Reprocess quarantined records with prices like `$12.50` or `12,50` into silver, unified and the marts.

    Bronze is unchanged, and subsequent refreshes repair such prices automatically. The quarantine table is updated
    last, so rerunning completes an interrupted replay and is otherwise a no-op.
    """
    batch_records, messages = split_quarantined_records(warehouse.read(QUARANTINE))
    stream_sales = clean_messages(
        messages, added_members=has_evolved_schema(warehouse), repair_prices=True
    )
    repaired = stream_sales.unionByName(
        clean_cells(batch_records, repair_prices=True), allowMissingColumns=True
    )
    if repaired.isEmpty():
        return
    is_rerun = warehouse.exists(REPAIRED_SALES)
    warehouse.replace(REPAIRED_SALES, repaired)
    repaired = warehouse.read(REPAIRED_SALES)

    def add_repaired_sales(table_name: str) -> None:
        silver_df = warehouse.read(table_name)
        source_repairs = repaired.filter(col("_source") == _TABLE_TO_SOURCE[table_name])
        warehouse.rewrite(
            table_name, silver_df.union(source_repairs.select(silver_df.columns))
        )

    if is_rerun:
        # An interrupted run may already have added these sales. Only bronze has the correct duplicate counts.
        map_concurrently(
            warehouse.spark,
            (rebuild_silver_batch, rebuild_silver_stream),
            lambda rebuild: rebuild(warehouse),
        )
    else:
        map_concurrently(warehouse.spark, _TABLE_TO_SOURCE, add_repaired_sales)
    upsert_sales(warehouse, repaired)
    revise_marts(warehouse)
    warehouse.replace(
        QUARANTINE, find_rejected_records(batch_records, messages, repair_prices=True)
    )

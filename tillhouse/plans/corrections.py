"""Apply corrections, rollbacks and backfills to stored tables between refreshes.

A merge writes only the changed sales: each new row, plus the row it replaces flagged as `_removed`. `revise_marts`
uses these change rows to update the marts incrementally without reading any other sales.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from tillhouse.operators import changes, gold
from tillhouse.operators.joins import filter_by_ids
from tillhouse.plans.correction_log import (
    read_active_corrections,
    log_corrections,
    log_rollback,
)
from tillhouse.plans.marts import PATCHED_LOAD_ID, revise_marts
from tillhouse.plans.refresh import write_unified
from tillhouse.plans.upserts import filter_corrections_for_sales, stored_sales
from tillhouse.schemas import GOLD_DAILY, SALE_HISTORY, SILVER_UNIFIED, TILL_SALES
from tillhouse.sources.csv_files import CsvFiles
from tillhouse.sources.drops import DropFolder
from tillhouse.storage.history import TableHistory
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Snapshot, Warehouse
from tillhouse.suppression import exclude_erased_customers


def merge_changes(
    warehouse: Warehouse, change_set: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Merge a materialized change set into the unified table in one commit and return (sale_id, outcome) per change.

    If `among` is given, it is searched instead of the full table and must contain every existing row that changes.
    """
    existing = (
        stored_sales(warehouse, change_set)
        if among is None
        else filter_by_ids(among, change_set, "sale_id")
    )
    upserts = change_set.filter("NOT _removed").select(*existing.columns, "_removed")
    warehouse.merge(
        SILVER_UNIFIED, existing.withColumn("_removed", lit(True)).union(upserts)
    )
    merged = warehouse.read_changes(
        SILVER_UNIFIED, warehouse.folder(SILVER_UNIFIED).last_appended()
    )
    return changes.classify_changes(merged.filter("_removed"), change_set)


def apply_corrections(warehouse: Warehouse, corrections: DataFrame) -> DataFrame:
    """Log corrections so they persist across refreshes, then merge the winning correction for each affected sale."""
    warehouse.require(SILVER_UNIFIED)
    prior_corrections = read_active_corrections(warehouse)
    candidates = log_corrections(warehouse, corrections)
    if prior_corrections is not None:
        candidates = candidates.unionByName(
            filter_corrections_for_sales(prior_corrections, candidates)
        )
    return merge_changes(
        warehouse, materialize(changes.select_winning_corrections(candidates))
    )


def merge_drops(warehouse: Warehouse, drop_folder: DropFolder) -> DataFrame:
    """Upsert sales from the branch drop files. Amendments to the same sale still take precedence."""
    return apply_corrections(
        warehouse, changes.corrections_from_drops(drop_folder.read(warehouse.spark))
    )


def merge_amendments(warehouse: Warehouse, amendments: DataFrame) -> DataFrame:
    """Update, insert or delete each sale using its latest amendment, regardless of arrival order or batching."""
    return apply_corrections(warehouse, changes.corrections_from_amendments(amendments))


def roll_back(warehouse: Warehouse, snapshot_id: int) -> None:
    """Restore a snapshot of the unified table as a new commit and update the marts.

    Later refreshes do not reapply corrections merged after the snapshot. An unknown snapshot fails without writing.
    """
    history = TableHistory(warehouse, SILVER_UNIFIED)
    restored = history.read(snapshot_id)
    log_rollback(warehouse, history.commit(snapshot_id).load_id)
    write_unified(warehouse, restored, Snapshot(operation="rollback"))
    revise_marts(warehouse)


def impute_categories(warehouse: Warehouse) -> DataFrame:
    """Fill missing categories with the product's most common one. Imputed values last only until the next refresh."""
    sales = warehouse.read(SILVER_UNIFIED)
    # Materialize once: these sales are spread across the table, so each lookup would be a full scan.
    uncategorized = materialize(changes.filter_missing_category(sales))
    return merge_changes(
        warehouse,
        materialize(changes.build_category_imputations(sales, uncategorized)),
        among=uncategorized,
    )


def rebuild_sale_history(
    warehouse: Warehouse, original_sales: DataFrame, amendments: DataFrame
) -> None:
    """Rebuild the full version history of each sale, starting from the unified sales before any amendments."""
    warehouse.replace(
        SALE_HISTORY,
        exclude_erased_customers(
            warehouse, changes.build_sale_history(original_sales, amendments)
        ),
    )


def backfill_daily_mart(
    warehouse: Warehouse, sales: DataFrame, start_date: date, end_date: date
) -> None:
    """Recompute the daily mart from unified `sales` for the inclusive date range. Other dates are unchanged."""
    if start_date > end_date:
        raise ValueError(f"the range from {start_date} to {end_date} is empty")
    start, end = (
        datetime.combine(day, time.min, UTC)
        for day in (start_date, end_date + timedelta(days=1))
    )
    recomputed = gold.DAILY_SUMMARY.of(
        gold.with_sale_date(
            sales.filter((col("sold_at") >= start) & (col("sold_at") < end))
        )
    )
    existing = warehouse.read(GOLD_DAILY, with_hidden=True)
    is_out_of_range = isnull("sale_date") | ~col("sale_date").between(
        start_date, end_date
    )
    warehouse.rewrite(
        GOLD_DAILY,
        existing.filter(is_out_of_range).union(recomputed.select(existing.columns)),
        PATCHED_LOAD_ID,
    )


def load_till_file(warehouse: Warehouse, till_file: CsvFiles) -> None:
    """Append legacy till records with a positive price. They have no key, so reloading a file creates duplicates."""
    warehouse.append(TILL_SALES, till_file.read(warehouse.spark).filter("price > 0"))

"""Upsert new records into the unified table without shuffling or rewriting unaffected sales."""

from pyspark.sql import DataFrame

from tillhouse.operators import changes
from tillhouse.operators.joins import join_lookup, filter_by_ids
from tillhouse.plans.correction_log import read_active_corrections
from tillhouse.schemas import SILVER_COLUMNS, SILVER_UNIFIED
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse


def upsert_sales(
    warehouse: Warehouse, silver_df: DataFrame, *, bulk: bool = False
) -> None:
    """Upsert stored silver rows into the unified table, unless the existing row or a correction takes precedence.

    Small streaming micro-batches find their corrections with a lookup join. With `bulk`, all correction keys are
    shuffled together with the incoming rows instead, so nothing is broadcast regardless of input size.
    """
    incoming = silver_df.select(*SILVER_COLUMNS)
    corrections = read_active_corrections(warehouse)
    if corrections is not None and bulk:
        tombstones = corrections.selectExpr(
            "sale_id", "changed_at", "change_id", "file_name", "true AS _removed"
        )
        incoming = changes.unify_with_corrections(incoming, tombstones)
    elif corrections is not None:
        corrected_ids = (
            filter_corrections_for_sales(corrections, silver_df)
            .select("sale_id")
            .distinct()
        )
        incoming = join_lookup(incoming, corrected_ids, ["sale_id"], "left_anti")
    warehouse.merge(
        SILVER_UNIFIED,
        changes.compute_survivor_changes(stored_sales(warehouse, silver_df), incoming),
    )


def reunify_affected_sales(
    warehouse: Warehouse,
    silver_df: DataFrame,
    corrections: DataFrame,
    prior_corrections: DataFrame,
) -> None:
    """Recompute, in a single merge, the sales affected by new `silver_df` rows or new `corrections`.

    `prior_corrections` are those already applied to the table. For a sale with no correction, the stored row has
    already won deduplication against all earlier records, so they do not need to be read again.
    """
    affected_ids = silver_df.select("sale_id").union(corrections.select("sale_id"))
    existing = materialize(stored_sales(warehouse, affected_ids))
    winning_corrections = changes.select_winning_corrections(
        prior_corrections.unionByName(corrections)
    ).join(affected_ids.distinct(), "sale_id", "left_semi")
    updated = changes.unify_with_corrections(
        existing.unionByName(silver_df), winning_corrections
    ).selectExpr("*", "false AS _removed")
    warehouse.merge(
        SILVER_UNIFIED, updated.union(existing.selectExpr("*", "true AS _removed"))
    )


def stored_sales(warehouse: Warehouse, keys_df: DataFrame) -> DataFrame:
    return warehouse.look_up(
        SILVER_UNIFIED, lambda df: filter_by_ids(df, keys_df, "sale_id")
    )


def filter_corrections_for_sales(
    corrections: DataFrame, keys_df: DataFrame
) -> DataFrame:
    return join_lookup(
        corrections, keys_df.select("sale_id").distinct(), ["sale_id"], "left_semi"
    )

"""Tests that versions with the same files share one scan, and that a lookup scans a merged table once."""

import pytest

from tests.support import (
    collect_multiset,
    make_df,
    physical_plan,
    sale,
    sales,
    collect_tuples,
)
from tillhouse.plans.inventory import audit_history
from tillhouse.plans.refresh import write_unified
from tillhouse.plans.upserts import stored_sales
from tillhouse.schemas import SILVER_BATCH, SILVER_UNIFIED
from tillhouse.storage.history import TableHistory
from tillhouse.storage.warehouse import Snapshot, Warehouse

# Covers null and duplicate keys, an empty merge, an update, a delete of a missing key and a reinserted key.
INITIAL_ROWS = [
    (None, 0),
    ("", 0),
    ("twice", 0),
    ("twice", 1),
    ("idle", 0),
    ("idle", 0),
    ("back", 0),
]
MERGE_BATCHES = [
    [("back", 0, True), ("new", 1, False), ("unknown", 1, True)],
    [],
    [(None, 3, False), ("twice", 3, False), ("new", 1, True), ("new", None, False)],
    [("back", 4, False), ("back", 4, False), (None, 3, True), ("", 0, True)],
]


@pytest.fixture
def warehouse(spark):
    return Warehouse.temporary(spark, keep_history=True)


def count_file_scans(df, file_format="parquet"):
    return physical_plan(df).count(f"FileScan {file_format}")


def build_merged_table(spark, warehouse, bucket_by=None):
    warehouse.replace(
        "t",
        make_df(spark, INITIAL_ROWS, "id string, value int"),
        keys=["id"],
        bucket_by=bucket_by,
    )
    for changes in MERGE_BATCHES:
        warehouse.merge(
            "t", make_df(spark, changes, "id string, value int, _removed boolean")
        )


def test_audit_scans_unchanged_table_once(spark, warehouse):
    assert collect_tuples(audit_history(warehouse)) == []
    sales_df = sales(spark, [sale(), sale(), sale(None, line_total=None)])
    warehouse.replace(SILVER_BATCH, sales_df, snapshot=Snapshot(-7))
    for snapshot_id in (3, 1):
        with warehouse.one_snapshot([SILVER_BATCH], Snapshot(snapshot_id)):
            pass
    assert (
        count_file_scans(audit_history(warehouse))
        == count_file_scans(audit_history(warehouse), "json")
        == 1
    )

    warehouse.replace(SILVER_BATCH, sales(spark, []), snapshot=Snapshot(2))
    audit_rows = sorted(
        collect_tuples(
            audit_history(warehouse),
            "version_no",
            "snapshot_id",
            "row_count",
            "revenue",
        )
    )
    assert audit_rows == [(0, -7, 3, 40), (1, 3, 3, 40), (2, 1, 3, 40), (3, 2, 0, None)]


@pytest.mark.parametrize("bucket_by", [None, "id"])
def test_read_all_matches_per_snapshot_reads_without_extra_scans(
    spark, warehouse, bucket_by
):
    build_merged_table(spark, warehouse, bucket_by)
    history = TableHistory(warehouse, "t")
    rows_by_snapshot = {
        snapshot_id: collect_multiset(history.read(snapshot_id))
        for (snapshot_id,) in collect_tuples(history.commits(), "snapshot_id")
    }
    assert collect_multiset(history.read_all()) == {
        (snapshot_id, *row): n
        for snapshot_id, rows in rows_by_snapshot.items()
        for row, n in rows.items()
    }
    assert count_file_scans(history.read_all()) == count_file_scans(warehouse.read("t"))


def test_unfiltered_lookup_matches_full_read(spark, warehouse):
    build_merged_table(spark, warehouse)
    assert collect_multiset(warehouse.look_up("t", lambda df: df)) == collect_multiset(
        warehouse.read("t")
    )


def test_merged_sales_lookup_uses_single_scan(spark, warehouse):
    write_unified(warehouse, sales(spark, [sale(key) for key in "abcd"]))
    changes_df = sales(spark, [sale("a", quantity=5), sale("b")])
    warehouse.merge(
        SILVER_UNIFIED, changes_df.selectExpr("*", "sale_id = 'b' AS _removed")
    )
    matched_df = stored_sales(
        warehouse, sales(spark, [sale(key) for key in (*"aabce", None)])
    )
    assert count_file_scans(matched_df) == 1 and "Bucketed: true" in physical_plan(
        matched_df
    )
    assert collect_multiset(matched_df, "sale_id", "quantity") == {
        ("a", 5): 1,
        ("c", 2): 1,
    }

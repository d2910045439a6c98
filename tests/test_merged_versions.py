"""Tests for merge-on-read versions of the unified table and the cost of reading them."""

from tests.support import (
    make_amendment,
    amendments,
    at,
    collect_multiset,
    physical_plan,
    sale,
    sales,
    values,
)
from tillhouse.operators.changes import (
    corrections_from_amendments,
    unify_with_corrections,
)
from tillhouse.plans import upserts
from tillhouse.plans.refresh import write_unified
from tillhouse.schemas import SALE_COLUMNS, SILVER_UNIFIED
from tillhouse.storage.history import TableHistory
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Snapshot, Warehouse


def test_new_version_contains_only_affected_sales(spark, warehouse):
    def make_corrections(*rows):
        return materialize(corrections_from_amendments(amendments(spark, rows)))

    existing_df = sales(
        spark,
        [
            sale(key)
            for key in (
                "idle",
                "beaten",
                "unbeaten",
                "amended",
                "cancelled",
                "gone",
                "back",
            )
        ],
    )
    incoming_df = sales(
        spark,
        [
            sale(key, sold_at=at(days=-1))
            for key in ("beaten", "amended", "gone", "fresh")
        ],
    )
    incoming_df = incoming_df.union(
        sales(spark, [sale("unbeaten", sold_at=at(days=1))])
    )
    cancellations = (
        make_amendment(n, at(), "DELETE", sale_id=key)
        for n, key in enumerate(["gone", "back"])
    )
    prior_corrections = make_corrections(
        *cancellations, make_amendment(2, at(), sale_id="amended", price="3")
    )
    next_day = at(days=1)
    new_corrections = make_corrections(
        make_amendment(3, next_day, "DELETE", sale_id="cancelled"),
        make_amendment(4, next_day, sale_id="back"),
    )
    write_unified(warehouse, unify_with_corrections(existing_df, prior_corrections))
    upserts.reunify_affected_sales(
        warehouse, incoming_df, new_corrections, prior_corrections
    )
    rebuilt_df = unify_with_corrections(
        existing_df.union(incoming_df), prior_corrections.union(new_corrections)
    )
    assert collect_multiset(
        warehouse.read(SILVER_UNIFIED), *SALE_COLUMNS
    ) == collect_multiset(rebuilt_df, *SALE_COLUMNS)
    assert "idle" not in values(warehouse.read_changes(SILVER_UNIFIED, 0), "sale_id")


def test_sales_lookup_does_not_sort_table(spark, warehouse, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    write_unified(warehouse, sales(spark, [sale(key) for key in "abc"]))
    matched_df = upserts.stored_sales(
        warehouse, sales(spark, [sale(key) for key in "aacd"])
    )
    assert "Sort" not in physical_plan(matched_df)
    assert sorted(values(matched_df, "sale_id")) == ["a", "c"]


def test_time_travel_read_avoids_shuffle_and_is_isolated_from_later_commits(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    warehouse = Warehouse.temporary(spark, keep_history=True)
    write_unified(warehouse, sales(spark, [sale("a"), sale("b")]))
    for quantity in (5, 6):
        with warehouse.one_snapshot([SILVER_UNIFIED], Snapshot(quantity)):
            updates_df = sales(spark, [sale("a", quantity=quantity)])
            warehouse.merge(
                SILVER_UNIFIED, updates_df.selectExpr("*", "false AS _removed")
            )
    snapshot_df = TableHistory(warehouse, SILVER_UNIFIED).read(5)
    assert "Exchange" not in physical_plan(snapshot_df)
    write_unified(warehouse, sales(spark, [sale("c")]))
    assert collect_multiset(snapshot_df, "sale_id", "quantity") == {
        ("a", 5): 1,
        ("b", 2): 1,
    }


def test_change_files_are_identified_by_directory_without_regex(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "changes"), "under_changes")
    write_unified(warehouse, sales(spark, [sale("a"), sale("b")]))
    warehouse.merge(
        SILVER_UNIFIED, sales(spark, [sale("a")]).selectExpr("*", "true AS _removed")
    )
    assert "RLIKE" not in physical_plan(warehouse.read(SILVER_UNIFIED))
    assert values(warehouse.read(SILVER_UNIFIED), "sale_id") == ["b"]
    assert values(warehouse.read_changes(SILVER_UNIFIED, 0), "sale_id") == ["a"]

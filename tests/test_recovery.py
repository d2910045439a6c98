"""Tests for merge rollback, quarantine replay and exclusion of erased customers. The invalid prices are synthetic."""

import pytest

from tests.support import (
    make_amendment,
    amendments,
    at,
    collect_multiset,
    cell,
    make_feeds,
    make_df,
    make_message,
    make_sale_record,
    collect_tuples,
    values,
)
from tillhouse.errors import InputError
from tillhouse.plans import corrections, refresh, repairs
from tillhouse.schemas import (
    ERASED_CUSTOMERS,
    GOLD_CHANNEL,
    QUARANTINE,
    SILVER_BATCH,
    SILVER_STREAM,
    SILVER_UNIFIED,
)
from tillhouse.sources.file_streams import read_amendment_stream
from tillhouse.storage.history import TableHistory
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import conflicts, windows
from tillhouse.streaming.amendments import (
    PROMPT_AMENDMENTS,
    create_amendment_matching_job,
)


def get_loads_by_table(warehouse):
    return {name: warehouse.folder(name).loads() for name in warehouse.stored_names()}


def test_rollback_persists_across_refreshes_and_is_reversible(spark, topic):
    warehouse = Warehouse.temporary(spark, keep_history=True)
    refresh.refresh_all(warehouse, make_feeds(spark, topic, [cell("a"), cell("b")]))
    corrections.merge_amendments(
        warehouse, amendments(spark, [make_amendment(1, at(), "DELETE", sale_id="a")])
    )
    original_snapshot_id, amended_snapshot_id = values(
        TableHistory(warehouse, SILVER_UNIFIED).commits(), "snapshot_id"
    )
    loads_before = get_loads_by_table(warehouse)
    with pytest.raises(InputError, match="no snapshot"):
        corrections.roll_back(warehouse, 404)
    assert get_loads_by_table(warehouse) == loads_before

    for snapshot_id, sale_ids in (
        (original_snapshot_id, ["a", "b"]),
        (amended_snapshot_id, ["b"]),
    ):
        corrections.roll_back(warehouse, snapshot_id)
        assert values(warehouse.read(GOLD_CHANNEL), "order_count") == [len(sale_ids)]
        assert sorted(values(warehouse.read(SILVER_UNIFIED), "sale_id")) == sale_ids
        assert (
            sorted(values(refresh.build_unified_sales(warehouse), "sale_id"))
            == sale_ids
        )
    operations = values(TableHistory(warehouse, SILVER_UNIFIED).commits(), "operation")
    assert operations == ["replace", "merge", "rollback", "rollback"]


def test_repaired_sales_reach_silver_exactly_once_across_crash_and_refresh(
    spark, warehouse, topic, monkeypatch
):
    export_rows = [
        cell("a", price=" $1,50 "),
        cell("a", price=" $1,50 "),
        cell("b", price="-1,5"),
        cell("c", price="$$1"),
    ]
    payloads = [
        make_sale_record("a"),
        make_sale_record("d", price="2,5"),
        make_sale_record("e", price=["2"]),
        "{",
    ]
    feeds = make_feeds(
        spark,
        topic,
        export_rows,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
    )
    refresh.refresh_all(warehouse, feeds)
    refresh.rebuild_quarantine(warehouse)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(repairs, "revise_marts", lambda _: 1 / 0)
        repairs.replay_quarantine(warehouse)
    repairs.replay_quarantine(warehouse)
    loads_after_replay = get_loads_by_table(warehouse)
    repairs.replay_quarantine(warehouse)
    assert get_loads_by_table(warehouse) == loads_after_replay

    def assert_repaired():
        assert (
            collect_tuples(warehouse.read(SILVER_BATCH), "sale_id", "unit_price")
            == [("a", 1.5)] * 2
        )
        assert sorted(values(warehouse.read(SILVER_STREAM), "sale_id")) == ["a", "d"]
        assert sorted(
            collect_tuples(warehouse.read(SILVER_UNIFIED), "sale_id", "unit_price")
        ) == [("a", 1.5), ("d", 2.5)]
        assert values(warehouse.read(GOLD_CHANNEL), "revenue") == [8]
        assert collect_multiset(warehouse.read(QUARANTINE), "reason") == {
            ("missing_price",): 3,
            ("unreadable",): 1,
        }

    assert_repaired()
    refresh.refresh_all(warehouse, feeds)
    refresh.rebuild_quarantine(warehouse)
    assert_repaired()


def test_streaming_jobs_exclude_erased_customers(spark, warehouse, topic, tmp_path):
    messages = [
        make_message(0, make_sale_record("a", customer_id="GONE")),
        make_message(1, make_sale_record("b")),
    ]
    refresh.load_export(
        warehouse,
        make_feeds(
            spark, topic, [cell(key, price="1") for key in "ab"], messages
        ).export,
    )
    refresh.rebuild_silver_batch(warehouse)
    conflicts.write_bookings(warehouse, warehouse.read(SILVER_BATCH))
    warehouse.replace(
        ERASED_CUSTOMERS, make_df(spark, [("GONE",)], "customer_id string")
    )
    amendment_rows = [
        make_amendment(1, at(), sale_id="a"),
        make_amendment(2, at(), sale_id="b", customer_id="GONE"),
    ]
    amendments(
        spark, [*amendment_rows, make_amendment(3, at(), "DELETE", sale_id="b")]
    ).write.parquet(str(tmp_path / "amendments"))

    windows.window_tracking(warehouse, topic).drain()
    conflicts.create_conflict_alert_job(warehouse, topic).drain()
    create_amendment_matching_job(
        warehouse, topic, read_amendment_stream(spark, str(tmp_path / "amendments"))
    ).drain()
    assert values(warehouse.read(windows.CHANNEL_WINDOWS), "sale_count") == [1] * 4
    assert values(warehouse.read(conflicts.BOOKING_CONFLICTS), "sale_id") == ["b"]
    assert values(warehouse.read(PROMPT_AMENDMENTS), "change_id") == [3]

"""Tests for the lifecycle of a persisted warehouse. The malformed payloads are synthetic."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_amendment,
    amendments,
    at,
    collect_multiset,
    cell,
    make_envelopes_df,
    make_feeds,
    make_df,
    make_message,
    make_sale_record,
    sale,
    sales,
    collect_tuples,
    values,
)
from tillhouse.errors import InputError, StrictValidationError
from tillhouse.operators.gold import build_daily_summary
from tillhouse.plans import marts, refresh
from tillhouse.plans.compaction import compact_messages, compute_monthly_file_stats
from tillhouse.plans.corrections import backfill_daily_mart, merge_amendments
from tillhouse.plans.erasure import erase_customers
from tillhouse.plans.inventory import compute_table_totals, get_write_modes
from tillhouse.schemas import (
    BRONZE_STREAM,
    GOLD_CHANNEL,
    GOLD_DAILY,
    LAYER_TABLES,
    QUARANTINE,
    SILVER_BATCH,
    SILVER_STREAM,
    SILVER_UNIFIED,
    STRICT_FINDINGS,
)
from tillhouse.sources.csv_files import CsvFiles
from tillhouse.streaming import sessions
from tillhouse.streaming.ingest import message_ingestion


def row_counts(warehouse):
    counts = dict(
        collect_tuples(compute_table_totals(warehouse), "table_name", "row_count")
    )
    return [counts[name] for name in LAYER_TABLES]


def ingest_test_messages(spark, warehouse, topic, *messages):
    topic.deliver(make_envelopes_df(spark, messages))
    message_ingestion(warehouse, topic).drain()


def test_empty_feeds_create_empty_layer_tables_with_properties(spark, warehouse, topic):
    assert row_counts(warehouse) == [None] * 7
    refresh.refresh_all(
        warehouse, make_feeds(spark, topic, []), strict=True, incremental=True
    )
    assert row_counts(warehouse) == [0] * 7
    assert (
        values(get_write_modes(warehouse), "property_value") == ["merge-on-read"] * 21
    )


def test_inputs_are_validated_before_tables_are_written_or_dropped(
    spark, warehouse, topic, tmp_path
):
    warehouse.replace(SILVER_BATCH, sales(spark, [sale()]))
    for clean in (False, True):
        with pytest.raises(InputError, match="no CSV files"):
            refresh.refresh_all(
                warehouse,
                refresh.Feeds(CsvFiles(str(tmp_path / "missing")), topic),
                clean=clean,
            )
    with pytest.raises(InputError, match=SILVER_STREAM):
        refresh.refresh_second_stage(warehouse)
    warehouse.replace(SILVER_STREAM, sales(spark, []).drop("quantity"))
    with pytest.raises(InputError, match="quantity"):
        refresh.refresh_second_stage(warehouse)
    assert warehouse.namespace.table_names() == [SILVER_BATCH, SILVER_STREAM]


def test_refresh_is_idempotent_and_clean_refresh_reingests_topic(
    spark, warehouse, topic
):
    feeds = make_feeds(
        spark,
        topic,
        [cell("a"), cell("a")],
        [make_message(0, make_sale_record("b")), make_message(1, "{")],
    )
    refresh.refresh_all(warehouse, feeds)
    initial_bronze_rows = collect_multiset(warehouse.read(BRONZE_STREAM))
    refresh.refresh_all(warehouse, feeds)
    assert collect_multiset(warehouse.read(BRONZE_STREAM)) == initial_bronze_rows
    assert row_counts(warehouse) == [2, 2, 2, 1, 2, 1, 1]

    refresh.refresh_all(warehouse, feeds, clean=True)
    assert not collect_multiset(warehouse.read(BRONZE_STREAM)) & initial_bronze_rows
    assert row_counts(warehouse) == [2, 2, 2, 1, 2, 1, 1]


def test_strict_refresh_leaves_silver_unchanged_on_unparseable_value(
    spark, warehouse, topic
):
    refresh.refresh_first_stage(
        warehouse, make_feeds(spark, topic, [cell(quantity="-1.5")]), strict=True
    )
    invalid_feeds = make_feeds(
        spark,
        topic,
        [cell(), cell(), cell(price="n/a")],
        [make_message(0, make_sale_record())],
    )
    with pytest.raises(StrictValidationError):
        refresh.refresh_all(warehouse, invalid_feeds, strict=True)
    assert row_counts(warehouse) == [3, 1, 1, 0, None, None, None]
    assert collect_tuples(warehouse.read(STRICT_FINDINGS)) == [
        ("BATCH_CSV", "price", "n/a", 1)
    ]


def test_incremental_silver_loads_each_message_once_across_compaction_and_schema_evolution(
    spark, warehouse, topic
):
    ingest_test_messages(
        spark, warehouse, topic, make_message(0, make_sale_record("a"))
    )
    refresh.extend_silver_stream(warehouse)
    refresh.rebuild_silver_stream(warehouse, widen=True)
    version = warehouse.folder(SILVER_STREAM).current()
    ingest_test_messages(
        spark, warehouse, topic, make_message(1, make_sale_record("b", coupon="TEN"))
    )
    refresh.extend_silver_stream(warehouse)
    refresh.extend_silver_stream(warehouse)
    assert warehouse.folder(SILVER_STREAM).current() == version

    ingest_test_messages(
        spark, warehouse, topic, make_message(2, make_sale_record("c"))
    )
    compact_messages(warehouse)
    refresh.extend_silver_stream(warehouse)
    coupons = collect_tuples(warehouse.read(SILVER_STREAM), "sale_id", "coupon")
    assert sorted(coupons) == [("a", None), ("b", "TEN"), ("c", None)]
    warehouse.replace(SILVER_BATCH, sales(spark, [sale()]))
    refresh.refresh_second_stage(warehouse)
    assert warehouse.read(SILVER_UNIFIED).count() == 4


def test_compaction_preserves_rows_and_ingestion_resumes(spark, warehouse, topic):
    rng = random.Random(6)
    for batch_index in range(3):
        march_messages = [
            make_message(batch_index * 100 + n, rng.randbytes(500).hex())
            for n in range(99)
        ]
        ingest_test_messages(
            spark,
            warehouse,
            topic,
            *march_messages,
            make_message(batch_index * 100 + 99, None, at(days=30)),
        )
    rows_before = collect_multiset(warehouse.read(BRONZE_STREAM))

    compact_messages(warehouse, target_file_bytes=128 * 1024)
    assert collect_multiset(warehouse.read(BRONZE_STREAM)) == rows_before
    monthly_stats = sorted(collect_tuples(compute_monthly_file_stats(warehouse)))
    assert monthly_stats == [
        (date(2025, 3, 1), 297, 297_000, 3),
        (date(2025, 4, 1), 3, 0, 1),
    ]

    ingest_test_messages(spark, warehouse, topic, make_message(300, make_sale_record()))
    assert sorted(values(warehouse.read(BRONZE_STREAM), "_kafka_offset")) == list(
        range(301)
    )


def test_erased_customers_are_purged_from_data_files_and_not_reingested(
    spark, warehouse, topic
):
    export_rows = [
        cell("a", customer_id=" GONE "),
        cell("b", customer_id="gone"),
        cell(customer_id="GONE", price="0"),
    ]
    payloads = [
        make_sale_record("a"),
        make_sale_record("c", customer_id="GONE"),
        make_sale_record("d", customer_id=""),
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
    sessions.session_tracking(warehouse, topic).drain()
    amendment_rows = [
        make_amendment(n, at(), sale_id=key, customer_id="GONE")
        for n, key in enumerate("ae", 2)
    ]
    amendment_rows.append(make_amendment(1, at(), sale_id="e"))
    merge_amendments(warehouse, amendments(spark, amendment_rows))

    requests_df = make_df(
        spark, [("GONE ",), ("GONE",), (None,), (" ",)], "customer_id string"
    )
    assert erase_customers(warehouse, requests_df) == []
    stored_files = Path(warehouse.root.removeprefix("file:")).rglob("*.parquet")
    tables_with_erased_id = {
        file.parts[-4]
        for file in stored_files
        if "GONE" in str(pq.read_table(file).to_pylist())
    }
    assert tables_with_erased_id == {"erased_customers"}
    assert values(warehouse.read(QUARANTINE), "reason") == ["unreadable"]
    assert values(warehouse.read(GOLD_DAILY), "order_count") == [4]

    expected_after_erasure = {("a", "BUY-1"), ("b", "gone"), ("d", ""), ("e", "BUY-1")}
    assert (
        set(collect_tuples(warehouse.read(SILVER_UNIFIED), "sale_id", "customer_id"))
        == expected_after_erasure
    )
    refresh.refresh_all(warehouse, feeds, clean=True)
    expected_after_clean_refresh = expected_after_erasure - {("e", "BUY-1")}
    assert (
        set(collect_tuples(warehouse.read(SILVER_UNIFIED), "sale_id", "customer_id"))
        == expected_after_clean_refresh
    )
    assert row_counts(warehouse)[:2] == [1, 3]


def test_mart_reads_stay_consistent_when_only_one_mart_is_rebuilt(spark, warehouse):
    def read_revenues():
        return [
            values(mart, "revenue") for mart in marts.read_marts(warehouse).values()
        ]

    refresh.write_unified(warehouse, sales(spark, [sale("a")]))
    marts.rebuild_marts(warehouse)
    refresh.write_unified(warehouse, sales(spark, [sale("a"), sale("b")]))
    marts.rebuild_mart(warehouse, GOLD_DAILY)
    assert read_revenues() == [[20], [20]]
    marts.rebuild_mart(warehouse, GOLD_CHANNEL)
    assert read_revenues() == [[40], [40]]


def test_backfill_overwrites_only_requested_date_range(spark, warehouse):
    boundary_times = [
        at(hours=-12, microseconds=-1),
        at(hours=-12),
        at(hours=36, microseconds=-1),
        at(hours=36),
        None,
    ]
    warehouse.replace(
        GOLD_DAILY,
        build_daily_summary(
            sales(spark, [sale(sold_at=t, category="OLD") for t in boundary_times])
        ),
    )
    corrected_df = sales(
        spark, [sale(sold_at=t, category="NEW") for t in boundary_times]
    )
    for _ in range(2):
        backfill_daily_mart(
            warehouse, corrected_df, date(2025, 3, 10), date(2025, 3, 11)
        )
    assert values(warehouse.read(GOLD_DAILY).orderBy("sale_date"), "category") == [
        "OLD",
        "OLD",
        "NEW",
        "NEW",
        "OLD",
    ]

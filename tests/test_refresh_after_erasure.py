"""Tests for incremental refresh after merges and customer erasure. The malformed payloads are synthetic."""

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
    values,
)
from tillhouse.plans.corrections import merge_amendments
from tillhouse.plans.erasure import erase_customers
from tillhouse.plans.refresh import ingest_feeds, refresh_all
from tillhouse.schemas import LAYER_TABLES, SILVER_UNIFIED


def erase(spark, warehouse):
    erase_customers(
        warehouse,
        make_df(spark, [("GONE ",), ("GONE",), (None,), ("",)], "customer_id string"),
    )


def collect_layer_tables(warehouse):
    return [
        collect_multiset(warehouse.read(name).drop("_ingestion_time"))
        for name in LAYER_TABLES
    ]


def test_incremental_refresh_after_erasure_avoids_overwrites_and_matches_full_refresh(
    spark, warehouse, topic
):
    export_rows = [
        cell("a", customer_id=" GONE"),
        cell("b", customer_id=None),
        cell("b", customer_id=None),
        cell(None),
    ]
    feeds = make_feeds(
        spark,
        topic,
        export_rows,
        [make_message(0, make_sale_record("c", customer_id=""))],
    )
    refresh_all(warehouse, feeds, incremental=True)
    amendment_rows = [
        make_amendment(1, at(), "DELETE", sale_id="d"),
        make_amendment(2, None, sale_id="e", price="3"),
    ]
    merge_amendments(
        warehouse,
        amendments(
            spark,
            [
                *amendment_rows,
                *amendment_rows,
                make_amendment(3, at(), sale_id="f", customer_id="GONE"),
            ],
        ),
    )
    erase(spark, warehouse)
    versions = [warehouse.folder(name).current() for name in LAYER_TABLES]

    new_payloads = [
        make_sale_record(key, sold_at="2025-03-01") for key in (*"aabcdef", None)
    ]
    new_payloads += [make_sale_record("g", customer_id="GONE"), "{", None]
    topic.deliver(
        make_envelopes_df(
            spark,
            [
                make_message(offset, payload)
                for offset, payload in enumerate(new_payloads, 1)
            ],
        )
    )
    refresh_all(warehouse, feeds, incremental=True)
    assert [warehouse.folder(name).current() for name in LAYER_TABLES] == versions
    assert sorted(values(warehouse.read(SILVER_UNIFIED), "sale_id")) == list("abcef")
    incremental_tables = collect_layer_tables(warehouse)
    refresh_all(warehouse, feeds)
    assert incremental_tables == collect_layer_tables(warehouse)


def test_incremental_refresh_detects_stale_silver_after_erasure(
    spark, warehouse, topic
):
    refresh_all(warehouse, make_feeds(spark, topic, [cell("old")]), incremental=True)
    feeds = make_feeds(spark, topic, [cell("new")])
    ingest_feeds(warehouse, feeds, incremental=True)
    erase(spark, warehouse)
    refresh_all(warehouse, feeds, incremental=True)
    assert values(warehouse.read(SILVER_UNIFIED), "sale_id") == ["new"]

"""Test that an incremental refresh writes only new data and produces the same rows as a full refresh."""

from tests.support import (
    collect_multiset,
    cell,
    cells,
    make_envelopes_df,
    make_feeds,
    make_message,
    make_sale_record,
    values,
)
from tillhouse.plans.corrections import impute_categories
from tillhouse.plans.refresh import refresh_all
from tillhouse.schemas import LAYER_TABLES, SILVER_UNIFIED


def collect_layer_tables(warehouse):
    return [
        collect_multiset(warehouse.read(name).drop("_ingestion_time"))
        for name in LAYER_TABLES
    ]


def test_new_messages_are_applied_without_overwriting_tables(spark, warehouse, topic):
    feeds = make_feeds(
        spark,
        topic,
        [cell("a")],
        [make_message(0, make_sale_record("b", category="Toys"))],
    )
    refresh_all(warehouse, feeds, incremental=True)
    versions = [warehouse.folder(name).current() for name in LAYER_TABLES]
    new_payloads = [
        make_sale_record("a", price=1.0),
        make_sale_record("b", sold_at="2025-03-01"),
        make_sale_record("c"),
    ]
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
    incremental_tables = collect_layer_tables(warehouse)
    refresh_all(warehouse, feeds)
    assert incremental_tables == collect_layer_tables(warehouse)


def test_refresh_resets_imputed_categories_and_detects_new_export_files(
    spark, warehouse, topic
):
    feeds = make_feeds(spark, topic, [cell("a"), cell("b", category=None)])
    refresh_all(warehouse, feeds, incremental=True)
    impute_categories(warehouse)
    refresh_all(warehouse, feeds, incremental=True)
    assert set(values(warehouse.read(SILVER_UNIFIED), "category")) == {"KITCHEN", None}
    cells(spark, [cell("c")]).coalesce(1).write.csv(
        feeds.export.path, mode="append", header=True
    )
    refresh_all(warehouse, feeds, incremental=True)
    assert sorted(values(warehouse.read(SILVER_UNIFIED), "sale_id")) == ["a", "b", "c"]

"""Tests that refreshes and merges use all cores and avoid repeating expensive steps. The malformed payloads are synthetic."""

import re

import pytest

from tests.support import (
    make_bronze_stream,
    cell,
    make_feeds,
    physical_plan,
    make_sale_record,
    sale,
    sales,
    collect_tuples,
)
from tillhouse.operators.silver import read_payloads
from tillhouse.plans.corrections import impute_categories
from tillhouse.plans.refresh import refresh_first_stage, write_unified
from tillhouse.schemas import SILVER_STREAM, SILVER_UNIFIED
from tillhouse.storage.scratch import materialize

MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


@pytest.mark.parametrize("own_setting", [None, "1"])
def test_message_parsing_uses_multiple_tasks_per_core_by_default(
    spark, warehouse, topic, configure, own_setting
):
    if own_setting:
        configure(MIN_PARTITIONS_CONF, own_setting)
    configure("spark.sql.files.maxPartitionBytes", "64g")
    num_cores = spark.sparkContext.defaultParallelism
    one_row_per_partition_df = spark.range(
        0, 4 * num_cores, numPartitions=4 * num_cores
    )
    topic.send(
        one_row_per_partition_df.selectExpr(
            "binary(to_json(struct(string(id) AS sale_id, 1.5 AS price))) AS value"
        )
    )
    refresh_first_stage(warehouse, make_feeds(spark, topic, [cell()]))
    silver_df = warehouse.read(SILVER_STREAM)
    assert silver_df.count() == 4 * num_cores
    num_tasks = len(silver_df.inputFiles())
    assert num_tasks == 1 if own_setting else num_tasks >= 2 * num_cores
    assert spark.conf.get(MIN_PARTITIONS_CONF, None) == own_setting


def test_only_payloads_with_type_mismatches_are_parsed_as_variants(spark):
    cases = {
        '{"price":2.5,"quantity":3,"sale_id":"a"}': (2.5, 3, "a"),
        '{"price":"$2,50","quantity":3,"sale_id":"a"}': (2.5, 3, "a"),
        '{"quantity":3.0,"price":2,"sale_id":"a"}': (2.0, None, "a"),
        '{"quantity":2147483648,"price":1e1,"sale_id":"a"}': (10.0, None, "a"),
        '{"price":1,"quantity":1,"price":[2],"quantity":"2","sale_id":"a"}': (
            None,
            None,
            "a",
        ),
        '{"price":true,"price":4,"quantity":{},"quantity":5,"sale_id":"a"}': (
            4.0,
            5,
            "a",
        ),
        '{"price":"NaN","quantity":"","sale_id":"a"}': (None, None, "a"),
        '{"price":"2","quantity":1,"sale_id":"a"}]} ': (None, None, None),
    }
    parsed_df = read_payloads(make_bronze_stream(spark, cases), repair_prices=True)
    assert {
        row[0]: row[1:]
        for row in collect_tuples(
            parsed_df, "raw_payload", "price", "quantity", "sale_id"
        )
    } == cases
    plan = physical_plan(
        read_payloads(materialize(make_bronze_stream(spark, [make_sale_record()])))
    )
    (first_pass_expr,) = re.findall(r"from_json\(.*?, concat", plan)
    assert "variant" not in first_pass_expr.lower()


def test_category_imputation_does_not_rescan_table_for_its_own_changes(
    spark, warehouse, either_join, monkeypatch
):
    rows = [
        sale("a"),
        sale("b", category=None),
        sale("c", category=""),
        sale("d", product="Kite", category=None),
    ]
    write_unified(warehouse, sales(spark, rows))
    original_merge, input_files = warehouse.merge, []

    def merge_spy(name, changes):
        input_files.extend(changes.inputFiles())
        return original_merge(name, changes)

    monkeypatch.setattr(warehouse, "merge", merge_spy)
    assert sorted(collect_tuples(impute_categories(warehouse))) == [
        ("b", "replaced"),
        ("c", "replaced"),
    ]
    assert input_files and not any(SILVER_UNIFIED in file for file in input_files)
    removed_df = warehouse.read_changes(SILVER_UNIFIED, 0).filter("_removed")
    assert dict(collect_tuples(removed_df, "sale_id", "category")) == {
        "b": None,
        "c": "",
    }
    category_by_sale = dict(
        collect_tuples(warehouse.read(SILVER_UNIFIED), "sale_id", "category")
    )
    assert category_by_sale == {
        "a": "KITCHEN",
        "b": "KITCHEN",
        "c": "KITCHEN",
        "d": None,
    }

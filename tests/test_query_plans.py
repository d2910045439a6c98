"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from pathlib import Path

import pytest

from tests.support import physical_plan, sale, sales
from tillhouse.jobs import reports
from tillhouse.jobs.replay import Layers
from tillhouse.operators import gold
from tillhouse.operators.joins import filter_by_ids
from tillhouse.operators.unify import unify_sales
from tillhouse.plans.refresh import write_unified
from tillhouse.schemas import SILVER_UNIFIED
from tillhouse.storage.scratch import materialize


@pytest.fixture(scope="module")
def silver(spark):
    return materialize(sales(spark, [sale(f"TX-{n}") for n in range(50)]))


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", physical_plan(df)))


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_cleaning_parses_valid_payloads_once_in_jvm(spark, data_dir, size):
    plan = physical_plan(Layers(spark, str(Path(data_dir).with_name(size))).silver())
    assert (
        re.findall(r"from_json\(.*?, (concat|_sale#\d+\.flawed)", plan).count("concat")
        == 1
    )
    assert (
        "Python" not in plan and "lambdafunction" not in plan and "Exchange" not in plan
    )
    assert "ReadSchema: struct<msg_value:binary>" in plan


def test_unify_shuffles_once_and_deduplicates_hot_keys_map_side(silver):
    unified_df = unify_sales(silver, silver)
    assert count_shuffles(unified_df) == 1
    assert re.search(
        r"Exchange hashpartitioning\(sale_id.*\n.*WindowGroupLimit .*Partial",
        physical_plan(unified_df),
    )


def test_mart_prunes_columns_and_shuffles_only_partial_aggregates(silver):
    plan = physical_plan(gold.build_daily_summary(silver))
    assert (
        "ReadSchema: struct<sold_at:timestamp,category:string,quantity:int,line_total:double>"
        in plan
    )
    assert (
        count_shuffles(gold.build_daily_summary(silver))
        == count_shuffles(gold.build_channel_performance(silver))
        == 1
    )
    assert "partial_sum" in plan


def test_read_and_lookup_do_not_shuffle_merged_table(warehouse, silver, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "1000")
    write_unified(warehouse, silver)
    subset_df = silver.filter("sale_id IN ('TX-41', 'TX-43')")
    warehouse.merge(SILVER_UNIFIED, subset_df.selectExpr("*", "false AS _removed"))
    merged_df = warehouse.read(SILVER_UNIFIED)
    assert count_shuffles(merged_df) == 0
    matched_df = filter_by_ids(merged_df, subset_df, "sale_id")
    assert "Bucketed: false" not in physical_plan(matched_df)
    assert (
        "GreaterThanOrEqual(sale_id,TX-41), LessThanOrEqual(sale_id,TX-43)"
        in physical_plan(matched_df)
    )


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir):
    assert re.search(
        r"row_number\(\), 10, Partial",
        physical_plan(reports.top_products(spark, data_dir)),
    )

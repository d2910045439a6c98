"""Compare sketches and samples with exact results, on recorded data and on inputs that exceed sketch capacity."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from tests.support import collect_multiset, sale, sales, collect_tuples, values
from tillhouse.analytics.estimates import (
    active_customers,
    estimate_channel_overlap,
    find_heavy_hitters,
    stratified_sample,
)
from tillhouse.jobs import estimates
from tillhouse.jobs.layers_sql import BOTH_SILVER_TABLES, SILVER_UNIFIED


def test_active_customer_estimates_are_within_tolerance(
    spark, data_dir, recorded_sales
):
    valid_sales = recorded_sales.dropna(subset=["customer_id", "sold_at"])
    customers_by_day = (
        valid_sales.groupby(valid_sales.sold_at.dt.date).customer_id.agg(list).to_dict()
    )
    estimated = collect_tuples(estimates.approx_active_customers(spark, data_dir))
    assert sorted(row[:2] for row in estimated) == sorted(
        (day, len(ids)) for day, ids in customers_by_day.items()
    )
    for day, _, *counts in estimated:
        windows = (
            [
                customers_by_day.get(day - timedelta(days=offset), [])
                for offset in range(days)
            ]
            for days in (1, 7, 28)
        )
        assert counts == pytest.approx(
            [len(set().union(*window)) for window in windows], rel=0.05, abs=2
        )


def test_channel_overlap_estimates_are_within_tolerance(
    spark, data_dir, recorded_sales
):
    customers_by_channel = (
        recorded_sales.dropna(subset=["customer_id"])
        .groupby("channel")
        .customer_id.agg(set)
        .to_dict()
    )
    estimated = sorted(
        collect_tuples(estimates.approx_channel_overlap(spark, data_dir))
    )
    assert [row[:2] for row in estimated] == list(
        combinations(sorted(customers_by_channel), 2)
    )
    for a, b, *counts in estimated:
        union_size = len(customers_by_channel[a] | customers_by_channel[b])
        intersection_size = len(customers_by_channel[a] & customers_by_channel[b])
        assert counts == pytest.approx(
            [union_size, intersection_size], abs=max(2, 0.05 * union_size)
        )


def test_distinct_counts_are_within_tolerance_beyond_sketch_capacity(spark):
    sales_df = spark.range(600_000).selectExpr(
        "if(id < 300000, 'A', 'B') AS channel",
        "string(if(id < 300000, id, id - 100000)) AS customer_id",
        "timestamp_seconds(id div 300000 * 86400) AS sold_at",
    )
    assert collect_tuples(estimate_channel_overlap(sales_df)) == [
        ("A", "B", pytest.approx(500_000, 0.03), pytest.approx(100_000, 0.1))
    ]
    assert max(collect_tuples(active_customers(sales_df)))[1:] == pytest.approx(
        (300_000, 300_000, 500_000, 500_000), 0.03
    )


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir, duck):
    line_totals_sql = f"""
        SELECT channel, category, list(line_total) FROM ({SILVER_UNIFIED}) WHERE line_total IS NOT NULL GROUP BY ALL
    """
    amounts_by_group = {
        (channel, category): amounts
        for channel, category, amounts in duck.sql(line_totals_sql).fetchall()
    }
    estimated = collect_tuples(estimates.approx_line_total_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in estimated} == {
        group: len(amounts) for group, amounts in amounts_by_group.items()
    }
    for channel, category, count, *quantiles in estimated:
        amounts = amounts_by_group[channel, category]
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert quantile in amounts
            assert (
                sum(amount < quantile for amount in amounts)
                <= (probability + 0.005) * count + 1
            )
            assert (
                sum(amount <= quantile for amount in amounts)
                >= (probability - 0.005) * count - 1
            )


def test_heavy_hitters_include_all_frequent_keys_and_exclude_rare_keys(
    spark, data_dir, duck
):
    rows = duck.sql(BOTH_SILVER_TABLES).to_arrow_table().to_pylist()
    exact_counts = Counter(
        (field, row[field])
        for row in rows
        for field in ("sale_id", "customer_id", "product")
    )
    estimated_counts = {
        (field, value): count
        for field, value, count in collect_tuples(
            estimates.approx_heavy_keys(spark, data_dir)
        )
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.003 * len(rows) and key[1] is not None
    } <= set(estimated_counts)
    for key, count in estimated_counts.items():
        assert key[1] is not None and exact_counts[key] >= 0.002 * len(rows)
        assert count == pytest.approx(exact_counts[key], abs=0.001 * len(rows))


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    sales_df = spark.range(500_000).selectExpr(
        "CASE WHEN id % 1000 < 3 THEN '' WHEN id % 1000 = 3 THEN 'light' ELSE string(id) END AS sale_id",
        "if(id % 3 = 0, NULL, string(id)) AS customer_id",
        "'限定 ' || id % 320 AS product",
    )
    expected = {("sale_id", ""): 1500} | {
        ("product", f"限定 {n}"): 1562 for n in range(320)
    }
    assert {
        row[:2]: row[2] for row in collect_tuples(find_heavy_hitters(sales_df))
    } == pytest.approx(expected, abs=500)


def test_audit_sample_has_up_to_twenty_input_rows_per_stratum(spark, data_dir, duck):
    unified_rows = set(collect_tuples(duck.sql(SILVER_UNIFIED).to_arrow_table()))
    stratum_sizes = Counter((row[8], row[4]) for row in unified_rows)
    sample_ranks = defaultdict(list)
    for *row, sample_rank, stratum_size in set(
        collect_tuples(estimates.audit_sample(spark, data_dir))
    ):
        unified_rows.remove(tuple(row))
        assert stratum_size == stratum_sizes[row[8], row[4]]
        sample_ranks[row[8], row[4]].append(sample_rank)
    assert {stratum: sorted(ranks) for stratum, ranks in sample_ranks.items()} == {
        stratum: list(range(1, min(n, 20) + 1)) for stratum, n in stratum_sizes.items()
    }


def test_stratified_sample_is_uniform_and_deterministic_per_seed(spark):
    rows = [
        sale(f"TX-{n}", channel=str(n % 100), quantity=n // 100) for n in range(10_000)
    ]
    sample_df = stratified_sample(sales(spark, rows), seed=1)
    assert collect_multiset(sample_df) == collect_multiset(
        stratified_sample(sales(spark, rows[::-1]).repartition(3), seed=1)
    )
    assert (
        collect_multiset(sample_df, "sale_id")
        & collect_multiset(stratified_sample(sales(spark, rows), seed=2), "sale_id")
    ).total() < 500
    decile_counts = Counter(
        position // 10 for position in values(sample_df, "quantity")
    )
    assert sorted(decile_counts.values()) == pytest.approx([200] * 10, abs=50)

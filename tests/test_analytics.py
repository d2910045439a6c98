import random
from collections import Counter
from datetime import date
from fractions import Fraction
from itertools import combinations

import pytest

from tests.support import (
    SILVER_SCHEMA,
    at,
    make_df,
    sale,
    sales,
    collect_tuples,
    values,
)
from tillhouse.analytics import baskets, customers, products, revenue


def make_basket_sales(spark, contents):
    rows = [
        sale(sold_at=at(seconds=n), product=product)
        for n, basket in enumerate(contents)
        for product in basket
    ]
    invalid_rows = [
        sale(product=""),
        sale(product=None),
        sale(customer_id=""),
        sale(sold_at=None),
    ]
    return sales(spark, [*rows, *rows[:20], *invalid_rows])


@pytest.fixture(scope="module")
def contents():
    rng = random.Random(8)
    catalogue = [f"p{n:02}" for n in range(40)]
    small_baskets = [rng.sample(catalogue[:9], rng.randint(1, 5)) for _ in range(80)]
    return [
        sorted(basket)
        for basket in [
            *small_baskets,
            ["x", "y"],
            ["x", "y"],
            catalogue,
            catalogue[4:25],
        ]
    ]


@pytest.mark.parametrize("large_basket", [100, 4])
def test_product_pairs_match_brute_force_counts(spark, contents, large_basket):
    item_counts = Counter(product for basket in contents for product in basket)
    pair_counts = Counter(
        pair for basket in contents for pair in combinations(basket, 2)
    )
    assert sorted(
        collect_tuples(
            baskets.bought_together(make_basket_sales(spark, contents), large_basket)
        )
    ) == [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            pytest.approx(count * len(contents) / item_counts[a] / item_counts[b]),
        )
        for (a, b), count in sorted(pair_counts.items())
        if count >= 2
    ]


def test_huge_basket_is_counted_without_generating_all_pairs(spark):
    catalogue_df = spark.range(200_000).selectExpr(
        "'BUY-0' AS customer_id",
        "timestamp_seconds(0) AS sold_at",
        "'p' || id AS product",
    )
    sales_df = (
        make_basket_sales(spark, [["p1", "p2", "rare"]])
        .select(catalogue_df.columns)
        .union(catalogue_df)
    )
    assert collect_tuples(baskets.bought_together(sales_df)) == [
        ("p1", "p2", 2, 2, 2, 1)
    ]


@pytest.mark.parametrize(
    ("min_share", "needed"), [(Fraction(0), 3), (Fraction(1, 12), 7)]
)
@pytest.mark.parametrize("large_basket", [2, 100])
def test_frequent_itemsets_match_brute_force_counts(
    spark, contents, min_share, needed, large_basket
):
    filtered_baskets = [
        [product for product in basket if product < "p09"] for basket in contents
    ]
    itemset_counts = Counter(
        itemset
        for basket in filtered_baskets
        for size in range(2, 10)
        for itemset in combinations(basket, size)
    )
    assert sorted(
        collect_tuples(
            baskets.find_frequent_itemsets(
                make_basket_sales(spark, contents), 3, min_share, large_basket
            )
        )
    ) == [
        (list(itemset), len(itemset), count, count / len(contents))
        for itemset, count in sorted(itemset_counts.items())
        if count >= needed
    ]


def test_subtotals_distinguish_null_groups_from_totals(spark):
    rows = [
        sale(),
        sale(channel=None),
        sale(channel=None, customer_id="", quantity=None, line_total=None),
    ]
    cube_df = (
        revenue.subtotals(sales(spark, rows))
        .filter("total_level IN (5, 7)")
        .drop("sale_month", "category")
    )
    assert set(collect_tuples(cube_df)) == {
        (5, "WEB", 1, 1, 2, 20),
        (5, None, 2, 1, 2, 20),
        (7, None, 3, 1, 4, 40),
    }
    assert revenue.subtotals(sales(spark, [])).isEmpty()


def test_trend_windows_use_date_ranges_not_row_offsets(spark):
    daily_revenue = [
        (date(2025, 2, 24), 5.0),
        (date(2025, 2, 25), None),
        (date(2025, 3, 3), 0.1),
        (date(2025, 3, 4), 0.2),
    ]
    rows = [(*day, None) for day in [*daily_revenue, (None, 9.0)]]
    mart_df = make_df(spark, rows, "sale_date date, revenue double, category string")
    assert collect_tuples(
        revenue.with_trends(mart_df).orderBy("sale_date").drop("sale_date", "category")
    ) == [
        (5, 5, 5, None),
        (0, 5, 5, None),
        (0.1, 0.1, 0.1, 0.02),
        (0.2, 0.3, 0.3, None),
    ]


def test_superseded_sale_restates_old_and_new_dates(spark):
    def make_streamed_sale(sale_id, sold_day, sent_day):
        return sale(
            sale_id,
            sold_at=at(days=sold_day),
            _source="STREAMING_KAFKA",
            _kafka_timestamp=at(days=sent_day),
        )

    messages = [
        make_streamed_sale("moved", 1, 5),
        make_streamed_sale("moved", 0, 6),
        make_streamed_sale("moved", 0, 11),
        make_streamed_sale("booked", -1, 6),
    ]
    messages += [
        make_streamed_sale("not yet published", 5, 6),
        make_streamed_sale("uncommitted", 0, 99),
    ]
    stream_df = make_df(spark, messages, f"{SILVER_SCHEMA}, _kafka_timestamp timestamp")
    restated_df = revenue.find_restated_days(
        sales(spark, [sale("booked")]), stream_df, [at(days=d) for d in (5, 10, 15)]
    )
    assert sorted(collect_tuples(restated_df)) == [
        (1, date(2025, 3, 10), 1, 2, 20, 40),
        (1, date(2025, 3, 11), 1, 0, 20, 0),
    ]


def test_tied_customers_get_equal_rfm_scores(spark):
    amounts = [-1.0, None, 5.0, 5.0, 5.0, 9.0]
    rows = [
        sale(customer_id=f"c{n}", sold_at=at(days=-n), line_total=amount)
        for n, amount in enumerate(amounts)
    ]
    ignored_rows = [
        sale(customer_id=""),
        sale(sold_at=None),
        sale(sold_at=at(hours=12)),
    ]
    scores_df = customers.compute_rfm_scores(
        sales(spark, rows + ignored_rows), date(2025, 3, 11)
    ).orderBy("customer_id")
    columns = zip(
        *collect_tuples(
            scores_df,
            "recency_days",
            "recency_score",
            "frequency_score",
            "revenue_score",
        ),
        strict=True,
    )
    assert list(columns) == [
        (1, 2, 3, 4, 5, 6),
        (5, 4, 3, 2, 1, 1),
        (1,) * 6,
        (1, 1, 2, 2, 2, 5),
    ]


def test_channel_transitions_order_distinct_visits_by_time_then_channel(spark):
    visits = [(0, "B"), (0, "A"), (0, "A"), (1, ""), (500, "B"), (900, "A")]
    rows = [
        sale(sold_at=at(hours=hours), channel=channel) for hours, channel in visits
    ] + [sale(customer_id="once")]
    transitions = sorted(collect_tuples(customers.channel_moves(sales(spark, rows))))
    assert transitions == [
        ("A", "B", 1, 1, 1),
        ("B", "A", 1, 1, 0.5),
        ("B", "B", 1, 1, 0.5),
    ]


def test_identity_resolution_requires_complete_match_keys(spark):
    linked_rows = [
        sale(sale_id, customer_id=customer_id)
        for sale_id, customer_id in ("1c", "1b", "2b", "2d", "2a", "2a")
    ]
    missing_keys = [
        {"sale_id": ""},
        {"product": ""},
        {"product": None},
        {"sold_at": None},
    ]
    unlinked_rows = [
        sale(customer_id=customer_id, **overrides)
        for overrides in missing_keys
        for customer_id in "xy"
    ] + [sale("1", customer_id="")]
    groups = sorted(
        collect_tuples(
            customers.resolve_customer_identities(
                sales(spark, linked_rows + unlinked_rows)
            )
        )
    )
    assert groups == [
        *((customer_id, "a", 4) for customer_id in "abcd"),
        ("x", "x", 1),
        ("y", "y", 1),
    ]


def test_abc_class_thresholds_are_inclusive(spark):
    revenue_by_product = {
        "a": 80.0,
        "b": 15.0,
        "d": 2.5,
        "c": 2.5,
        "loss": -3.0,
        "free": None,
        "": 9.0,
    }
    sales_df = sales(
        spark,
        [
            sale(product=product, line_total=amount)
            for product, amount in revenue_by_product.items()
        ],
    )
    assert sorted(collect_tuples(products.abc_classes(sales_df))) == [
        ("a", 1, 80, 0.8, "A"),
        ("b", 2, 15, 0.95, "B"),
        ("c", 3, 2.5, 0.975, "C"),
        ("d", 4, 2.5, 1, "C"),
    ]
    assert values(products.best_sellers(sales_df, 5).orderBy("place"), "product") == [
        "a",
        "b",
        "c",
        "d",
        "free",
    ]


def test_price_outliers_use_lower_median(spark, either_join):
    prices_by_product = {
        "even": [2.49, 2.5, 10.0, 11.0, 40.0, 40.01],
        "rare": [1.0, 1.0, 1.0, 99.0],
    }
    rows = [
        sale(product=product, unit_price=price)
        for product, prices in prices_by_product.items()
        for price in prices
    ]
    outliers_df = products.unusual_prices(sales(spark, rows)).drop("sale_id")
    assert sorted(collect_tuples(outliers_df)) == [
        ("even", 2.49, 10, "low"),
        ("even", 40.01, 10, "high"),
    ]


def test_pair_generation_distributes_huge_basket_across_partitions(spark):
    items_df = make_df(
        spark,
        [("guest", str(number)) for number in range(3000)],
        "basket string, product string",
    )
    pairs_df = baskets.generate_pairs_by_block(items_df, ["basket"], block_size=100)
    partition_sizes = [
        count
        for _, count in collect_tuples(
            pairs_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    assert (
        sum(partition_sizes) == 3000 * 2999 // 2
        and max(partition_sizes) < sum(partition_sizes) / 5
    )

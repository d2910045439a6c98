"""Tests for the models on held-out months of recorded data, against simple baselines, and on degenerate inputs."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest

from tests.support import (
    at,
    collect_multiset,
    make_df,
    sale,
    sales,
    collect_tuples,
    values,
)
from tillhouse.jobs import learning
from tillhouse.models.categories import predict_categories
from tillhouse.models.elasticity import estimate_elasticity_by_category
from tillhouse.models.forecast import forecast_orders
from tillhouse.models.recommendations import recommend
from tillhouse.models.repeat_purchase import predict_repeat_purchases
from tillhouse.models.segments import segment_customers


def split_train_test(recorded_sales, *required_columns):
    valid_sales = recorded_sales.dropna(subset=list(required_columns))
    return (
        valid_sales[valid_sales.sold_at < "2025-06-01"],
        valid_sales[valid_sales.sold_at.between("2025-06-01", "2025-07-01", "left")],
    )


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    customers = learning.customer_segments(spark, data_dir).toArrow().to_pandas()
    features = np.log1p(
        customers[["recency_days", "order_count", "revenue"]].clip(lower=0)
    )
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(customers.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        distances[customers.index, customers.segment].sum()
        <= 0.35 * (points.to_numpy() ** 2).sum()
    )
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95


def test_identical_customers_share_a_segment(spark):
    sales_df = sales(
        spark, [sale(customer_id=customer, line_total=-1.0) for customer in "abc"]
    )
    assert values(segment_customers(sales_df, date(2025, 7, 1)), "segment") == [0, 0, 0]


def test_customer_with_infinite_revenue_is_assigned_a_segment(spark):
    sales_df = sales(spark, [sale(), sale(customer_id="absurd", line_total=math.inf)])
    assert sorted(values(segment_customers(sales_df, date(2025, 7, 1)), "segment")) == [
        0,
        1,
    ]


def test_recommendations_exclude_purchased_products_and_beat_popularity_baseline(
    spark, data_dir, recorded_sales
):
    training, holdout = split_train_test(recorded_sales, "customer_id", "product")
    purchases = training.groupby("customer_id")["product"].agg(set).to_dict()
    holdout_purchases = set(zip(holdout.customer_id, holdout["product"], strict=True))
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, p)
        for customer, purchased in purchases.items()
        for p in islice((p for p in popular_products if p not in purchased), 10)
    }

    rows = collect_tuples(learning.product_recommendations(spark, data_dir))
    recommended = {(customer, product) for customer, _, product in rows}
    assert sorted(row[:2] for row in rows) == [
        (customer, rank) for customer in sorted(purchases) for rank in range(1, 11)
    ]
    assert len(recommended) == len(rows) and all(
        p in buyer_counts and p not in purchases[customer]
        for customer, p in recommended
    )
    assert len(recommended & holdout_purchases) > 1.1 * len(
        baseline & holdout_purchases
    )


def test_recommendations_do_not_depend_on_row_order(spark):
    rng = random.Random(10)
    purchases = [
        (str(rng.randrange(200)), str(rng.randrange(60)), at(hours=hour))
        for hour in range(1500)
    ]
    rows = [
        sale(customer_id=customer, product=product, sold_at=sold_at)
        for customer, product, sold_at in purchases
    ]
    assert collect_multiset(recommend(sales(spark, rows))) == collect_multiset(
        recommend(sales(spark, rows[::-1]).repartition(3))
    )


def test_recommends_all_unpurchased_products_when_catalog_is_small(spark):
    purchases = {"has all": "abc", "has two": "aab", "has one": "c"}
    sales_df = sales(
        spark,
        [
            sale(customer_id=customer, product=product)
            for customer, purchased in purchases.items()
            for product in purchased
        ],
    )
    recommended = collect_tuples(recommend(sales_df), "customer_id", "product")
    assert sorted(recommended) == [("has one", "a"), ("has one", "b"), ("has two", "c")]


def test_categories_are_predicted_for_seen_and_unseen_products(
    spark, data_dir, recorded_sales
):
    training, _ = split_train_test(recorded_sales, "product", "category")
    predicted = learning.category_classifier(spark, data_dir).toArrow().to_pandas()
    holdout = recorded_sales.dropna(subset="product").drop(training.index)
    assert sorted(predicted.sale_id) == sorted(holdout.sale_id.fillna(""))
    labelled = predicted[predicted.category.fillna("") != ""]
    is_correct = labelled.category == labelled.predicted_category
    assert is_correct.mean() >= 0.9
    assert is_correct[~labelled["product"].isin(training["product"])].mean() >= 0.6


def test_category_prediction_uses_discriminative_tokens_case_insensitively(spark):
    category_by_product = {
        "Red Maß": "KITCHEN",
        "Blue Maß": "KITCHEN",
        "Red Hose": "GARDEN",
        "Old Hose": "GARDEN",
        "Rake": "GARDEN",
    }
    training_df = sales(
        spark,
        [
            sale(product=name, category=category)
            for name, category in category_by_product.items()
        ],
    )
    test_df = sales(
        spark, [sale(product=name) for name in ("OLD MASS", "blue hose", "???")]
    )
    expected = {"OLD MASS": "KITCHEN", "blue hose": "GARDEN", "???": "GARDEN"}
    assert (
        dict(
            collect_tuples(
                predict_categories(training_df, test_df),
                "product",
                "predicted_category",
            )
        )
        == expected
    )
    assert (
        values(predict_categories(training_df.limit(0), test_df), "predicted_category")
        == [None] * 3
    )


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, recorded_sales):
    order_counts = Counter(
        zip(recorded_sales.category, recorded_sales.sold_at.dt.date, strict=True)
    )
    forecast_error = baseline_error = 0
    for category, day, actual, forecast in collect_tuples(
        learning.daily_order_forecast(spark, data_dir)
    ):
        assert actual == order_counts[category, day] and 0 <= forecast < math.inf
        forecast_error += abs(forecast - actual)
        baseline_error += abs(
            order_counts[category, day - timedelta(days=7 if day.day < 24 else 14)]
            - actual
        )
    assert 0 < forecast_error < baseline_error


def test_forecast_fits_trend_and_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    def expected_orders(day):
        return (1000 + day) * (2 if day % 7 == 5 else 1)

    start = date(2025, 1, 1)
    counts = {day: expected_orders(day) for day in range(140)} | {
        135: 9000,
        -1: 10**6,
        141: 10**6,
    }
    rows = [
        ("BUSY", start + timedelta(days=day), count) for day, count in counts.items()
    ]
    rows += [
        ("TOO NEW", start + timedelta(days=141), 5),
        ("", start, 5),
        (None, start, 5),
        ("BUSY", None, 5),
    ]
    mart_df = make_df(
        spark, rows, "category string, sale_date date, order_count bigint"
    )
    forecast_df = forecast_orders(mart_df, start, start + timedelta(days=139)).orderBy(
        "sale_date"
    )
    assert values(forecast_df, "forecast_orders") == pytest.approx(
        [expected_orders(day) for day in range(140, 154)], rel=0.01
    )
    assert values(forecast_df, "actual_orders") == [0, 10**6, *[0] * 12]


def test_repeat_purchase_model_has_auc_comparable_to_recency_baseline_and_is_calibrated(
    spark, data_dir, recorded_sales
):
    training, holdout = split_train_test(recorded_sales, "customer_id")
    predictions = (
        learning.repeat_purchase_model(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("customer_id")
        .sort_index()
    )
    last_sale = training.groupby("customer_id").sold_at.max()
    assert list(predictions.index) == list(last_sale.index)
    assert list(predictions.bought_again) == list(
        predictions.index.isin(holdout.customer_id)
    )

    def roc_auc(scores):
        positives = predictions.bought_again.sum()
        negatives = (~predictions.bought_again).sum()
        return (
            scores.rank()[predictions.bought_again].sum()
            - positives * (positives + 1) / 2
        ) / (positives * negatives)

    assert roc_auc(predictions.buy_probability) >= roc_auc(last_sale) - 0.03
    assert predictions.buy_probability.mean() == pytest.approx(
        predictions.bought_again.mean(), abs=0.1
    )


def test_repeat_purchase_probability_is_half_without_training_data_regardless_of_outcome(
    spark,
):
    sales_df = sales(
        spark,
        [
            sale(customer_id="back"),
            sale(customer_id="back", sold_at=at(days=1)),
            sale(),
        ],
    )
    assert sorted(
        collect_tuples(predict_repeat_purchases(sales_df, date(2025, 3, 11)))
    ) == [("BUY-1", False, 0.5), ("back", True, 0.5)]


def test_elasticity_is_estimated_within_products(spark):
    demand = [
        ("Mug", 1.0, 16),
        ("Mug", 2.0, 4),
        ("Pot", 100.0, 900),
        ("Pot", 300.0, 100),
        ("Pot", 200.0, 0),
    ]
    rows = [
        sale(product=product, unit_price=price, quantity=quantity)
        for product, price, quantity in demand
    ]
    fixed_price_rows = [
        sale(category="FIXED", product="Rake", unit_price=0.1, quantity=quantity)
        for quantity in (1, 2, 3)
    ]
    elasticity_df = estimate_elasticity_by_category(
        sales(spark, rows + fixed_price_rows)
    )
    assert sorted(collect_tuples(elasticity_df)) == [
        ("FIXED", 3, 1, None),
        ("KITCHEN", 4, 2, -2),
    ]

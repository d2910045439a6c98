"""Tests for selecting unpurchased products from a ranking, for short and long purchase histories."""

import random
import re

from tests.support import at, collect_multiset, physical_plan, sale, sales
from tillhouse.models import recommendations


def test_truncated_rankings_avoid_candidate_shuffle_and_match_full_rankings(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(3)
    purchases = [
        (str(rng.randrange(40)), str(rng.randrange(22)), at(hours=hour))
        for hour in range(600)
    ]
    sales_df = sales(
        spark,
        [
            sale(customer_id=customer, product=product, sold_at=sold_at)
            for customer, product, sold_at in purchases
        ],
    )
    recommended_df = recommendations.recommend(sales_df, clusters=3)
    assert not re.search(
        r"hashpartitioning\(customer_id#\d+, product", physical_plan(recommended_df)
    )
    monkeypatch.setattr(recommendations, "_FEW_PRODUCTS", 9)
    assert collect_multiset(recommended_df) == collect_multiset(
        recommendations.recommend(sales_df, clusters=3)
    )

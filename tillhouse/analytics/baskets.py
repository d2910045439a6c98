"""Market basket analysis. A basket is the set of distinct products that a customer bought at the same timestamp."""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, expr, least, sort_array

from tillhouse.operators.joins import LookupTable, join_lookup
from tillhouse.settings import get_shuffle_partitions
from tillhouse.storage.scratch import materialize


def get_basket_items(sales: DataFrame) -> DataFrame:
    valid_df = sales.filter(
        "customer_id <> '' AND product <> '' AND sold_at IS NOT NULL"
    )
    return valid_df.selectExpr(
        "concat(unix_micros(sold_at), ' ', customer_id) AS basket", "product"
    ).distinct()


def bought_together(sales: DataFrame, large_basket: int = 100) -> DataFrame:
    """Return every product pair that co-occurs in at least two baskets, with its lift.

    The result is exact for any `large_basket`. It only sets the size above which a basket is split into blocks
    instead of being collected into a single array.
    """
    items_df = materialize(get_basket_items(sales))
    sizes_df = items_df.groupBy("basket").agg(count("*").alias("size"))
    total_baskets, max_basket_size = sizes_df.selectExpr(
        "count(*)", "coalesce(max(size), 0)"
    ).first()
    if max_basket_size <= large_basket:
        pairs_df = _count_pairs(_generate_small_basket_pairs(items_df))
    else:
        sized_df = join_lookup(
            items_df, sizes_df.filter(f"size > {large_basket}"), ["basket"], "left"
        )
        pairs_df = _count_pairs_with_large_baskets(
            sized_df.filter("size IS NULL"),
            sized_df.filter("size IS NOT NULL"),
            large_basket,
        )

    basket_count_lookup = LookupTable(
        items_df.groupBy("product").agg(count("*").alias("baskets")), ["product"]
    )
    return _join_product_lookup(
        pairs_df.filter("pair_baskets >= 2"), basket_count_lookup, "baskets"
    ).selectExpr(
        "product_a",
        "product_b",
        "pair_baskets",
        "baskets_a",
        "baskets_b",
        f"pair_baskets * double({total_baskets}) / baskets_a / baskets_b AS lift",
    )


def find_frequent_itemsets(
    sales: DataFrame,
    min_baskets: int = 3,
    min_share: Fraction = Fraction(1, 10_000),
    large_basket: int = 100,
) -> DataFrame:
    """Return itemsets of two or more products found in at least `min_baskets` baskets and `min_share` of all baskets.

    Uses Apriori: each pass extends the itemsets by one product, in product order. Candidates are generated within
    each basket from two frequent itemsets that differ only in their last product. Groups of more than `large_basket`
    such itemsets are paired in blocks across multiple tasks; this threshold does not affect the result.
    """
    items_df = materialize(get_basket_items(sales))
    total_baskets = items_df.select("basket").distinct().count()
    min_support_count = max(min_baskets, math.ceil(min_share * total_baskets))

    itemsets_by_level: list[DataFrame] = []
    candidates_df = items_df.selectExpr(
        "basket", "cast(array() AS array<string>) AS prefix", "product"
    )
    while True:
        counts_df = candidates_df.groupBy("prefix", "product").agg(
            count("*").alias("basket_count")
        )
        frequent_itemsets = LookupTable(
            counts_df.filter(f"basket_count >= {min_support_count}"),
            ["prefix", "product"],
        )
        itemsets_by_level.append(frequent_itemsets.table)
        # A frequent itemset of size n + 1 requires n + 1 frequent subsets of size n, so stop if there are fewer.
        if frequent_itemsets.row_count <= len(itemsets_by_level):
            break
        pruned_df = materialize(frequent_itemsets.join(candidates_df, "left_semi"))
        candidates_df = generate_pairs_by_block(
            pruned_df, ["basket", "prefix"], large_basket
        ).selectExpr(
            "basket",
            "array_append(prefix, product_a) AS prefix",
            "product_b AS product",
        )
    return (
        reduce(DataFrame.union, itemsets_by_level)
        .filter("size(prefix) > 0")
        .selectExpr(
            "array_append(prefix, product) AS products",
            "size(prefix) + 1 AS set_size",
            "basket_count",
            f"try_divide(basket_count, {total_baskets}) AS support",
        )
    )


def generate_pairs_by_block(
    items_df: DataFrame, group_cols: Sequence[str], block_size: int
) -> DataFrame:
    """Return all (product_a, product_b) pairs per group, processing each pair of hash blocks separately to limit skew."""
    large_groups_df = (
        items_df.groupBy(*group_cols)
        .agg(expr(f"ceil(count(*) / {block_size}) AS blocks"))
        .filter("blocks > 1")
    )
    block_pairs_df = (
        join_lookup(items_df, large_groups_df, group_cols, "left")
        .fillna(1, "blocks")
        .selectExpr(
            "*",
            "pmod(xxhash64(product), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS partner",
        )
        .selectExpr(
            *group_cols,
            "product",
            "block",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
        # Set the partition count explicitly: AQE would size partitions by the small input, not the exploded pairs.
        .repartition(
            get_shuffle_partitions(items_df.sparkSession), *group_cols, "low", "high"
        )
        .groupBy(*group_cols, "low", "high")
        .agg(expr("sort_array(collect_list(struct(product, block))) AS products"))
    )
    pairs_df = _explode_ordered_pairs(block_pairs_df).filter(
        "low = high OR product_a.block <> product_b.block"
    )
    return pairs_df.selectExpr(
        *group_cols, "product_a.product AS product_a", "product_b.product AS product_b"
    )


def _explode_ordered_pairs(product_lists_df: DataFrame) -> DataFrame:
    """Explode each sorted `products` array into one row per (product_a, product_b) pair."""
    exploded_df = product_lists_df.selectExpr(
        "*", "posexplode(products) AS (position, product_a)"
    )
    return exploded_df.selectExpr(
        "*", "explode(slice(products, position + 2, size(products))) AS product_b"
    )


def _count_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy("product_a", "product_b").agg(
        count("*").alias("pair_baskets")
    )


def _generate_small_basket_pairs(items_df: DataFrame) -> DataFrame:
    product_lists_df = items_df.groupBy("basket").agg(
        sort_array(collect_list("product")).alias("products")
    )
    return _explode_ordered_pairs(product_lists_df).select("product_a", "product_b")


def _count_pairs_with_large_baskets(
    small_items_df: DataFrame, large_items_df: DataFrame, block_size: int
) -> DataFrame:
    """Return exact counts for all pairs in two or more baskets, avoiding the pair explosion of a single huge basket.

    Each product in `large_items_df` is excluded from its largest basket during pair generation. A pair then loses
    at most one co-occurrence, in the smaller of its two products' largest baskets. Every pair that shares two or
    more baskets is therefore still generated, and one lookup join adds back the missing co-occurrence.
    """
    large_items_df = materialize(large_items_df)
    largest_basket_lookup = LookupTable(
        large_items_df.groupBy("product").agg(
            expr("max(struct(size, basket)) AS largest")
        ),
        ["product"],
    )
    pruned_items_df = (
        largest_basket_lookup.join(large_items_df)
        .filter("basket <> largest.basket")
        .select("basket", "product")
    )
    large_pairs_df = generate_pairs_by_block(
        pruned_items_df, ["basket"], block_size
    ).drop("basket")
    partial_counts_df = _count_pairs(
        _generate_small_basket_pairs(small_items_df).union(large_pairs_df)
    )

    pairs_with_excluded_basket_df = (
        _join_product_lookup(
            materialize(partial_counts_df), largest_basket_lookup, "largest"
        )
        .withColumn("sat_out", least("largest_a", "largest_b"))
        .selectExpr(
            "*",
            "sat_out.basket",
            "if(largest_a <=> sat_out, product_b, product_a) AS product",
        )
    )
    membership_df = large_items_df.selectExpr("basket", "product", "1 AS shared")
    return join_lookup(
        pairs_with_excluded_basket_df, membership_df, ["basket", "product"], "left"
    ).selectExpr(
        "product_a", "product_b", "pair_baskets + coalesce(shared, 0) AS pair_baskets"
    )


def _join_product_lookup(
    pairs_df: DataFrame, product_lookup: LookupTable, value_col: str
) -> DataFrame:
    """Left join the lookup on both products of each pair, adding `<value_col>_a` and `<value_col>_b`."""
    for side in "ab":
        joined_df = product_lookup.join(
            pairs_df.withColumn("product", col(f"product_{side}")), "left"
        )
        pairs_df = joined_df.drop("product").withColumnRenamed(
            value_col, f"{value_col}_{side}"
        )
    return pairs_df

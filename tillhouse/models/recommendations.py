"""Cluster-based product recommendations.

Customers are clustered on low-dimensional embeddings of their purchases. Products are scored by a blend of cluster
and global popularity, with the blend weight tuned on a holdout set of the most recent purchases. No pairwise customer
or product similarities are computed, so the cost is linear in the number of purchases.
"""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, expr

from tillhouse.functions.times import SECONDS_PER_DAY, time_bucket
from tillhouse.models.clustering import assign_clusters
from tillhouse.operators.joins import LookupTable, join_lookup
from tillhouse.operators.ordering import with_running_totals, top_n_per_key
from tillhouse.storage.scratch import materialize

_EMBEDDING_COLUMNS = [f"taste_{axis}" for axis in range(12)]
_POWER_ITERATIONS = 3
# Below roughly this many buyers, a product's embedding is mostly noise.
_SMOOTHING_BUYER_COUNT = 20
_HOLDOUT_FRACTION = 0.1
_CLUSTER_WEIGHTS = [tenths / 10 for tenths in range(10)]
_RANKS_PER_TASK = 10_000
_PURCHASES_PER_BLOCK = 1_000_000
# Maximum number of products per customer to collect into a single array.
_FEW_PRODUCTS = 200


def recommend(
    sales: DataFrame, count: int = 10, clusters: int = 16, seed: int = 0
) -> DataFrame:
    """Return the top `count` unpurchased products for each customer with a dated sale, ranked by `place`."""
    purchases = _build_purchases(sales)
    assignments = _cluster_customers(purchases.filter("NOT held_back"), clusters, seed)
    # Customers with only holdout purchases go into an extra cold-start cluster.
    product_counts = purchases.groupBy("customer_id").agg(
        F.count("*").alias("products")
    )
    customers = LookupTable(
        product_counts.join(assignments, "customer_id", "left").fillna(
            {"cluster": clusters}
        ),
        ["customer_id"],
    )
    rankings = _rank_products(customers.join(purchases), clusters + 1)

    # For a customer with n purchased products, the top n + `count` ranks always contain enough unpurchased ones.
    heavy_buyers = LookupTable(
        customers.table.filter(f"products > {_FEW_PRODUCTS}"), ["customer_id"]
    )
    light_buyer_recs = _recommend_from_top_ranks(
        customers.table, heavy_buyers.join(purchases, "left_anti"), rankings, count
    )
    if not heavy_buyers.row_count:
        return light_buyer_recs
    return light_buyer_recs.union(
        _recommend_from_full_rankings(
            heavy_buyers.table,
            heavy_buyers.join(purchases, "left_semi"),
            rankings,
            count,
        )
    )


def _recommend_from_top_ranks(
    customers: DataFrame, purchases: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Recommend for customers with few products. Only the top ranks are needed, so candidates are not shuffled."""
    top_ranks = rankings.filter(f"rank <= {_FEW_PRODUCTS + count}")
    cluster_products = top_ranks.groupBy("cluster").agg(
        expr("sort_array(collect_list(struct(rank, product))).product AS best")
    )
    customer_products = purchases.groupBy("customer_id").agg(
        collect_list("product").alias("owned")
    )
    unpurchased_expr = (
        f"slice(array_except(slice(best, 1, size(owned) + {count}), owned), 1, {count})"
    )
    return (
        join_lookup(
            customer_products.join(customers, "customer_id"),
            cluster_products,
            ["cluster"],
        )
        .selectExpr(
            "customer_id", f"posexplode({unpurchased_expr}) AS (position, product)"
        )
        .selectExpr("customer_id", "position + 1 AS place", "product")
    )


def _recommend_from_full_rankings(
    customers: DataFrame, purchases: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Recommend for customers with any number of products. Skewed keys like the guest account span several tasks."""
    max_rank_expr = f"products + {count}"
    ranks = (
        customers.selectExpr(
            "*", f"explode(sequence(1, {max_rank_expr}, {_RANKS_PER_TASK})) AS start"
        )
        .repartition("customer_id", "start")
        .selectExpr(
            "*",
            f"explode(sequence(start, least(start + {_RANKS_PER_TASK - 1}, {max_rank_expr}))) AS rank",
        )
        .select("customer_id", "cluster", "rank")
    )
    candidates = join_lookup(ranks, rankings, ["cluster", "rank"])
    unpurchased = candidates.join(purchases, ["customer_id", "product"], "left_anti")
    return top_n_per_key(unpurchased, ["customer_id"], ["rank"], count, "place").select(
        "customer_id", "place", "product"
    )


def _build_purchases(sales: DataFrame) -> DataFrame:
    """Return (customer_id, product, held_back), flagging pairs first purchased in the most recent days as holdout."""
    purchases = materialize(
        sales.filter("customer_id <> '' AND product <> '' AND sold_at IS NOT NULL")
        .groupBy("customer_id", "product")
        .agg(F.min(time_bucket("sold_at", SECONDS_PER_DAY)).alias("day"))
    )
    daily_counts = dict(sorted(purchases.groupBy("day").count().collect()))
    min_train_size = (1 - _HOLDOUT_FRACTION) * sum(daily_counts.values())
    cumulative_counts = zip(
        daily_counts, accumulate(daily_counts.values()), strict=True
    )
    last_train_day = next(
        (
            day
            for day, running_total in cumulative_counts
            if running_total >= min_train_size
        ),
        0,
    )
    return purchases.selectExpr(
        "customer_id", "product", f"day > {last_train_day} AS held_back"
    )


def _cluster_customers(purchases: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Return (customer_id, cluster) using power iteration on the customer-product graph.

    Product embeddings are initialised randomly. Each iteration sets customer embeddings to the mean of their
    products and product embeddings to the mean of their buyers, so customers with similar purchases quickly
    converge. Very rare and very popular products are down-weighted.
    """
    customer_counts = materialize(purchases.groupBy("customer_id").count())
    buyer_count, purchase_count = customer_counts.selectExpr(
        "count(*)", "nvl(sum(count), 0)"
    ).first()
    num_blocks = max(
        purchase_count // _PURCHASES_PER_BLOCK + 1,
        purchases.sparkSession.sparkContext.defaultParallelism,
    )
    # Partition by customer, salting skewed customers by product to spread their purchases across all blocks.
    skew_flagged = join_lookup(
        purchases,
        customer_counts.filter(f"count > {_PURCHASES_PER_BLOCK // 100}"),
        ["customer_id"],
        "left",
    )
    block_id = expr(
        f"pmod(hash(customer_id, if(count IS NULL, NULL, product)), {num_blocks}) AS block"
    )
    partitioned = skew_flagged.select("customer_id", "product", block_id).filter(
        "customer_id IS NOT NULL AND product IS NOT NULL"
    )
    partitioned = partitioned.filter("block IS NOT NULL").repartitionById(
        num_blocks, "block"
    )

    def join_to_purchases(
        embeddings: DataFrame, key: str, weight_expr: str
    ) -> DataFrame:
        """Join embeddings to purchases, shuffling only the embeddings, once to each block that needs them."""
        replicated = embeddings.selectExpr(
            key,
            *_EMBEDDING_COLUMNS,
            f"{weight_expr} AS weight",
            "explode(blocks) AS block",
        )
        return partitioned.join(
            replicated.repartitionById(num_blocks, "block").hint("shuffle_hash"),
            ["block", key],
        )

    random_init_exprs = (
        f"xxhash64(product, '{axis}', {seed}) / 1e19 AS {axis}"
        for axis in _EMBEDDING_COLUMNS
    )
    embedded_purchases = partitioned.selectExpr(
        "block", "customer_id", "1 AS weight", *random_init_exprs
    )
    for _ in range(_POWER_ITERATIONS):
        product_embeddings = _average_embeddings(
            join_to_purchases(
                _average_embeddings(embedded_purchases, "customer_id"),
                "customer_id",
                "1",
            ),
            "product",
        )
        embedded_purchases = join_to_purchases(
            product_embeddings,
            "product",
            f"total / (total + {_SMOOTHING_BUYER_COUNT}) * log1p({buyer_count} / total)",
        )

    # Mean-centre and L2-normalise: direction captures preference, while magnitude mostly reflects having few purchases.
    customer_embeddings = materialize(
        _average_embeddings(embedded_purchases, "customer_id").select(
            "customer_id", *_EMBEDDING_COLUMNS
        )
    )
    centroid = customer_embeddings.selectExpr(
        *(f"coalesce(avg({axis}), 0)" for axis in _EMBEDDING_COLUMNS)
    ).first()
    centred_exprs = [
        f"({axis} - double({mean!r}))"
        for axis, mean in zip(_EMBEDDING_COLUMNS, centroid, strict=True)
    ]
    with_norm = customer_embeddings.selectExpr(
        "*",
        f"sqrt({' + '.join(f'{x} * {x}' for x in centred_exprs)}) + 1e-12 AS distance",
    )
    unit_vector = [expr(f"{component} / distance") for component in centred_exprs]
    clustered = assign_clusters(
        with_norm, "customer_id", unit_vector, clusters, "cluster", seed, passes=10
    )
    return clustered.select("customer_id", "cluster")


def _average_embeddings(embedded_purchases: DataFrame, key: str) -> DataFrame:
    """Return each key's weighted mean embedding, its `total` weight, and the `blocks` containing its purchases."""
    weighted_sums = (
        expr(f"sum(weight * {axis}) AS {axis}") for axis in _EMBEDDING_COLUMNS
    )
    means = (
        expr(f"sum({axis}) / sum(weight) AS {axis}") for axis in _EMBEDDING_COLUMNS
    )
    block_sums = embedded_purchases.groupBy("block", key).agg(
        F.sum("weight").alias("weight"), *weighted_sums
    )
    return block_sums.groupBy(key).agg(
        F.sum("weight").alias("total"), collect_list("block").alias("blocks"), *means
    )


def _rank_products(purchases: DataFrame, clusters: int) -> DataFrame:
    """Return (cluster, rank, product), ranking all products in each cluster by descending purchase probability."""
    cluster_counts_sql = ", ".join(
        f"struct(count_if(cluster = {cluster}) AS buyers, count_if(cluster = {cluster} AND NOT held_back) AS early)"
        for cluster in range(clusters)
    )
    counts = materialize(
        purchases.groupBy("product")
        .agg(
            *map(
                expr,
                (
                    "count(*) all_buyers",
                    "count_if(NOT held_back) all_early",
                    f"array({cluster_counts_sql}) split",
                ),
            )
        )
        .selectExpr("*", "posexplode(split) AS (cluster, counted)")
        .select("cluster", "product", "all_buyers", "all_early", "counted.*")
    )
    cluster_totals = sorted(counts.groupBy("cluster").sum("buyers", "early").collect())

    def build_probability_expr(count_column: str, cluster_weight: float) -> str:
        """Build a SQL expression blending a product's share of its cluster's purchases with its global share."""
        denominators = [
            max(row[f"sum({count_column})"], 1) for row in cluster_totals
        ] or [1]
        cluster_share = (
            f"{count_column} / array({', '.join(map(str, denominators))})[cluster]"
        )
        return f"{cluster_weight}d * {cluster_share} + {1 - cluster_weight}d * all_{count_column} / {sum(denominators)}"

    log_likelihood_exprs = (
        f"coalesce(sum((buyers - early) * ln({build_probability_expr('early', w)})), 0)"
        for w in _CLUSTER_WEIGHTS
    )
    log_likelihoods = dict(
        zip(
            _CLUSTER_WEIGHTS,
            counts.filter("all_early > 0").selectExpr(*log_likelihood_exprs).first(),
            strict=True,
        )
    )
    scores = counts.selectExpr(
        "cluster",
        "product",
        "1 AS ranks",
        f"{build_probability_expr('buyers', max(log_likelihoods, key=log_likelihoods.get))} score",
    )
    ranked = with_running_totals(
        scores, ["cluster"], [desc("score"), "product"], ["ranks"]
    )
    return ranked.selectExpr("cluster", "running_ranks AS rank", "product")

"""Approximate nearest neighbour search by cosine similarity, using a hierarchical k-means tree with calibrated recall.

Only the tree is trained on a sample. Every vector is assigned to a leaf, each query probes its most promising
leaves, and the two sides are compared within each leaf in blocks of bounded size.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tillhouse.errors import InputError
from tillhouse.llm.kmeans_tree import KMeansTree, build_kmeans_tree
from tillhouse.llm.numbering import seeded_fraction
from tillhouse.llm.steps import ColumnBatch, map_groups, map_slices, settle
from tillhouse.operators.ordering import first_per_key, top_n_per_key

_VECTOR_SCHEMA = "vec_id long, embedding array<double>"
_MATCH_SCHEMA = "query_id long, vec_id long, score double, leaf long"
# Matrix products can round differently between rows, so they only select candidates, within this tolerance.
_ROUNDING_TOLERANCE = 1e-9
_LEAF_SIZE_FACTOR = 4
_MIN_SAMPLES_PER_LEAF = 8


@dataclass(frozen=True)
class VectorIndex:
    """A k-means `tree`, the materialised `vectors` (vec_id, embedding, leaf) and per-node row counts (`leaf_rows`)."""

    tree: KMeansTree
    vectors: DataFrame
    leaf_rows: np.ndarray


def build_index(
    embeddings: DataFrame, branching: int = 16, sample_rows: int = 32_768, seed: int = 0
) -> VectorIndex:
    """Index all valid (vec_id, embedding) rows, using a tree trained on at most `sample_rows` of them.

    A row is dropped if its id or vector is null, or if the vector is zero, has a null or non-finite component, or
    does not have the most common dimension. Rows are deduplicated by id, keeping the smallest vector. Other columns
    are ignored. Leaf size and leaf count both grow with the square root of the row count, as long as the sample is
    large enough to separate the leaves.
    """
    valid_vectors = _filter_valid_vectors(embeddings)
    dimension_counts = valid_vectors.groupBy(size("embedding").alias("size")).count()
    dimension, row_count = dimension_counts.orderBy(desc("count"), "size").first() or (
        1,
        0,
    )
    vectors = valid_vectors.filter(size("embedding") == dimension)

    sample = _to_unit_vectors(
        _sample_vectors(vectors, row_count, sample_rows, seed)["embedding"], dimension
    )
    leaf_fraction = _LEAF_SIZE_FACTOR / sqrt(max(row_count, 1))
    tree = build_kmeans_tree(
        sample, max(leaf_fraction * len(sample), _MIN_SAMPLES_PER_LEAF), branching, seed
    )
    tree_broadcast = embeddings.sparkSession.sparkContext.broadcast(astuple(tree))

    def assign_leaves(batch: pa.RecordBatch) -> ColumnBatch:
        leaves = KMeansTree(*tree_broadcast.value).leaves_of(
            _to_unit_vectors(batch["embedding"], dimension)
        )
        return {
            "vec_id": batch["vec_id"],
            "embedding": batch["embedding"],
            "leaf": leaves,
        }

    indexed = settle(
        map_slices(
            _deduplicate_by_id(vectors),
            "embedding",
            assign_leaves,
            f"{_VECTOR_SCHEMA}, leaf long",
        )
    )
    return VectorIndex(tree, indexed, _count_by_leaf(indexed, tree))


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.95,
    block_rows: int = 2048,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's `k` approximate nearest neighbours, excluding its own id.

    Queries are (vec_id, embedding) rows, validated as in `build_index`. The score is the double-precision cosine
    similarity, with ties broken by the smaller vec_id. If there are fewer than `k` candidates, all are returned.
    """
    if k < 1 or not 0 < recall <= 1:
        raise InputError(
            "ask for at least one neighbour, and for a recall above 0 and at most 1"
        )
    queries = settle(
        _deduplicate_by_id(
            _filter_valid_vectors(queries).filter(
                size("embedding") == index.tree.dimension
            )
        )
    )
    query_leaves = _assign_query_leaves(
        index, queries, calibrate_leaf_count(index, queries, k, recall), k + 1
    )

    def count_blocks(rows_by_leaf: np.ndarray) -> Column:
        return lit(-(-rows_by_leaf // block_rows))[col("leaf")]

    def search_tile(tile: pa.Table) -> ColumnBatch:
        is_query = tile["is_query"].to_numpy()
        return _exact_top_k(tile.filter(is_query), tile.filter(~is_query), k)

    # To handle skew, split leaves with many vectors or queries into blocks and compare every pair across the two sides.
    num_row_blocks = count_blocks(index.leaf_rows)
    num_query_blocks = count_blocks(_count_by_leaf(query_leaves, index.tree))
    index_rows = _assign_hash_block(
        index.vectors.withColumn("is_query", lit(False)), "row_block", num_row_blocks
    )
    query_rows = _assign_hash_block(
        query_leaves.withColumn("is_query", lit(True)), "query_block", num_query_blocks
    )
    tiles = _replicate_across_blocks(
        index_rows, "query_block", num_query_blocks
    ).unionByName(_replicate_across_blocks(query_rows, "row_block", num_row_blocks))
    matches = map_groups(
        tiles, ["leaf", "row_block", "query_block"], search_tile, _MATCH_SCHEMA
    )
    return _rank_matches(matches, k).select("query_id", "rank", "vec_id", "score")


def calibrate_leaf_count(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_size: int = 256,
) -> int:
    """Return the minimum number of leaves to probe per query to reach the target `recall`.

    Recall is measured on at most `sample_size` valid queries, against ground truth from a full scan of the index.
    """
    sample = _sample_vectors(queries, queries.count(), sample_size, seed=1)
    sample_broadcast = queries.sparkSession.sparkContext.broadcast(sample)

    def search_batch(batch: pa.RecordBatch) -> ColumnBatch:
        return _exact_top_k(sample_broadcast.value, batch, k)

    ground_truth = _rank_matches(
        map_slices(index.vectors, "embedding", search_batch, _MATCH_SCHEMA), k
    ).collect()

    leaf_ranks_by_query = {}
    for query_id, query_vector in zip(
        sample["vec_id"].to_pylist(),
        _to_unit_vectors(sample["embedding"], index.tree.dimension),
    ):
        non_empty_leaves = (
            leaf for leaf in index.tree.best_bins(query_vector) if index.leaf_rows[leaf]
        )
        leaf_ranks_by_query[query_id] = {
            leaf: rank for rank, leaf in enumerate(non_empty_leaves, 1)
        }
    hits_by_rank = np.bincount(
        [leaf_ranks_by_query[match.query_id][match.leaf] for match in ground_truth],
        minlength=2,
    )
    leaf_count = 1
    while hits_by_rank[: leaf_count + 1].sum() < recall * len(ground_truth):
        leaf_count += 1
    return leaf_count


def _assign_query_leaves(
    index: VectorIndex, queries: DataFrame, leaf_count: int, min_rows: int
) -> DataFrame:
    """Return (vec_id, embedding, leaf) for each query's top `leaf_count` leaves, adding more to cover `min_rows`."""
    index_broadcast = queries.sparkSession.sparkContext.broadcast(
        (astuple(index.tree), index.leaf_rows)
    )

    def assign_leaves(batch: pa.RecordBatch) -> ColumnBatch:
        tree_fields, leaf_rows = index_broadcast.value
        tree = KMeansTree(*tree_fields)

        def select_leaves(query_vector: np.ndarray) -> Iterator[int]:
            rows_seen = 0
            for rank, leaf in enumerate(
                (leaf for leaf in tree.best_bins(query_vector) if leaf_rows[leaf]), 1
            ):
                yield leaf
                rows_seen += leaf_rows[leaf]
                if rank >= leaf_count and rows_seen >= min_rows:
                    return

        leaves = [
            list(select_leaves(query_vector))
            for query_vector in _to_unit_vectors(batch["embedding"], tree.dimension)
        ]
        return {
            "vec_id": batch["vec_id"],
            "embedding": batch["embedding"],
            "leaves": leaves,
        }

    assigned = map_slices(
        queries,
        "embedding",
        assign_leaves,
        f"{_VECTOR_SCHEMA}, leaves array<long>",
        size=1 << 16,
    )
    return settle(assigned).select(
        "vec_id", "embedding", explode("leaves").alias("leaf")
    )


def _assign_hash_block(
    vectors: DataFrame, block_col: str, num_blocks: Column
) -> DataFrame:
    return vectors.withColumn(block_col, pmod(xxhash64("vec_id"), num_blocks))


def _replicate_across_blocks(
    vectors: DataFrame, block_col: str, num_blocks: Column
) -> DataFrame:
    return vectors.filter(num_blocks > 0).withColumn(
        block_col, explode(sequence(lit(0), num_blocks - 1))
    )


def _exact_top_k(
    queries: pa.Table, rows: pa.Table | pa.RecordBatch, k: int
) -> ColumnBatch:
    """Return each query's exact `k` nearest neighbours among `rows`."""
    ids = rows["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    dimension = len(rows["embedding"][0]) if len(rows) else len(queries["embedding"][0])
    vectors = _to_unit_vectors(rows["embedding"], dimension)
    query_vectors = _to_unit_vectors(queries["embedding"], dimension)
    matches = {"query_id": [], "row": [], "score": []}
    for query_id, query_vector, approx_scores in zip(
        query_ids.tolist(), query_vectors, query_vectors @ vectors.T
    ):
        approx_scores[ids == query_id] = -np.inf
        threshold = (
            np.partition(approx_scores, -k)[-k] if len(approx_scores) > k else -1
        )
        candidates = np.flatnonzero(approx_scores >= threshold - _ROUNDING_TOLERANCE)
        scores = (vectors[candidates] * query_vector).sum(axis=1)
        top_k = np.lexsort([ids[candidates], -scores])[:k]
        matches["query_id"] += [query_id] * len(top_k)
        matches["row"] += candidates[top_k].tolist()
        matches["score"] += scores[top_k].tolist()
    row_indices = np.array(matches.pop("row"), np.int64)
    return matches | {
        "vec_id": ids[row_indices],
        "leaf": rows["leaf"].to_numpy()[row_indices],
    }


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_n_per_key(matches, ["query_id"], [desc("score"), "vec_id"], k, "rank")


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    typed = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    is_finite = "forall(embedding, part -> abs(part) < double('Infinity'))"
    return typed.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, part -> part <> 0)"
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return first_per_key(vectors, ["vec_id"], ["embedding"])


def _sample_vectors(
    vectors: DataFrame, row_count: int, limit: int, seed: int
) -> pa.Table:
    """Collect a deterministic sample of at most `limit` rows. `row_count` is the approximate size of the input."""
    randomised = vectors.withColumn("draw", seeded_fraction(seed, "vec_id"))
    return (
        randomised.filter(col("draw") * row_count < ceil(1.5 * limit))
        .orderBy("draw", "vec_id")
        .limit(limit)
        .toArrow()
    )


def _count_by_leaf(df: DataFrame, tree: KMeansTree) -> np.ndarray:
    counts = np.zeros(len(tree.centres), np.int64)
    for leaf, count in df.groupBy("leaf").count().collect():
        counts[leaf] = count
    return counts


def _to_unit_vectors(
    embeddings: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    matrix = pc.list_flatten(embeddings).to_numpy().reshape(-1, dimension)
    # Rescale by a power of two first: this is exact, and prevents overflow when squaring extreme components.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))

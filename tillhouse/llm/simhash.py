"""SimHash fingerprints (Charikar, 2002) and near-duplicate search in permuted tables (Manku et al., 2007)."""

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from tillhouse.errors import InputError
from tillhouse.llm.shingles import count_shingles
from tillhouse.llm.steps import (
    ColumnBatch,
    replicate_to_tiles,
    map_groups,
    settle,
    slice_batches,
    flatten_struct,
)
from tillhouse.operators.joins import join_lookup
from tillhouse.settings import get_shuffle_partitions

FINGERPRINT_BITS = 64
_BLOCK_ROWS = 512
_BYTE_TO_SIGNS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    * 2.0
    - 1
)


def fingerprint(text: Column, width: int = 5) -> Column:
    """Return the 64-bit SimHash of the full text, or 0 if the text is null or has no words.

    The features are `width`-word shingles (see `shingles`). Each adds or subtracts its weight at every bit position
    according to its own hash. The weight is 1 + ln(occurrences), so that a repeated line does not dominate.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})], "text")
        return pa.array(
            np.concatenate(
                [
                    np.empty(0, np.int64),
                    *(_compute_simhash(batch["text"], width) for batch in batches),
                ]
            )
        )

    return simhash(coalesce(text, lit("")))


def fingerprint_similarity(value: Column, other: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - bit_count(value.bitwiseXOR(other)) / FINGERPRINT_BITS


def find_near_duplicate_pairs(
    rows: DataFrame, radius: int = 3, num_blocks: int = 6
) -> DataFrame:
    """Return (fingerprint, other, distance) once per pair of distinct `fingerprint` values within Hamming `radius`.

    Identical fingerprints are deduplicated and nulls are ignored. The bits are split into `num_blocks` blocks, with
    one table per combination of `num_blocks - radius` blocks; two values within the radius match on all blocks of at
    least one table. More blocks give more tables with longer keys, which suits a larger corpus.
    """

    def extract_pairs(tile: pa.Table, is_near: np.ndarray) -> ColumnBatch:
        values = tile["fingerprint"].to_numpy()
        smaller, larger = (
            values[indices]
            for indices in np.nonzero(is_near & (values[:, None] < values))
        )
        distances = np.bitwise_count((smaller ^ larger).view(np.uint64))
        return {"fingerprint": smaller, "other": larger, "distance": distances}

    return _search_near_pairs(
        _count_by_fingerprint(rows),
        radius,
        num_blocks,
        extract_pairs,
        "fingerprint long, other long, distance int",
    )


def count_near_duplicates(
    rows: DataFrame, radius: int = 3, num_blocks: int = 6
) -> DataFrame:
    """Add `n_near`, the number of other rows whose `fingerprint` is within `radius`, or null for a null fingerprint.

    Uses the same search as `find_near_duplicate_pairs` without emitting the pairs. `rows` is read twice.
    """

    def count_neighbours(tile: pa.Table, is_near: np.ndarray) -> ColumnBatch:
        return {
            "fingerprint": tile["fingerprint"],
            "copies": is_near @ tile["copies"].to_numpy(),
        }

    fingerprint_counts = _count_by_fingerprint(rows)
    partial_counts = fingerprint_counts.unionByName(
        _search_near_pairs(
            fingerprint_counts,
            radius,
            num_blocks,
            count_neighbours,
            "fingerprint long, copies long",
        )
    )
    totals = partial_counts.groupBy("fingerprint").agg(
        expr("sum(copies) - 1 AS n_near")
    )
    joined = join_lookup(
        rows.select(struct("*").alias("row"), "fingerprint"),
        totals,
        ["fingerprint"],
        "left",
    )
    return flatten_struct(joined, "row", {"n_near": col("n_near")})


def _compute_simhash(texts: pa.Array, width: int) -> np.ndarray:
    terms, occurrences = count_shingles(texts, width)
    # Integer weights sum exactly, so ties resolve the same way regardless of batching.
    weights = np.round(16 * (1 + np.log(occurrences)))
    bin_offsets = terms.rows() * 256
    signs = []
    for byte in terms.values.view(np.uint8).reshape(-1, 8).T:
        weight_by_value = np.bincount(
            bin_offsets + byte, weights, 256 * len(terms)
        ).reshape(-1, 256)
        signs.append(np.einsum("tv,vb->tb", weight_by_value, _BYTE_TO_SIGNS) > 0)
    return np.packbits(np.hstack(signs).ravel(), bitorder="little").view("<i8")


def _count_by_fingerprint(rows: DataFrame) -> DataFrame:
    return settle(
        rows.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(count("*").alias("copies"))
    )


def _search_near_pairs(
    fingerprint_counts: DataFrame,
    radius: int,
    num_blocks: int,
    process_tile: Callable[[pa.Table, np.ndarray], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Call `process_tile` with each tile and its boolean near-pair matrix. Each pair is marked in exactly one tile."""
    if not 0 <= radius < num_blocks <= FINGERPRINT_BITS:
        raise InputError(
            f"there must be more blocks than the radius, and at most {FINGERPRINT_BITS}"
        )
    block_masks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    # Masking out the other blocks gives the same groups as permuting the selected blocks to the front and sorting.
    masks = np.array(
        [sum(selected) for selected in combinations(block_masks, num_blocks - radius)],
        np.uint64,
    )

    def compare_tile(tile: pa.Table) -> ColumnBatch:
        values = tile["fingerprint"].to_numpy().view(np.uint64)
        block = tile["block"].to_numpy()
        diff_bits = values[:, None] ^ values
        is_near = (diff_bits != 0) & (np.bitwise_count(diff_bits) <= radius)
        low_block, high_block = divmod(tile["tile"][0].as_py(), 1 << 32)
        if low_block != high_block:
            is_near &= block[:, None] != block
        for earlier_mask in masks[: tile["table"][0].as_py()]:
            is_near &= diff_bits & earlier_mask != 0
        return process_tile(tile, is_near)

    keys = array(
        *(
            col("fingerprint").bitwiseAND(lit(mask))
            for mask in masks.view(np.int64).tolist()
        )
    )
    entries = fingerprint_counts.select("*", posexplode(keys).alias("table", "key"))
    candidate_buckets = entries.groupBy("table", "key").count().filter("count > 1")
    block_count = ceil(col("count") / _BLOCK_ROWS)
    block = pmod(xxhash64("fingerprint"), block_count)
    tiles = replicate_to_tiles(
        join_lookup(entries, candidate_buckets, ["table", "key"]), block, block_count
    )
    # Set the partition count explicitly: Spark would base it on the small input, not the pairwise comparison cost.
    partitioned = tiles.repartition(
        get_shuffle_partitions(fingerprint_counts.sparkSession), "table", "key", "tile"
    )
    return map_groups(partitioned, ["table", "key", "tile"], compare_tile, schema)

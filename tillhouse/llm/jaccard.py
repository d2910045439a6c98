"""Near-duplicate detection using an exact Jaccard similarity join on word shingles, filtered by parity sketches.

A set's sketch XORs each shingle into the block selected by its hash. Shared shingles cancel, so the Hamming
distance of two sketches is at most the size of the sets' symmetric difference, which the threshold bounds by some d.
By the pigeonhole principle, matching sets therefore agree on at least one of any d + 1 blocks. Each set uses its
d + 1 rarest blocks as candidate keys, so boilerplate generates no candidates, and most sets have enough unique blocks
to generate none at all. Two sets are compared only in the larger one's size band, which determines the sketch width.
"""

from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    desc_nulls_last,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillhouse.errors import InputError
from tillhouse.llm.arrays import GOLDEN_GAMMA, Ragged, mix64, concat_ranges, find_runs
from tillhouse.llm.shared_keys import KeyedRecords, KeySpace, find_duplicate_keys
from tillhouse.llm.shingles import count_shingles
from tillhouse.llm.steps import (
    ColumnBatch,
    replicate_to_tiles,
    map_groups,
    map_slices,
    settle,
    text_or_empty,
    flatten_struct,
    working_space,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordering import first_per_key

# Band b covers set sizes in (2**(b - 1), 2**b]; the lowest band also covers all smaller sizes.
_MIN_BAND = 7
_BLOCK_BYTES = 1 << 20
_BLOCK_ENTRY_DTYPE = np.dtype(
    [("node", np.int64), ("blocks", np.int32), ("spare", np.int32), ("band", np.int64)]
)
_CELL_KEYS = ["band", "pivot"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of `width`-word shingles have a Jaccard similarity of at least `percent` / 100."""

    width: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise InputError(
                "shingles need a word, and the similarity must be above 0 and at most 100 percent"
            )


DEFAULT_SIMILARITY = SimilarityConfig()


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    block_rows: int = 256,
) -> DataFrame:
    """Add `n_shingles`, `component_id` and `component_rows` to `docs`, replacing any columns with those names.

    Each group is a connected component of the similarity graph, identified by its smallest doc_id. Words and shingles
    are defined in `shingles` and compared by their 64-bit hashes. A text that is null or has no words has no shingles
    and matches nothing. Rows are identified by their text, so a duplicate id does not connect them; `component_id`
    is null only if every id in the component is null.

    Each task compares at most two blocks of about `block_rows` texts and emits only edges that merge two
    components. The result does not depend on `block_rows`.
    """
    columns = {
        "n_shingles": coalesce("size", lit(0)),
        "component_id": coalesce("first_id", col("document.doc_id").cast("long")),
        "component_rows": coalesce("copies", lit(1)),
    }
    return flatten_struct(
        _join_groups_by_digest(docs, _compute_groups(docs, similarity, block_rows)),
        "document",
        columns,
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    block_rows: int = 256,
) -> DataFrame:
    """Keep the row with the smallest doc_id, unchanged, from each group of `find_near_duplicate_groups`.

    Rows without words belong to no group and are all kept.
    """
    grouped = _join_groups_by_digest(
        docs, _compute_groups(docs, similarity, block_rows).filter("copies > 1")
    )
    representatives = first_per_key(
        grouped.filter("copies > 1 AND document.doc_id <=> first_id"),
        ["component"],
        ["digest"],
    )
    return (
        grouped.filter("copies IS NULL")
        .unionByName(representatives)
        .select("document.*")
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    block_rows: int = 256,
) -> DataFrame:
    """Return (doc_id, other_id, n_common, n_union) once per matching pair of distinct texts, smaller id first.

    Identical texts are represented by their smallest doc_id, which is null if all their ids are null. Edge cases are
    handled as in `find_near_duplicate_groups`, and other columns are ignored. Each task compares at most two blocks
    of texts, but n near duplicates produce about n * n / 2 pairs, so prefer `find_near_duplicate_groups` when only
    the groups are needed.
    """
    with working_space(docs.sparkSession) as persist_result:
        texts = _deduplicate_texts(docs, similarity.width)
        members = _with_block_counts(
            _assign_candidate_cells(texts, similarity, "first_id"), block_rows
        )
        tiles = replicate_to_tiles(
            members, pmod(xxhash64("node"), "blocks"), col("blocks")
        )
        schema = "node long, other_node long, doc_id long, other_id long, n_common long, n_union long"
        pairs = map_groups(
            tiles, [*_CELL_KEYS, "tile"], partial(_find_tile_pairs, similarity), schema
        )
        return persist_result(pairs.distinct().drop("node", "other_node"))


def _join_groups_by_digest(docs: DataFrame, groups: DataFrame) -> DataFrame:
    return join_lookup(
        docs.select(struct("*").alias("document"), _digest()),
        groups,
        ["digest"],
        "left",
    )


def _digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def _compute_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Return (digest, size, component) for each distinct text with words, plus its component's first_id and copies."""
    with working_space(docs.sparkSession) as persist_result:
        texts = _deduplicate_texts(docs, similarity.width)
        components = _find_cell_components(
            _assign_candidate_cells(texts, similarity), similarity, block_rows
        )
        component_totals = (
            texts.join(components, "node")
            .groupBy("component")
            .agg(
                expr(
                    "struct(min(first_id) AS first_id, sum(copies) AS copies) AS whole"
                )
            )
        )
        labelled = texts.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
        with_totals = join_lookup(
            labelled.drop("text"), component_totals, ["component"], "left"
        )
        totals_column = coalesce("whole", struct("first_id", "copies"))
        return persist_result(
            with_totals.withColumn("whole", totals_column).select(
                "digest", "size", "component", "whole.*"
            )
        )


def _deduplicate_texts(docs: DataFrame, width: int) -> DataFrame:
    """Return (node, digest, text, first_id, copies, size) for each distinct text that has words."""

    def add_shingle_count(batch: pa.RecordBatch) -> ColumnBatch:
        return dict(
            zip(batch.column_names, batch.columns),
            size=count_shingles(batch["text"], width)[0].lengths,
        )

    aggregations = expr("min(bigint(doc_id)) AS first_id"), expr("count(*) AS copies")
    distinct_texts = docs.filter("text <> ''").groupBy("text").agg(*aggregations)
    with_sizes = map_slices(
        distinct_texts,
        "text",
        add_shingle_count,
        "text string, first_id long, copies long, size long",
    )
    return settle(
        with_sizes.filter("size > 0").select(
            monotonically_increasing_id().alias("node"), _digest(), "*"
        )
    )


def _assign_candidate_cells(
    texts: DataFrame, similarity: SimilarityConfig, *extra_columns: str
) -> DataFrame:
    """Return (band, pivot, node, text) and `extra_columns`, such that any two matching texts share at least one cell.

    One pivot is chosen among the texts that share a candidate block, and all blocks with the same pivot form one
    cell. Each text is therefore replicated to a few cells rather than once per shared block.
    """
    candidate_blocks = _select_candidate_blocks(texts, similarity)
    pivot_aggregations = expr("max(struct(typical, node)).node AS pivot"), expr(
        "count(*) AS voters"
    )
    pivots = (
        candidate_blocks.groupBy("key", "band")
        .agg(*pivot_aggregations)
        .filter("voters > 1")
        .drop("voters")
    )
    members = (
        join_lookup(candidate_blocks, pivots, ["key", "band"])
        .select(*_CELL_KEYS, "node")
        .distinct()
    )
    cells_by_node = members.groupBy("node").agg(
        collect_list(struct(*_CELL_KEYS)).alias("cells")
    )
    candidates = settle(
        join_lookup(
            texts.select("node", "text", *extra_columns), cells_by_node, ["node"]
        )
    )
    return candidates.selectExpr("inline(cells)", "node", "text", *extra_columns)


def _select_candidate_blocks(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (key, band, node, typical) for those of each sketch's rarest blocks that also occur in another sketch."""

    def extract_block_keys(batch: pa.RecordBatch) -> KeyedRecords:
        shingle_sets, _ = count_shingles(batch["text"], similarity.width)
        return _hash_sketch_blocks(
            shingle_sets, batch["node"].to_numpy(), similarity.percent
        )

    key_space = KeySpace(texts.sparkSession, texts.agg(F.sum("size")).first()[0] or 0)
    shared_blocks = find_duplicate_keys(
        texts.select("node", "text"), key_space, extract_block_keys, _BLOCK_ENTRY_DTYPE
    )
    with_counts = join_lookup(
        shared_blocks,
        shared_blocks.groupBy("key").count().filter("count > 2"),
        ["key"],
        "left",
    )
    sketch_window = Window.partitionBy("node", "band")
    frequency_rank = row_number().over(
        sketch_window.orderBy(desc_nulls_last("count"), "key")
    )
    # The text with the highest fraction of shared blocks is the most central in its cluster and has the most matches.
    ranked = with_counts.withColumns(
        {
            "rank": frequency_rank,
            "typical": F.count("*").over(sketch_window) / col("blocks"),
        }
    )
    return settle(
        ranked.filter("rank > spare").select("key", "band", "node", "typical")
    )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(sizes - 1)[1], _MIN_BAND)


def _hash_sketch_blocks(
    shingle_sets: Ragged, nodes: np.ndarray, percent: int
) -> KeyedRecords:
    """Hash each non-empty sketch block of each set, in every band where the set could have a match.

    Each hash is paired with its sketch's node, band, number of non-empty blocks (`blocks`), and number of blocks
    that can be skipped without missing a match (`spare`).
    """
    min_bands = _size_band(shingle_sets.lengths)
    max_match_sizes = shingle_sets.lengths * 100 // percent
    band_counts = _size_band(max_match_sizes) - min_bands + 1
    rows = np.repeat(np.arange(len(shingle_sets)), band_counts)
    bands = concat_ranges(min_bands, band_counts)
    sizes = shingle_sets.lengths[rows]
    max_difference = (
        (sizes + np.minimum(max_match_sizes[rows], 1 << bands))
        * (100 - percent)
        // (100 + percent)
    )
    # Use nearly twice the blocks required by the band's maximum difference, so the most frequent can be skipped.
    widths = 7 * (1 << bands) * (100 - percent) // (200 + 2 * percent) + 1

    # Shingles are sorted and each block covers a hash range, so a block's shingles are contiguous.
    shingles = shingle_sets.values[concat_ranges(shingle_sets.offsets[rows], sizes)]
    sketch_ids = np.repeat(np.arange(len(rows)), sizes)
    starts, lengths = find_runs(
        (shingles >> 32) * np.repeat(widths.astype(np.uint64), sizes) >> 32, sketch_ids
    )
    parities = np.bitwise_xor.accumulate(shingles)[starts + lengths - 1]
    parities[1:] ^= parities[:-1].copy()
    nonempty_counts = np.bincount(sketch_ids[starts], minlength=len(rows))

    # Matching sets can agree solely on empty blocks only if both are sparse, so sparse sketches also emit an empty one.
    sparse_ids = np.flatnonzero(nonempty_counts <= max_difference)
    sketch_ids = np.concatenate([sketch_ids[starts], sparse_ids])
    hashes = mix64(
        np.pad(parities, (0, len(sparse_ids)))
        + (bands.astype(np.uint64) * GOLDEN_GAMMA)[sketch_ids]
    )
    entries = np.rec.fromarrays(
        [nodes[rows], nonempty_counts, nonempty_counts - max_difference - 1, bands],
        dtype=_BLOCK_ENTRY_DTYPE,
    )
    return hashes, np.asarray(entries).take(sketch_ids)


def _find_cell_components(
    members: DataFrame, similarity: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Return (node, component) for the texts that have at least one match.

    Each cell is hash-partitioned into blocks, with the pivot replicated to every block. This resolves small cells
    and near-duplicate clusters of any size. Cells that still hold several components are repartitioned with a new
    salt while that reduces the remaining work. Finally, outliers (texts outside the cell's largest component, flagged
    by `stray`) are compared against every block so that no edge is missed.
    """

    def find_edges(tiles: DataFrame) -> DataFrame:
        projected = tiles.select(*_CELL_KEYS, "tile", "node", "component", "text")
        return settle(
            map_groups(
                projected,
                [*_CELL_KEYS, "tile"],
                partial(_find_tile_spanning_edges, similarity),
                "a long, b long",
            )
        )

    members = _with_block_counts(members, block_rows).withColumn(
        "component", col("node")
    )
    edges, previous_cost = None, float("inf")
    for salt in count():
        assigned_block = array(pmod(xxhash64("node", lit(salt)), "blocks"))
        tile = explode(
            when(expr("node = pivot"), expr("sequence(0, blocks - 1)")).otherwise(
                assigned_block
            )
        )
        new_edges = find_edges(members.withColumn("tile", tile))
        edges = new_edges if edges is None else edges.unionByName(new_edges)
        components = settle(connected_components(edges))
        if members.filter("blocks > 1").isEmpty():
            return components

        labelled = join_lookup(
            members.filter("blocks > 1").drop("component"), components, ["node"], "left"
        )
        members = settle(
            _filter_multi_component_cells(
                labelled.withColumn("component", coalesce("component", "node"))
            )
        )
        outlier_blocks_agg = _required_block_count(col("stray"), block_rows).alias(
            "stray_blocks"
        )
        cell_block_counts = members.groupBy(*_CELL_KEYS, "blocks").agg(
            outlier_blocks_agg
        )
        max_outlier_blocks, cost = cell_block_counts.selectExpr(
            "max(stray_blocks)", "sum(stray_blocks * blocks)"
        ).first()
        if max_outlier_blocks is None:
            return components
        if max_outlier_blocks == 1 or 2 * cost > previous_cost:
            break
        previous_cost = cost

    is_outlier = col("stray")
    outlier_blocks = col("stray_blocks")
    node_hash = xxhash64("node")
    block = when(is_outlier, pmod(node_hash, outlier_blocks)).otherwise(
        outlier_blocks + pmod(node_hash, "blocks")
    )
    blocks_to_compare = when(is_outlier, outlier_blocks + col("blocks")).otherwise(
        outlier_blocks
    )
    new_edges = find_edges(
        replicate_to_tiles(
            join_lookup(members, cell_block_counts.drop("blocks"), _CELL_KEYS),
            block,
            blocks_to_compare,
        )
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.toDF("a", "b").unionByName(new_edges))
    )


def _with_block_counts(members: DataFrame, block_rows: int) -> DataFrame:
    """Add a `blocks` column with the number of blocks that each member's cell must be split into."""
    block_counts = members.groupBy(*_CELL_KEYS).agg(
        _required_block_count(lit(True), block_rows).alias("blocks")
    )
    return join_lookup(
        members, block_counts.filter("blocks > 1"), _CELL_KEYS, "left"
    ).fillna(1, "blocks")


def _required_block_count(condition: Column, block_rows: int) -> Column:
    """Return an aggregate for the number of blocks needed by the texts matching `condition`, by row count or bytes."""
    weight = greatest(
        lit(1 / block_rows), least(octet_length("text") / _BLOCK_BYTES, lit(1.0))
    )
    return ceil(F.sum(when(condition, weight).otherwise(0)))


def _filter_multi_component_cells(members: DataFrame) -> DataFrame:
    """Keep the members of cells with multiple components; `stray` flags those outside the largest component."""
    component_sizes = members.groupBy(*_CELL_KEYS, "component").count()
    cells = component_sizes.groupBy(*_CELL_KEYS).agg(
        expr("max(struct(count, component)).component AS core"), expr("count(*) n")
    )
    unresolved = join_lookup(members, cells.filter("n > 1").drop("n"), _CELL_KEYS)
    return unresolved.withColumn("stray", expr("component <> core")).drop("core")


class _ShingleComparator:
    """Compares a tile's texts, addressed by row index, using a sketch prefilter and an exact Jaccard check."""

    def __init__(self, tile: pa.Table, similarity: SimilarityConfig):
        self._sets = shingle_sets = count_shingles(
            tile["text"].combine_chunks(), similarity.width
        )[0]
        self._sizes = shingle_sets.lengths
        self._percent = similarity.percent
        # Each block here is one bit, with eight bits per shingle at the band's maximum size, so few bit flips cancel.
        words_per_sketch = 1 << tile["band"][0].as_py() - 3
        sketches = np.zeros(len(shingle_sets) * words_per_sketch, np.uint64)
        word_indices = shingle_sets.rows() * words_per_sketch + (
            shingle_sets.values >> 6 & np.uint64(words_per_sketch - 1)
        ).view(np.int64)
        np.bitwise_xor.at(
            sketches,
            word_indices,
            np.uint64(1) << (shingle_sets.values & np.uint64(63)),
        )
        self._sketches = sketches.reshape(-1, words_per_sketch)

    def within_reach(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` whose sketches are close enough in Hamming distance to possibly match `row`."""
        distances = np.bitwise_count(
            self._sketches[candidates] ^ self._sketches[row]
        ).sum(axis=1, dtype=np.int64)
        combined_sizes = self._sizes[row] + self._sizes[candidates]
        return candidates[
            distances * (100 + self._percent) <= combined_sizes * (100 - self._percent)
        ]

    def link(self, left: int, right: int) -> tuple[int, int] | None:
        """Return the intersection and union sizes if the two texts meet the similarity threshold, otherwise None."""
        n_common = len(
            np.intersect1d(self._sets[left], self._sets[right], assume_unique=True)
        )
        n_union = self._sizes[left] + self._sizes[right] - n_common
        return (
            (n_common, n_union) if 100 * n_common >= self._percent * n_union else None
        )


def _find_tile_spanning_edges(
    similarity: SimilarityConfig, tile: pa.Table
) -> ColumnBatch:
    """Return the edges (a, b) of a spanning forest over the components connected by the tile's matching texts."""
    tile = tile.take(
        np.argsort(tile["node"].to_numpy() != tile["pivot"].to_numpy(), kind="stable")
    )
    comparator = _ShingleComparator(tile, similarity)
    components = tile["component"].to_numpy().copy()
    edges = {"a": [], "b": []}
    for left in range(len(tile) - 1):
        candidates = (
            left + 1 + np.flatnonzero(components[left + 1 :] != components[left])
        )
        for right in comparator.within_reach(left, candidates):
            if components[right] != components[left] and comparator.link(left, right):
                edges["a"].append(components[left])
                edges["b"].append(components[right])
                components[components == components[right]] = components[left]
    return edges


def _find_tile_pairs(similarity: SimilarityConfig, tile: pa.Table) -> ColumnBatch:
    """Return all matches between the tile's two blocks, or within its only block. Pairs are canonically ordered."""
    tile = tile.sort_by([("first_id", "ascending"), ("node", "ascending")])
    comparator = _ShingleComparator(tile, similarity)
    blocks = tile["block"].to_numpy()
    low_block, high_block = divmod(tile["tile"][0].as_py(), 1 << 32)
    pairs = []
    for left in range(len(tile) - 1):
        candidates = (
            left
            + 1
            + np.flatnonzero(
                (blocks[left + 1 :] != blocks[left]) | (low_block == high_block)
            )
        )
        for right in comparator.within_reach(left, candidates):
            if sizes := comparator.link(left, right):
                pairs.append((left, right, *sizes))
    left_rows, right_rows, n_common, n_union = (
        np.array(pairs, np.int64).reshape(-1, 4).T
    )
    return {
        "node": tile["node"].take(left_rows),
        "other_node": tile["node"].take(right_rows),
        "doc_id": tile["first_id"].take(left_rows),
        "other_id": tile["first_id"].take(right_rows),
        "n_common": n_common,
        "n_union": n_union,
    }

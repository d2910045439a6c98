"""Exact substring deduplication across a corpus (Lee et al., "Deduplicating Training Data", 2022).

A suffix array of the whole corpus does not fit on one machine, so identical windows are co-located first. Each window
of `length` bytes has an anchor, or minimizer: its n-gram with the smallest hash (Schleimer et al., "Winnowing", 2003).
Identical windows have the same anchor at the same offset. Consecutive windows sharing an anchor form a segment.
Segments whose anchor occurs more than once are partitioned by anchor, and bounded-size suffix arrays find the exact
repeats among them. Hashes are only used to select and partition candidates, never to decide string equality.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    flatten,
    lit,
    octet_length,
    transform,
    when,
    xxhash64,
)

from tillhouse.errors import InputError
from tillhouse.llm.arrays import (
    Ragged,
    hash_slices,
    sliding_byte_windows,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from tillhouse.llm.shared_keys import KeyedRecords, KeySpace, find_duplicate_keys
from tillhouse.llm.spans import merge_spans
from tillhouse.llm.steps import (
    ColumnBatch,
    ddl_to_arrow_schema,
    join_document_columns,
    map_slices,
    row_key,
    settle,
    working_space,
)
from tillhouse.llm.suffix_array import compute_prefix_classes
from tillhouse.operators.joins import join_lookup

_SYMBOL_BYTES = 8
_SUFFIX_ARRAY_BYTES = 1 << 17
_ANCHOR_BATCH_SIZE = 1 << 14
_WINDOW_BATCH_SIZE = 1 << 16
_SPAN_SCHEMA = "row_key binary, start long, end long"
_OWNER_DTYPE = np.dtype([("owner", np.int64)])


def find_repeated_spans(
    docs: DataFrame, length: int = 200, skew_threshold: int = 2048
) -> DataFrame:
    """Return (row_key, spans) for each document with repeats: the maximal UTF-8 byte ranges of its repeated windows.

    A window of `length` bytes is repeated if it also occurs at any other position, including an overlapping one in
    the same document. Every occurrence is reported, including the first, and a duplicate row counts as another
    occurrence. Windows never cross document boundaries.

    An anchor with more than `skew_threshold` segments, such as one in a widely quoted passage, would overload a single
    task. Those segments go through a second pass in which each window is its own anchor; the result is the same.
    """
    if length < 2 * _SYMBOL_BYTES:
        raise InputError(f"repeats must be at least {2 * _SYMBOL_BYTES} bytes long")
    texts = docs.filter(octet_length("text") >= length).select(
        row_key(), lit(0).cast("long").alias("start"), col("text").cast("binary")
    )
    with working_space(docs.sparkSession) as materialize_result:
        segments = _find_candidate_segments(texts, length, length // 2, skew_threshold)
        skewed_segments = segments.filter("crowded").select("row_key", "start", "text")
        if not skewed_segments.isEmpty():
            segments = segments.unionByName(
                _find_candidate_segments(skewed_segments, length, length)
            )
        spans = _find_spans_in_segments(
            segments.filter("text IS NOT NULL AND NOT crowded"), length
        )
        return materialize_result(
            merge_spans(
                spans.unionByName(segments.filter("text IS NULL").select(spans.columns))
            )
        )


def remove_repeated_spans(
    docs: DataFrame, length: int = 200, skew_threshold: int = 2048
) -> DataFrame:
    """Return every row of `docs` with its `removed_spans` (see `find_repeated_spans`) and its remaining text.

    `kept_bytes` holds exactly the remaining bytes. `kept_text` also drops characters split by a span boundary, so it
    is valid UTF-8. Null text is treated as empty. The three columns replace existing columns of the same name. Null
    and duplicate ids are supported.
    """
    spans = col("spans")

    def get_remaining_bytes(drop_partial_chars: bool) -> Column:
        text = coalesce("document.text", lit("")).cast("binary")
        return coalesce(
            _remove_spans(when(spans.isNotNull(), text), spans, drop_partial_chars),
            text,
        )

    columns = {
        "removed_spans": coalesce(spans, array()),
        "kept_bytes": get_remaining_bytes(drop_partial_chars=False),
        "kept_text": get_remaining_bytes(drop_partial_chars=True).cast("string"),
    }
    return join_document_columns(
        docs, find_repeated_spans(docs, length, skew_threshold), columns
    )


@dataclass(frozen=True)
class _Segments:
    """The segments of a batch of texts. Positions are offsets into the batch's concatenated bytes."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    hashes: np.ndarray


def _find_segments(texts: Ragged, length: int, ngram_size: int) -> _Segments:
    last_start = len(texts.values) - length
    anchors = np.zeros(len(texts.values) + 1, np.int64)
    for offset in range(0, last_start + 1, _WINDOW_BATCH_SIZE):
        minimizers = _find_minimizers(
            texts.values[offset : offset + _WINDOW_BATCH_SIZE + length - 1],
            length,
            ngram_size,
        )
        anchors[offset : offset + len(minimizers)] = minimizers + offset

    window_ends = np.maximum(texts.offsets[1:] - length + 1, texts.offsets[:-1])
    bounds = np.unique(
        np.concatenate([find_runs(anchors)[0], texts.offsets, window_ends])
    )
    rows = np.searchsorted(texts.offsets, bounds[:-1], "right") - 1
    valid_indices = np.flatnonzero(bounds[:-1] < window_ends[rows])
    segment_anchors = anchors[bounds[valid_indices]]
    chunks = np.array_split(
        segment_anchors, len(segment_anchors) // _ANCHOR_BATCH_SIZE + 1
    )
    hashes = np.concatenate(
        [
            hash_slices(texts.values, chunk, np.full(len(chunk), ngram_size))
            for chunk in chunks
        ]
    )
    return _Segments(
        rows[valid_indices],
        bounds[valid_indices],
        bounds[valid_indices + 1] + length - 1,
        segment_anchors,
        hashes,
    )


def _find_minimizers(data: np.ndarray, length: int, ngram_size: int) -> np.ndarray:
    """Return the offset of each window's leftmost minimum-hash n-gram. Hashes and minima are computed by doubling."""
    hashes = sliding_byte_windows(data, 4)[:-3].copy()
    width = 4
    while width < ngram_size:
        step = min(width, ngram_size - width)
        hashes = (hashes[:-step] ^ (hashes[:-step] >> 15)) * np.uint32(
            0x9E3779B1
        ) + hashes[step:]
        width += step
    minima = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    width = ngram_size
    while width < length:
        step = min(width - ngram_size + 1, length - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return minima & 0x7FFFFFFF


def _find_candidate_segments(
    texts: DataFrame, length: int, ngram_size: int, skew_threshold: int | None = None
) -> DataFrame:
    """Return the segments of `texts` (row_key, start, text) whose anchor of `ngram_size` bytes occurs more than once.

    Identical segments within a batch are deduplicated before they are shuffled. Rows with a null `text` record the
    spans of those duplicates.
    """
    num_windows = texts.agg(F.sum(F.length("text") - length + 1)).first()[0] or 0
    key_space = KeySpace(
        texts.sparkSession, 2 * num_windows // (length - ngram_size + 2)
    )
    # A hash collision on `owner` is harmless: the two texts just receive each other's anchors as extra candidates.
    texts_with_owner = texts.withColumn("owner", xxhash64("row_key", "start"))

    def hash_anchors(batch: pa.RecordBatch) -> KeyedRecords:
        segments = _find_segments(Ragged.of_bytes(batch["text"]), length, ngram_size)
        return segments.hashes, batch["owner"].to_numpy()[segments.rows].view(
            _OWNER_DTYPE
        )

    def extract_batch_segments(batch: pa.RecordBatch) -> ColumnBatch:
        return _extract_segments(batch, key_space, length, ngram_size)

    anchors = find_duplicate_keys(
        texts_with_owner.select("owner", "text"), key_space, hash_anchors, _OWNER_DTYPE
    )
    if skew_threshold is None:
        anchors = anchors.withColumn("is_crowded", lit(False))
    else:
        hot_keys = (
            anchors.groupBy("key")
            .agg((count("*") > skew_threshold).alias("is_crowded"))
            .filter("is_crowded")
        )
        anchors = join_lookup(anchors, hot_keys, ["key"], "left")
    aggregations = expr("collect_set(key) AS shared"), expr(
        "collect_set(key) FILTER (WHERE is_crowded) AS crowded"
    )
    keys_by_owner = anchors.groupBy("owner").agg(*aggregations)
    schema = f"{_SPAN_SCHEMA}, key long, anchor int, crowded boolean, text binary"
    return settle(
        map_slices(
            join_lookup(texts_with_owner, keys_by_owner, ["owner"]),
            "text",
            extract_batch_segments,
            schema,
        )
    )


def _extract_segments(
    batch: pa.RecordBatch, key_space: KeySpace, length: int, ngram_size: int
) -> ColumnBatch:
    texts = Ragged.of_bytes(batch["text"])
    segments = _find_segments(texts, length, ngram_size)
    keys = key_space.shorten(segments.hashes)
    candidates = np.flatnonzero(np.isin(keys, batch["shared"].flatten().to_numpy()))

    data = texts.values.tobytes()
    first_index_by_text = {}
    ranges = zip(
        candidates.tolist(),
        segments.starts[candidates].tolist(),
        segments.ends[candidates].tolist(),
    )
    first_indices = np.array(
        [
            first_index_by_text.setdefault(data[start:end], index)
            for index, start, end in ranges
        ],
        np.int64,
    )
    distinct = candidates[first_indices == candidates]
    duplicates = candidates[np.bincount(first_indices)[first_indices] > 1]
    run_starts, run_lengths = find_runs(
        duplicates - np.arange(len(duplicates)), segments.rows[duplicates]
    )

    start_indices = np.concatenate([distinct, duplicates[run_starts]])
    end_indices = np.concatenate([distinct, duplicates[run_starts + run_lengths - 1]])
    rows = segments.rows[start_indices]
    shift = batch["start"].to_numpy()[rows] - texts.offsets[rows]
    is_skewed = np.isin(keys[distinct], batch["crowded"].flatten().to_numpy())
    return {
        "row_key": batch["row_key"].take(rows),
        "start": segments.starts[start_indices] + shift,
        "end": segments.ends[end_indices] + shift,
        "key": keys[start_indices],
        "anchor": segments.anchors[start_indices] - segments.starts[start_indices],
        "crowded": np.pad(is_skewed, (0, len(run_starts))),
        "text": [*first_index_by_text, *[None] * len(run_starts)],
    }


@dataclass(slots=True)
class _CandidateSegment:
    """A distinct segment and the location of its first occurrence."""

    anchor: int
    text: bytes
    row_key: bytes
    start: int
    copies: int = 1


def _find_spans_in_segments(segments: DataFrame, length: int) -> DataFrame:
    """Return the spans of repeated windows in `segments`. Each key's distinct segments must fit in one task."""
    arrow_schema = ddl_to_arrow_schema(_SPAN_SCHEMA)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(
                *(column.to_numpy(False).tolist() for column in batch.columns)
            )
        )
        for spans in batched(_find_spans_in_partition(rows, length), 10_000):
            yield pa.record_batch(list(zip(*spans)), schema=arrow_schema)

    partitioned = segments.repartition("key").sortWithinPartitions("key")
    return partitioned.select("key", "anchor", "text", "row_key", "start").mapInArrow(
        search_partition, _SPAN_SCHEMA
    )


def _find_spans_in_partition(
    rows: Iterator[tuple], length: int
) -> Iterator[tuple[bytes, int, int]]:
    """Yield the repeated spans in segments sorted by key, buffering whole key groups until they fill a suffix array."""
    buffer, buffered_bytes = [], 0
    for _, group in groupby(rows, itemgetter(0)):
        segments_by_text: dict[bytes, _CandidateSegment] = {}
        for _, anchor, text, doc_key, start in group:
            if text in segments_by_text:
                segments_by_text[text].copies += 1
                yield doc_key, start, start + len(text)
            else:
                segments_by_text[text] = _CandidateSegment(anchor, text, doc_key, start)
                buffered_bytes += len(text)
        buffer += segments_by_text.values()
        if buffered_bytes >= _SUFFIX_ARRAY_BYTES:
            yield from _find_spans_with_suffix_array(buffer, length)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from _find_spans_with_suffix_array(buffer, length)


def _find_spans_with_suffix_array(
    segments: list[_CandidateSegment], length: int
) -> Iterator[tuple[bytes, int, int]]:
    """Yield the spans of windows that occur more than once in `segments`, using a sparse suffix array.

    Identical windows have the same alignment relative to their anchors, so it is enough to sort the suffixes at every
    eighth byte from the anchor, reading eight bytes as one symbol. A window then consists of a core of whole symbols,
    which the suffix array assigns to an equivalence class, and a few edge bytes on either side.
    """
    texts = Ragged.of_bytes(pa.array([segment.text for segment in segments]))
    alignments = np.array([segment.anchor for segment in segments]) % _SYMBOL_BYTES
    symbols = sliding_byte_windows(texts.values, _SYMBOL_BYTES)
    symbol_counts = (texts.lengths - alignments) // _SYMBOL_BYTES
    symbol_starts = (
        np.repeat(texts.offsets[:-1] + alignments, symbol_counts)
        + concat_ranges(0, symbol_counts) * _SYMBOL_BYTES
    )
    classes = compute_prefix_classes(
        symbols[symbol_starts], length // _SYMBOL_BYTES - 1
    )

    window_counts = texts.lengths - length + 1
    segment_ids = np.repeat(np.arange(len(texts)), window_counts)
    window_offsets = concat_ranges(0, window_counts)
    cores = (
        lengths_to_offsets(symbol_counts)[segment_ids]
        - (alignments[segment_ids] - window_offsets) // _SYMBOL_BYTES
    )
    is_repeated = np.array([segment.copies > 1 for segment in segments])[segment_ids]

    candidates = np.flatnonzero(np.bincount(classes)[classes[cores]] > 1)
    starts = texts.offsets[segment_ids[candidates]] + window_offsets[candidates]
    core_and_shift = (
        classes[cores[candidates]] * _SYMBOL_BYTES
        + symbol_starts[cores[candidates]]
        - starts
    )
    edge_offsets = (0, length - _SYMBOL_BYTES, length - 2 * _SYMBOL_BYTES)[
        : 3 if length % _SYMBOL_BYTES else 2
    ]
    sort_keys = [*(symbols[starts + offset] for offset in edge_offsets), core_and_shift]
    order = np.lexsort(sort_keys)
    group_sizes = find_runs(*(key[order] for key in sort_keys))[1]
    is_repeated[candidates[order[np.repeat(group_sizes > 1, group_sizes)]]] = True

    run_starts, run_lengths = find_runs(segment_ids, is_repeated)
    for run_start, run_length in zip(
        run_starts[is_repeated[run_starts]].tolist(),
        run_lengths[is_repeated[run_starts]].tolist(),
    ):
        segment = segments[segment_ids[run_start]]
        start = segment.start + int(window_offsets[run_start])
        yield segment.row_key, start, start + run_length + length - 1


def _remove_spans(text: Column, spans: Column, drop_partial_chars: bool) -> Column:
    def remove_ranges(data: bytes, bounds: list[int]) -> bytes:
        pieces = (data[start:end] for start, end in batched([0, *bounds, len(data)], 2))
        return b"".join(
            piece.decode(errors="ignore").encode() if drop_partial_chars else piece
            for piece in pieces
        )

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, bounds: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), bounds.to_pylist())
        return pa.array(
            [
                None if data is None else remove_ranges(data, offsets)
                for data, offsets in pairs
            ],
            pa.binary(),
        )

    return remove_spans_udf(
        text, flatten(transform(spans, lambda span: array(span["start"], span["end"])))
    )

"""Sequence packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split into pieces according to the binary decomposition of its length. Each piece is one sequence,
and sequences are bucketed by length, so none spans documents and a batch from a single bucket needs no padding.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, struct, when

from tillhouse.errors import InputError
from tillhouse.llm.arrays import Ragged
from tillhouse.llm.numbering import (
    content_hash,
    document_seeded_fraction,
    with_positions,
)
from tillhouse.llm.steps import (
    ColumnBatch,
    WorkerCache,
    map_slices,
    settle,
    text_or_empty,
    flatten_struct,
)
from tillhouse.llm.text_encoder import TextEncoder
from tillhouse.llm.words import WORD_SLICE_SIZE


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Tokenise and split documents, then number the pieces by bucket. See `split_into_pieces` and `bucket_pieces`."""
    return bucket_pieces(
        split_into_pieces(docs, tokenizer_file, end_id, max_length), seed
    )


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Split each document into (doc_id, start, length, doc_tokens, ids) pieces, longest first, without a shuffle.

    Text is encoded with a `tokenizers` file and `end_id` is appended; null or empty text yields only `end_id`. `ids`
    holds little-endian 32-bit integers. Each row is a separate document, even if its doc_id is duplicated or null.
    Other columns are ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise InputError("max_length must be a power of two")
    encoder = WorkerCache(
        docs.sparkSession, Path(tokenizer_file).read_text("utf-8"), TextEncoder
    )

    def split_batch(batch: pa.RecordBatch) -> ColumnBatch:
        token_ids = encoder.get().encode(batch["text"]).ending_with(end_id)
        row_indices, lengths = decompose_lengths(token_ids.lengths, max_length)
        pieces = Ragged.of_lengths(token_ids.values, lengths)
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "start": pieces.offsets[:-1] - token_ids.offsets[row_indices],
            "length": lengths,
            "doc_tokens": token_ids.lengths[row_indices],
            "ids": pieces.to_binary(),
        }

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_slices(texts, "text", split_batch, schema, WORD_SLICE_SIZE)


def bucket_pieces(pieces: DataFrame, seed: int = 0) -> DataFrame:
    """Bucket pieces by length, one sequence per piece, preserving their columns.

    `bucket_position` is zero-based and in seeded random order, so any contiguous range can be used as a batch.
    `sequence_id` is consecutive across buckets, from longest to shortest. `offset` is always 0 because each piece
    fills its sequence. Pieces with a duplicate or null doc_id are ordered by content hash, so the result does not
    depend on input order.
    """
    materialised = settle(pieces)
    bucket_start_id, running_total = lit(None), 0
    # Safe to collect: there is at most one row per power of two.
    for length, count in sorted(
        materialised.groupBy("length").count().collect(), reverse=True
    ):
        bucket_start_id = when(col("piece.length") == length, running_total).otherwise(
            bucket_start_id
        )
        running_total += count

    randomised = materialised.select(
        struct("*").alias("piece"),
        document_seeded_fraction(seed, "start"),
        content_hash(),
    )
    numbered = with_positions(
        randomised,
        col("piece.length"),
        "draw",
        ["piece.doc_id", "piece.start", "content"],
    )
    position = col("position")
    position_columns = {
        "sequence_id": bucket_start_id + position,
        "offset": lit(0).cast("long"),
        "bucket_position": position,
    }
    return flatten_struct(numbered, "piece", position_columns)


def decompose_lengths(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's row index and length: full `max_length` pieces, then one per set bit of the remainder."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // powers
    counts[:, 1:] &= 1
    row_indices = np.repeat(np.arange(len(doc_lengths)), counts.sum(axis=1))
    return row_indices, np.repeat(np.tile(powers, len(doc_lengths)), counts.ravel())

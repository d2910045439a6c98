"""SentencePiece encoding and decoding of documents, using vectorised merge rounds (see `piece_model`).

Each function maps rows one-to-one without a shuffle, so null and duplicate document ids pass through unchanged.
Other input columns are ignored.
"""

from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, make_valid_utf8

from tillhouse.llm.arrays import Ragged
from tillhouse.llm.piece_model import SentencePieceModel
from tillhouse.llm.steps import ColumnBatch, WorkerCache, map_slices, text_or_empty
from tillhouse.llm.words import WORD_SLICE_SIZE


def encode(
    docs: DataFrame, model_file: str, add_eos: bool = True, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each full text into (doc_id, ids). Null text is treated as empty and yields at most the EOS id.

    `with_decoded` adds a `decoded` column with the round-tripped text, for auditing what encoding loses.
    """
    model_cache = _broadcast_model(docs, model_file)

    def encode_slice(batch: pa.RecordBatch) -> ColumnBatch:
        model = model_cache.get()
        ids = model.encode(batch["text"])
        if add_eos:
            ids = ids.ending_with(model.end_id)
        encoded = {"doc_id": batch["doc_id"], "ids": ids.to_lists()}
        return encoded | {"decoded": model.decode(ids)} if with_decoded else encoded

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_slices(texts, "text", encode_slice, schema, WORD_SLICE_SIZE)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode (doc_id, ids) to (doc_id, text). Nulls decode to empty text; an out-of-vocabulary id raises an error."""
    model_cache = _broadcast_model(encoded, model_file)

    def decode_slice(batch: pa.RecordBatch) -> ColumnBatch:
        return {
            "doc_id": batch["doc_id"],
            "text": model_cache.get().decode(Ragged.of_lists(batch["ids"])),
        }

    ids = coalesce(array_compact("ids"), array()).cast("array<int>").alias("ids")
    token_ids = encoded.select(col("doc_id").cast("long"), ids)
    return map_slices(token_ids, "ids", decode_slice, "doc_id long, text string")


def _broadcast_model(df: DataFrame, model_file: str) -> WorkerCache:
    serialized = Path(model_file).read_bytes()
    # Also build the model on the driver, so that an unsupported model fails before any task starts.
    SentencePieceModel(serialized)
    return WorkerCache(df.sparkSession, serialized, SentencePieceModel)

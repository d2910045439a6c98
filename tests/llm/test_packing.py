import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import documents, random_text
from tests.support import collect_multiset
from tillhouse.errors import InputError
from tillhouse.llm import packing, words
from tillhouse.llm.arrays import Ragged
from tillhouse.llm.words import get_vocabulary_path


def reference_pieces(rows, tokenizer_name, max_length):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings, strict=True):
        token_ids = np.array([*encoding.ids, 1], "<u4")
        start = 0
        while start < len(token_ids):
            length = min(max_length, 1 << (len(token_ids) - start).bit_length() - 1)
            yield doc_id, start, length, len(token_ids), token_ids[
                start : start + length
            ].tobytes()
            start += length


def test_rejects_max_length_that_is_not_a_power_of_two(spark):
    with pytest.raises(InputError, match="power of two"):
        packing.split_into_pieces(
            documents(spark, []), "unread.json", 1, max_length=1000
        )


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(words, "_REMEMBERED_BYTES", 500)
    cache = words.WordEncodingCache(Ragged.of_bytes)
    rng = random.Random(3)
    for _ in range(5):
        texts = Ragged.of_bytes(
            pa.array([f"the {random_text(rng, 30)}", "", "the end"])
        )
        token_ids = cache.encode(texts, texts.values == ord(" "))
        assert (token_ids.values.tolist(), token_ids.offsets.tolist()) == (
            texts.values.tolist(),
            texts.offsets.tolist(),
        )


def test_sequence_ids_are_order_independent_for_null_or_duplicate_doc_ids(spark):
    rows = [
        (doc_id, 0, 1, 1, bytes([128 + i, 0, 0, 0]))
        for doc_id in (None, 7)
        for i in range(40)
    ]

    def collect_sequence_ids(input_rows):
        pieces_df = spark.createDataFrame(
            input_rows,
            "doc_id long, start long, length long, doc_tokens long, ids binary",
        )
        return collect_multiset(
            packing.bucket_pieces(pieces_df), "doc_id", "ids", "sequence_id"
        )

    assert collect_sequence_ids(rows) == collect_sequence_ids(rows[::-1])

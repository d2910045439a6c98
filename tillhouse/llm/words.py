"""Word-level tokenisation with a cache, so that repeated words are not re-encoded."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from tillhouse.errors import InputError
from tillhouse.llm.arrays import Ragged

# Every slice of text rehashes the cached words, so a slice should hold about as many words as the cache does.
WORD_SLICE_SIZE = 4 << 20
_REMEMBERED_BYTES = 24 << 20


def get_vocabulary_path(name: str) -> str:
    """Return the path of file `name` in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


class WordEncodingCache:
    """Memory-bounded cache of the token IDs that `encode_words` returns for each word."""

    def __init__(self, encode_words: Callable[[pa.Array], Ragged]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: Ragged, is_word_start: np.ndarray) -> Ragged:
        """Return each text's token IDs, given a byte mask of word starts. The start of a text always starts a word."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[texts.offsets] = True
        words = Ragged(texts.values, np.flatnonzero(is_boundary))
        ids = Ragged.of_bytes(self._look_up(words.to_binary()))
        return Ragged(
            ids.values.view("<i4"),
            ids.offsets[np.searchsorted(words.offsets, texts.offsets)] // 4,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        num_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        if len(dict_array.dictionary) > num_cached:
            new_encodings = self._encode_words(
                dict_array.dictionary[num_cached:].cast(pa.large_string())
            )
            new_ids = Ragged(
                new_encodings.values.astype("<i4"), new_encodings.offsets
            ).to_binary()
            self._words, self._ids = dict_array.dictionary, pa.concat_arrays(
                [self._ids, new_ids]
            )
        ids = self._ids.take(dict_array.indices[num_cached:])
        # Frequent words tend to appear early, so evict the most recently added entries.
        while self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            num_retained = len(self._words) * 7 // 8
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        return ids

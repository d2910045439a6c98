"""Fast text encoding that yields the same token IDs as calling a `tokenizers` tokenizer on each text."""

from string import ascii_letters, ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.arrays import Ragged
from tillhouse.llm.words import WordEncodingCache

_WORDS_PER_CALL = 512
# Marks the end of each word when a batch of words is encoded as one text.
_SEPARATOR = " \x01 "


class TextEncoder:
    """Encodes word by word if the tokenizer treats whitespace purely as a delimiter, and whole texts otherwise.

    If the tokenizer itself splits off punctuation and lowercases, `Word,` is looked up as `word` and `,`.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._memo = WordEncodingCache(self._encode_words)
        self._separator_ids = self._ids(_SEPARATOR)

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        per_word_ids = [
            token for word in ("It's", "1", "word.") for token in self._ids(word)
        ]
        self._by_words = (
            self._ids(" It's  1\nword. \n") == per_word_ids
            and len(self._separator_ids) == 1
            and all(
                token.split() == [token] and not token[0].isalpha()
                for token in added_tokens
            )
        )
        splitter = tokenizer.pre_tokenizer
        normalizer = tokenizer.normalizer
        split_chars = {
            char
            for char in punctuation
            if splitter and len(splitter.pre_tokenize_str(f"a{char}")) == 2
        }
        folded_chars = {
            char
            for char in ascii_uppercase
            if normalizer and normalizer.normalize_str(char).islower()
        }
        self._is_parted, self._is_folded, self._is_letter = (
            np.array([chr(byte) in characters for byte in range(256)])
            for characters in (
                split_chars.difference("'", *added_tokens),
                folded_chars,
                ascii_letters,
            )
        )

    def encode(self, texts: pa.Array) -> Ragged:
        if not self._by_words:
            return self._encode_each(texts.to_pylist())
        text_bytes = Ragged.of_bytes(texts)
        is_word_start = (text_bytes.values == ord(" ")) | (
            text_bytes.values == ord("\n")
        )
        data = np.where(is_word_start, ord(" "), text_bytes.values)
        # Keep a letter uppercase if a combining accent may follow, since its lowercase form could compose differently.
        data[1:-1][
            is_word_start[:-2] & self._is_folded[data[1:-1]] & (data[2:] < 128)
        ] += ord("a") - ord("A")
        is_word_start[1:] |= self._is_letter[data[:-1]] & self._is_parted[data[1:]]
        return self._memo.encode(Ragged(data, text_bytes.offsets), is_word_start)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_each(self, texts: list[str]) -> Ragged:
        return Ragged.of_lists(pa.array(map(self._ids, texts), pa.list_(pa.int32())))

    def _encode_words(self, words: pa.Array) -> Ragged:
        starts = range(0, len(words), _WORDS_PER_CALL)
        batches = [
            self._encode_joined(words[start : start + _WORDS_PER_CALL].to_numpy(False))
            for start in starts
        ]
        ids, lengths = zip(*((batch.values, batch.lengths) for batch in batches))
        return Ragged.of_lengths(np.concatenate(ids), np.concatenate(lengths))

    def _encode_joined(self, words: np.ndarray) -> Ragged:
        """Encode the words as one text for speed, falling back to one call per word if any contains the separator."""
        ids = np.array(self._ids(_SEPARATOR.join(words) + _SEPARATOR), np.int32)
        word_ends = np.flatnonzero(ids == self._separator_ids[0])
        if len(word_ends) != len(words):
            return self._encode_each(words.tolist())
        return Ragged.of_lengths(
            np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1
        )

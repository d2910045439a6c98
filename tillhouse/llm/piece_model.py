"""SentencePiece BPE vocabulary stored as NumPy lookup tables, with vectorised merging and decoding."""

import heapq
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tillhouse.errors import InputError
from tillhouse.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    find_runs,
)
from tillhouse.llm.words import WordEncodingCache

_SPACE_MARKER = "\u2581"
_NO_MERGE = np.iinfo(np.int32).max
# Vectorised merging takes one round per merge, which is quadratic in word length. Longer words use a heap instead.
_MAX_VECTORIZED_WORD_LENGTH = 256
_NUM_CODE_POINTS = 0x110000


class SentencePieceModel:
    """Encoder and decoder that matches the sentencepiece library, which is used only to read the model file.

    The model must be BPE with byte fallback, prepend a space to each text and apply no other normalisation.
    """

    def __init__(self, serialized: bytes):
        model = SentencePieceProcessor(model_proto=serialized)
        self.size = model.vocab_size()
        self.end_id = model.eos_id()
        self._unknown = model.unk_id()
        all_ids = range(self.size)
        pieces = [
            model.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
            for piece_id in all_ids
        ]
        self._is_byte = np.array([model.is_byte(piece_id) for piece_id in all_ids])
        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        vocab = {
            pieces[piece_id]: piece_id
            for piece_id in all_ids
            if not any(check(piece_id) for check in reserved_checks)
        }
        _validate_model(model, vocab, int(self._is_byte.sum()))

        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._character_ids = np.full(_NUM_CODE_POINTS, self._unknown, np.int32)
        for piece, piece_id in vocab.items():
            if len(piece) == 1:
                self._character_ids[ord(piece)] = piece_id

        # Two pieces merge if their concatenation is in the vocabulary. Its score sets the merge rank; ties share a rank.
        self._merges = {
            vocab[piece[:split]] * self.size + vocab[piece[split:]]: piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self._pair_keys = np.array([*sorted(self._merges), self.size**2])
        self._pair_results = np.array(
            [self._merges.get(key, self._unknown) for key in self._pair_keys.tolist()]
        )
        self._ranks = np.unique(
            [-model.get_score(piece_id) for piece_id in all_ids], return_inverse=True
        )[1]
        self._ranks[self._unknown] = _NO_MERGE

        surfaces = [
            b"" if model.is_control(piece_id) else pieces[piece_id].encode()
            for piece_id in all_ids
        ]
        surfaces[self._unknown] = model.decode([self._unknown]).encode()
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        stripped_surfaces = [
            text.removeprefix(b" ") if piece in vocab else text
            for piece, text in zip(pieces, surfaces)
        ]
        self._surfaces = pa.array(surfaces + stripped_surfaces, pa.large_binary())
        self._is_visible = np.array([bool(text) for text in surfaces])
        self._memo = WordEncodingCache(self._encode_words)

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token ids, without BOS or EOS ids."""
        prefixes = pc.if_else(pc.equal(texts, ""), "", " ").cast(texts.type)
        normalised = pc.replace_substring(texts, _SPACE_MARKER, " ")
        text_bytes = Ragged.of_bytes(
            pc.binary_join_element_wise(prefixes, normalised, pa.scalar("", texts.type))
        )
        # Pieces only contain leading spaces, so no merge crosses the start of a run of spaces.
        is_space = text_bytes.values == ord(" ")
        return self._memo.encode(text_bytes, is_space & run_start_mask(is_space))

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each list of token ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        if (
            len(ids.values)
            and not 0 <= ids.values.min() <= ids.values.max() < self.size
        ):
            raise ValueError(f"ids must lie between 0 and {self.size - 1}")
        # Use the stripped surface form for each text's first visible piece, to drop the space that encoding prepended.
        visible_indices = np.append(
            np.flatnonzero(self._is_visible[ids.values]), len(ids.values)
        )
        first_visible = visible_indices[
            np.searchsorted(visible_indices, ids.offsets[:-1])
        ]
        surface_ids = ids.values.copy()
        surface_ids[first_visible[first_visible < ids.offsets[1:]]] += self.size
        surfaces = Ragged.of_bytes(self._surfaces.take(surface_ids))
        texts = Ragged(surfaces.values, surfaces.offsets[ids.offsets])

        # A control token terminates a run of byte tokens, even in the middle of a character.
        boundaries = surfaces.offsets[1:-1][
            self._is_byte[ids.values[1:]] & ~self._is_visible[ids.values[:-1]]
        ]
        segments = Ragged(texts.values, np.union1d(texts.offsets, boundaries))
        decoded = pa.array(
            [
                _decode_utf8_lossy(segments[index].tobytes())
                for index in range(len(segments))
            ],
            pa.string(),
        )
        segment_offsets = pa.array(
            np.searchsorted(segments.offsets, texts.offsets), pa.int32()
        )
        return pc.binary_join(pa.ListArray.from_arrays(segment_offsets, decoded), "")

    def _encode_words(self, words: pa.Array) -> Ragged:
        word_bytes = Ragged.of_bytes(words).values
        code_points = np.frombuffer(
            word_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        symbols = Ragged.of_lengths(
            self._character_ids[code_points], pc.utf8_length(words).to_numpy()
        )

        # Each piece id is stored at the position of its first character; its remaining characters are marked -1.
        merged = np.full(len(code_points), -1, np.int32)
        is_long = symbols.lengths > _MAX_VECTORIZED_WORD_LENGTH
        for chunk in np.array_split(
            np.flatnonzero(~is_long), 1 + (len(code_points) >> 17)
        ):
            self._merge_in_rounds(symbols, chunk, merged)
        for word_index in np.flatnonzero(is_long):
            merged[symbols.offsets[word_index] : symbols.offsets[word_index + 1]] = (
                self._merge_through_heap(symbols[word_index].tolist())
            )

        # Out-of-vocabulary characters fall back to byte tokens.
        is_char_start = word_bytes & 0xC0 != 0x80
        ids_per_byte = merged[np.cumsum(is_char_start) - 1]
        is_fallback = ids_per_byte == self._unknown
        keep_mask = is_fallback | (is_char_start & (ids_per_byte >= 0))
        ids_per_byte[is_fallback] = self._byte_ids[word_bytes[is_fallback]]
        return Ragged(
            ids_per_byte[keep_mask],
            lengths_to_offsets(keep_mask)[Ragged.of_bytes(words).offsets],
        )

    def _merge_in_rounds(
        self, characters: Ragged, word_indices: np.ndarray, merged: np.ndarray
    ) -> None:
        """Merge each word's leftmost best-ranked pair per round, moving finished words into `merged`."""
        lengths = characters.lengths[word_indices]
        positions = concat_ranges(characters.offsets[word_indices], lengths)
        symbols = characters.values[positions].astype(np.int64)
        word_ids = np.repeat(word_indices, lengths)
        merge_ids = np.empty_like(symbols)
        stale = np.arange(len(symbols))
        while len(symbols):
            starts, lengths = find_runs(word_ids)
            stale = stale[(stale >= 0) & (stale < len(symbols) - 1)]
            merge_ids[stale] = self._merge_results(symbols[stale], symbols[stale + 1])
            merge_ids[starts + lengths - 1] = self._unknown

            best_pairs = np.minimum.reduceat(
                self._ranks[merge_ids] << 32 | np.arange(len(symbols)), starts
            )
            has_merge = best_pairs >> 32 != _NO_MERGE
            left_indices = best_pairs[has_merge] & 0xFFFFFFFF
            symbols[left_indices] = merge_ids[left_indices]

            active = np.repeat(has_merge, lengths)
            merged[positions[~active]] = symbols[~active]
            active[left_indices + 1] = False
            active = np.flatnonzero(active)
            symbols = symbols[active]
            merge_ids = merge_ids[active]
            word_ids = word_ids[active]
            positions = positions[active]
            left_indices = np.searchsorted(active, left_indices)
            stale = np.concatenate([left_indices - 1, left_indices])

    def _merge_results(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        keys = left_ids * self.size + right_ids
        indices = np.searchsorted(self._pair_keys, keys)
        return np.where(
            self._pair_keys[indices] == keys, self._pair_results[indices], self._unknown
        )

    def _merge_through_heap(self, symbols: list[int]) -> list[int]:
        """Merge one long word using a heap, applying the same merges in the same order as `_merge_in_rounds`."""
        end = len(symbols)
        next_index = list(range(1, end + 2))
        prev_index = list(range(-1, end))
        heap = []

        def lookup_merge(left: int) -> int | None:
            if left < 0 or symbols[left] < 0 or next_index[left] == end:
                return None
            return self._merges.get(
                symbols[left] * self.size + symbols[next_index[left]]
            )

        def push_candidate(left: int) -> None:
            if (merge_id := lookup_merge(left)) is not None:
                heapq.heappush(
                    heap,
                    (int(self._ranks[merge_id]) * end + left) * self.size + merge_id,
                )

        for left in range(end):
            push_candidate(left)
        while heap:
            rank_and_left, merge_id = divmod(heapq.heappop(heap), self.size)
            left = rank_and_left % end
            if lookup_merge(left) == merge_id:
                right = next_index[left]
                symbols[left], symbols[right] = merge_id, -1
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left])
                push_candidate(left)
        return symbols


def _validate_model(
    model: SentencePieceProcessor, vocab: dict[str, int], byte_piece_count: int
) -> None:
    sample_text = " A\u00a0\ufb01  e\u0301\t\n "
    if model.normalize(sample_text).replace(_SPACE_MARKER, " ") != f" {sample_text}":
        raise InputError(
            "the model must put a space before a text, and must not normalise it"
        )
    if byte_piece_count != 256 or not all(
        model.get_score(piece_id).is_integer() for piece_id in vocab.values()
    ):
        raise InputError("the model must be BPE with byte fallback")
    if any(
        " " in piece.lstrip(" ") or not vocab.keys() >= set(piece) for piece in vocab
    ):
        raise InputError(
            "the model's pieces must lie within words and be made of its own characters"
        )


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]", "\ufffd", data.decode(errors="surrogateescape")
        )

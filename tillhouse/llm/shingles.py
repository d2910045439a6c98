"""Word shingles as 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    hash_slices,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)


def hash_words(texts: pa.Array) -> Ragged:
    """Hash each word after ASCII lowercasing. Words are delimited by ASCII whitespace (space and bytes 9 to 13)."""
    data = Ragged.of_bytes(pc.ascii_lower(texts))
    in_word = (data.values != 32) & ((data.values < 9) | (data.values > 13))
    is_boundary = np.append(run_start_mask(in_word), True)
    is_boundary[data.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(in_word[bounds[:-1]])
    starts = bounds[word_indices]
    return Ragged(
        hash_slices(data.values, starts, bounds[word_indices + 1] - starts),
        np.searchsorted(starts, data.offsets),
    )


def count_shingles(texts: pa.Array, width: int) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct `width`-word shingle hashes in ascending order, and their counts within the text.

    A text with fewer than `width` words yields one shingle of all its words, and a text with no words yields none.
    """
    words = hash_words(texts)
    # Zero-pad each text so that shingles do not cross into the next one.
    starts = lengths_to_offsets(words.lengths + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], words.lengths)] = words.values
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    shingles = Ragged.of_lengths(
        mix64(rolling_hashes[concat_ranges(starts[:-1], counts)]), counts
    )

    for row in np.flatnonzero(counts > 1):
        shingles[row].sort()
    is_run_start = np.append(run_start_mask(shingles.values), True)
    is_run_start[shingles.offsets] = True
    bounds = np.flatnonzero(is_run_start)
    return Ragged(
        shingles.values[bounds[:-1]], np.searchsorted(bounds, shingles.offsets)
    ), np.diff(bounds)

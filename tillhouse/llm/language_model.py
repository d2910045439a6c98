"""Naive Bayes language model over hashed trigrams of the UTF-8 bytes of a text's letters."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, make_valid_utf8

from tillhouse.errors import InputError
from tillhouse.llm.arrays import Ragged, sliding_byte_windows
from tillhouse.llm.numbering import seeded_fraction
from tillhouse.llm.steps import ColumnBatch, map_slices
from tillhouse.operators.ordering import top_n_per_key

MAX_LANGUAGES = 256
_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
# Fraction of text in any language assumed to be noise, such as names, typos and quotations.
_NOISE_RATE = 0.05
# Each byte appears in three trigrams, so log-likelihoods are divided by this to avoid triple counting.
_TRIGRAM_OVERLAP = 3
_BYTE_NORMALISATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios against a uniform random baseline, for each language and trigram bucket."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a text-by-language log-likelihood matrix, with the baseline last, and each text's trigram count."""
        trigrams = _hash_trigrams(texts)
        has_trigrams = trigrams.lengths > 0
        totals = np.zeros((len(texts), len(self.languages) + 1))
        for language_index, ratios in enumerate(self.log_ratios):
            totals[has_trigrams, language_index] = np.add.reduceat(
                ratios[trigrams.values], trigrams.offsets[:-1][has_trigrams]
            )
        return totals / _TRIGRAM_OVERLAP, trigrams.lengths


def fit_language_model(
    labelled: DataFrame, rows_per_language: int = 1000, seed: int = 0
) -> LanguageModel:
    """Fit a model on a seeded sample of at most `rows_per_language` rows for each label in the `lang` column.

    Rows with no label or no text are ignored. If no rows remain, the model has no languages.
    """
    valid_rows = labelled.filter("lang IS NOT NULL AND text <> ''").select(
        "lang", "text"
    )
    row_counts = dict(valid_rows.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(row_counts) > MAX_LANGUAGES:
        raise InputError(f"the labels name more than {MAX_LANGUAGES} languages")
    languages = sorted(row_counts)
    trigram_counts = np.zeros((len(languages), _NUM_BUCKETS))
    if languages:
        sample = _sample_training_rows(
            valid_rows,
            {name: row_counts[name] for name in languages},
            rows_per_language,
            seed,
        )
        partial_counts = map_slices(
            sample, "text", _count_trigrams, "slot long, count long"
        )
        slots, totals = partial_counts.groupBy("slot").sum("count").toArrow().columns
        trigram_counts.ravel()[slots.to_numpy()] = totals.to_numpy()
    frequencies = trigram_counts / np.maximum(
        trigram_counts.sum(axis=1, keepdims=True), 1
    )
    return LanguageModel(
        tuple(languages),
        np.log((1 - _NOISE_RATE) * frequencies * _NUM_BUCKETS + _NOISE_RATE).astype(
            np.float32
        ),
    )


def _sample_training_rows(
    labelled: DataFrame, row_counts: dict[str, int], rows_per_language: int, seed: int
) -> DataFrame:
    """Return a stratified sample of (language, text), where `language` is the label's index in `row_counts`."""
    language_index = array_position(lit(list(row_counts)), col("lang")) - 1
    randomised = labelled.select(
        language_index.alias("language"),
        "text",
        seeded_fraction(seed, "text").alias("draw"),
    )
    # Pre-filter with 2x oversampling so that only likely members of the sample are sorted.
    thresholds = lit(
        [2 * rows_per_language / row_count for row_count in row_counts.values()]
    )
    candidates = randomised.filter(col("draw") < thresholds[col("language")])
    sample = top_n_per_key(
        candidates, ["language"], ["draw"], rows_per_language, "place"
    )
    return sample.select("language", make_valid_utf8("text").alias("text"))


def _count_trigrams(batch: pa.RecordBatch) -> ColumnBatch:
    trigrams = _hash_trigrams(batch["text"])
    slots = (
        batch["language"].to_numpy()[trigrams.rows()] * _NUM_BUCKETS + trigrams.values
    )
    return dict(zip(("slot", "count"), np.unique(slots, return_counts=True)))


def _hash_trigrams(texts: pa.Array) -> Ragged:
    """Return the hash bucket of the trigram centred on each letter byte. ASCII non-letters are treated as spaces."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    padded = Ragged.of_bytes(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, separator)
    )
    normalised = _BYTE_NORMALISATION_TABLE[padded.values]
    starts = np.flatnonzero(normalised[1:] != 32)
    buckets = (sliding_byte_windows(normalised, 4) & 0xFFFFFF) * np.uint32(
        0x9E3779B1
    ) >> 32 - _BUCKET_BITS
    return Ragged(
        buckets[starts].astype(np.intp), np.searchsorted(starts, padded.offsets)
    )

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import compress, product

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    random_text,
)
from tests.support import collect_tuples
from tillhouse.llm import repeats
from tillhouse.llm.suffix_array import compute_prefix_classes, build_suffix_array


def brute_force_remove_repeats(rows, length):
    """Yield (doc_id, removed spans, remaining bytes) for each row by counting every window of `length` bytes."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[start : start + length])
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        keep_mask = bytearray(b"\1" * len(text))
        for start in range(len(text) - length + 1):
            if window_counts[hash(text[start : start + length])] > 1:
                keep_mask[start : start + length] = bytes(length)
        yield doc_id, tuple(
            match.span() for match in re.finditer(b"\0+", keep_mask)
        ), bytes(compress(text, keep_mask))


def test_suffix_array_matches_naive_sort():
    rng = random.Random(1)
    short_sequences = [
        list(symbols) for size in range(7) for symbols in product(range(3), repeat=size)
    ]
    fibonacci_words = [[0], [0, 1]]
    while len(fibonacci_words[-1]) < 500:
        fibonacci_words.append(fibonacci_words[-1] + fibonacci_words[-2])
    random_sequences = [
        rng.choices(range(alphabet_size), k=300) * copies
        for alphabet_size in (1, 2, 5, 1000)
        for copies in (1, 3)
    ]
    for symbols in short_sequences + fibonacci_words + random_sequences:
        assert build_suffix_array(np.array(symbols)).tolist() == sorted(
            range(len(symbols)), key=lambda start: symbols[start:]
        )


def test_suffixes_share_a_class_iff_prefixes_are_equal():
    symbols = random.Random(2).choices(range(2), k=200)
    prefixes = [tuple(symbols[start : start + 6]) for start in range(len(symbols))]
    classes = compute_prefix_classes(np.array(symbols), 6).tolist()
    assert (
        len(set(classes))
        == len(set(prefixes))
        == len(set(zip(classes, prefixes, strict=True)))
    )


@pytest.mark.parametrize(("length", "crowd"), [(200, 2048), (200, 3), (21, 10)])
def test_removed_spans_match_brute_force(spark, length, crowd):
    rng = random.Random(3)
    original = random_text(rng, 400)
    passage = random_text(rng, 45)
    hex_text = rng.randbytes(length).hex()
    texts = [apply_random_edits(rng, original, rng.randrange(8)) for _ in range(12)]
    texts += [
        f"{random_text(rng, rng.randrange(40))}{passage[rng.randrange(90) :]}{random_text(rng, 20)}"
        for _ in range(40)
    ]
    texts += [
        f"{delimiter}{shared_text}{delimiter}"
        for shared_text in (hex_text[:length], hex_text[-length + 1 :])
        for delimiter in "<>"
    ]
    texts += [
        "z" * length,
        "y" * (length + 1),
        "word " * 300,
        f"{passage} and {passage[::-1] * 2}",
    ]
    texts += ["".join(rng.choices(["ab" * 20, "a" * 31, "b"], k=40)) for _ in range(10)]
    text_to_split = random_text(rng, 60)
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [
                *texts,
                text_to_split,
                text_to_split[: length // 2],
                text_to_split[length // 2 : length + 5],
            ]
        ),
    ]
    rows += [(7, random_text(rng, 80))] * 2 + [(8, random_text(rng, 40_000))]

    result = repeats.remove_repeated_spans(
        documents(spark, rows), length, crowd
    ).toArrow()
    assert_extra_columns_preserved(result)
    result_rows = collect_tuples(
        result.select(["doc_id", "removed_spans", "kept_bytes"])
    )
    actual = [
        (doc_id, tuple((span["start"], span["end"]) for span in spans), kept_bytes)
        for doc_id, spans, kept_bytes in result_rows
    ]
    assert Counter(actual) == Counter(brute_force_remove_repeats(rows, length))


def test_kept_text_drops_partial_utf8_characters(spark, either_join):
    shared_text = random.Random(4).randbytes(100).hex()
    # On each side of the shared text, the two characters differ in only one of their two UTF-8 bytes.
    result_df = repeats.remove_repeated_spans(
        documents(
            spark,
            [
                (1, f"<\u00e9{shared_text}\u00e9>"),
                (2, f"[\u0129{shared_text}\u00e8]"),
                (3, None),
            ],
        )
    )
    assert sorted(collect_tuples(result_df, "doc_id", "kept_bytes", "kept_text")) == [
        (1, b"<\xc3\xa9>", "<>"),
        (2, b"[\xc4\xa8]", "[]"),
        (3, b"", ""),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert repeats.remove_repeated_spans(documents(spark, [])).collect() == []

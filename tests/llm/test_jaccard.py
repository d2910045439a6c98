import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    random_text,
    random_words,
)
from tests.support import collect_multiset, collect_tuples
from tillhouse.llm import jaccard
from tillhouse.llm.arrays import Ragged
from tillhouse.llm.jaccard import SimilarityConfig


def shingle_set(text, width):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(rows, similarity):
    shingle_sets = [shingle_set(text, similarity.width) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= similarity.percent * len(left | right):
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    for (doc_id, _), shingles, component in zip(
        rows, shingle_sets, components, strict=True
    ):
        yield doc_id, len(shingles), min(
            {rows[member][0] for member in component} - {None}, default=None
        ), len(component)


def make_edge_case_texts():
    rng = random.Random(1)
    original = random_text(rng, 120)
    boilerplate = random_text(rng, 70)
    word_stream = random_words(rng, 400)
    near_duplicates = [
        apply_random_edits(rng, original, rng.randint(0, 6)) for _ in range(70)
    ]
    with_boilerplate = [
        f"{boilerplate} {random_text(rng, rng.randint(5, 25))}" for _ in range(50)
    ]
    sliding_windows = [
        " ".join(word_stream[start : start + 60]) for start in range(0, 200, 7)
    ]
    # With 3n and 4n shingles the Jaccard similarity is exactly 75%, and the two sets fall into different size bands.
    at_threshold = [
        " ".join(words[:size])
        for words in (random_words(rng, 164),)
        for size in (164, 124)
    ]
    below_threshold = [
        " ".join(words[:size])
        for words in (random_words(rng, 164),)
        for size in (164, 123)
    ]
    short_texts = [" ".join(rng.choices("ab", k=rng.randint(1, 9))) for _ in range(40)]
    normalisation_cases = [
        "Same\tWORDS\nhere",
        " same words\x0bhere\r",
        "É",
        "é",
        "a\u00a0b",
        "again " * 500,
        "again " * 6,
    ]
    long_text = random_text(rng, 30_000)
    return [
        *near_duplicates,
        *with_boilerplate,
        *sliding_windows,
        *at_threshold,
        *below_threshold,
        *short_texts,
        *normalisation_cases,
        long_text,
        f"{long_text} end",
    ]


@pytest.mark.parametrize(
    ("similarity", "block_rows"),
    [(SimilarityConfig(), 256), (SimilarityConfig(), 8), (SimilarityConfig(2, 40), 32)],
)
def test_components_match_brute_force(spark, similarity, block_rows):
    rows = [*EDGE_CASE_ROWS, *enumerate(make_edge_case_texts())]
    result = jaccard.find_near_duplicate_groups(
        documents(spark, rows), similarity, block_rows
    ).toArrow()
    assert_extra_columns_preserved(result)
    actual = collect_multiset(
        result.select(["doc_id", "n_shingles", "component_id", "component_rows"])
    )
    assert actual == Counter(brute_force_components(rows, similarity))


def test_similar_pairs_match_brute_force_over_distinct_texts(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (None, "A ROW that is there twice"),
        *enumerate(make_edge_case_texts()),
    ]
    min_ids = {
        text: min(
            {doc_id for doc_id, other_text in rows if other_text == text} - {None},
            default=None,
        )
        for _, text in rows
    }
    distinct_docs = [
        (min_ids[text], shingle_set(text, 5))
        for text in sorted(min_ids, key=lambda t: (min_ids[t] is None, min_ids[t] or 0))
    ]
    expected = Counter(
        (left_id, right_id, len(left & right), len(left | right))
        for (left_id, left), (right_id, right) in combinations(distinct_docs, 2)
        if left & right and 100 * len(left & right) >= 75 * len(left | right)
    )
    assert (
        collect_multiset(
            jaccard.find_similar_pairs(documents(spark, rows), block_rows=8).toArrow()
        )
        == expected
    )


def test_empty_corpus_has_no_pairs(spark):
    assert jaccard.find_similar_pairs(documents(spark, [])).collect() == []


@pytest.mark.parametrize("percent", [50, 75, 90, 100])
@pytest.mark.parametrize("hash_bits", [64, 58], ids=["spread", "bunched"])
def test_similar_sets_share_more_block_keys_than_either_can_skip(percent, hash_bits):
    rng = np.random.default_rng(2)
    for union_size in rng.integers(1, 700, 150):
        intersection_size = -(-union_size * percent // 100)
        hashes = rng.integers(0, 2**hash_bits, union_size, np.uint64)
        num_left_only = rng.integers(0, union_size - intersection_size + 1)
        pair = np.sort(hashes[: num_left_only + intersection_size]), np.sort(
            hashes[num_left_only:]
        )
        keys, entries = jaccard._hash_sketch_blocks(
            Ragged.of_lengths(np.concatenate(pair), list(map(len, pair))),
            np.arange(2),
            percent,
        )
        band_mask = (
            entries["band"] == jaccard._size_band(np.array(list(map(len, pair)))).max()
        )
        left_mask, right_mask = (
            band_mask & (entries["node"] == node) for node in (0, 1)
        )
        assert len(np.intersect1d(keys[left_mask], keys[right_mask])) > max(
            entries["spare"][band_mask].max(), 0
        )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, either_join):
    rng = random.Random(3)
    original = random_text(rng, 200)
    rows = [
        *EDGE_CASE_ROWS,
        (9, original),
        (7, apply_random_edits(rng, original, 1)),
        (None, original),
        (8, random_text(rng, 200)),
    ]
    deduplicated = jaccard.drop_near_duplicates(documents(spark, rows)).toArrow()
    assert_extra_columns_preserved(deduplicated)
    assert collect_multiset(deduplicated.select(["doc_id", "text"])) == Counter(
        {row for row in rows if row[1] != original}
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_documents_without_words_form_singleton_components(spark, rows):
    grouped_df = jaccard.find_near_duplicate_groups(documents(spark, rows))
    assert sorted(
        collect_tuples(grouped_df, "doc_id", "n_shingles", "component_id")
    ) == [(doc_id, 0, doc_id) for doc_id, _ in rows]

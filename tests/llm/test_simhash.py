import math
import random
from collections import Counter
from itertools import combinations
from statistics import mean

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    random_text,
)
from tests.support import collect_multiset, evaluate_column_function
from tillhouse.llm import simhash
from tillhouse.llm.shingles import count_shingles

FINGERPRINTS_SCHEMA = "doc_id bigint, fingerprint bigint"


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def plain_vote(text):
    terms, term_counts = count_shingles(pa.array([text or ""]), 5)
    weights = {
        term: round(16 * (1 + math.log(count)))
        for term, count in zip(terms.values.tolist(), term_counts, strict=True)
    }
    bit_sums = [
        sum(weight if term >> bit & 1 else -weight for term, weight in weights.items())
        for bit in range(64)
    ]
    return to_signed_int64(
        sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)
    )


def test_fingerprints_match_reference_implementation(spark):
    rng = random.Random(1)
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        random_text(rng, rng.randrange(12)) for _ in range(60)
    ]
    texts += ["the same old line " * 50 + random_text(rng, 20), random_text(rng, 8000)]
    assert evaluate_column_function(spark, simhash.fingerprint, texts) == list(
        map(plain_vote, texts)
    )
    assert evaluate_column_function(spark, simhash.fingerprint, [None, "", " "]) == [
        0,
        0,
        0,
    ]
    assert evaluate_column_function(spark, simhash.fingerprint, []) == []


def test_similarity_decreases_with_number_of_edits(spark):
    rng = random.Random(2)
    originals = [random_text(rng, 400) for _ in range(30)]
    pairs = [
        (text, apply_random_edits(rng, text, num_edits))
        for num_edits in (0, 1, 20, 400)
        for text in originals
    ]
    similarities = evaluate_column_function(
        spark,
        lambda *text_cols: simhash.fingerprint_similarity(
            *map(simhash.fingerprint, text_cols)
        ),
        pairs,
        "a string, b string",
    )
    identical, one_edit, many_edits, unrelated = (
        mean(similarities[start : start + 30]) for start in range(0, 120, 30)
    )
    assert (
        identical == 1
        and one_edit > 0.92
        and 0.7 < many_edits < 0.85
        and 0.45 < unrelated < 0.55
    )


@pytest.mark.parametrize(
    ("radius", "blocks", "block_rows"), [(3, 6, 512), (3, 4, 16), (5, 7, 64)]
)
def test_finds_each_pair_within_hamming_radius_exactly_once(
    spark, monkeypatch, radius, blocks, block_rows
):
    monkeypatch.setattr(simhash, "_BLOCK_ROWS", block_rows)
    rng = random.Random(3)
    cluster_centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(400)
    )
    fingerprints = [
        to_signed_int64(rng.choice(cluster_centres) ^ mask) for mask in flip_masks
    ]
    fingerprints_df = documents(
        spark, [*enumerate(fingerprints), (-1, None)], FINGERPRINTS_SCHEMA
    )

    pairs = [
        (left, right, distance(left, right))
        for left, right in combinations(sorted(set(fingerprints)), 2)
    ]
    assert collect_multiset(
        simhash.find_near_duplicate_pairs(fingerprints_df, radius, blocks)
    ) == Counter(pair for pair in pairs if pair[2] <= radius)
    result = simhash.count_near_duplicates(fingerprints_df, radius, blocks).toArrow()
    assert_extra_columns_preserved(result)
    expected_counts = [
        sum(distance(fingerprint, other) <= radius for other in fingerprints) - 1
        for fingerprint in fingerprints
    ]
    assert collect_multiset(result.select(["doc_id", "n_near"])) == Counter(
        [*enumerate(expected_counts), (-1, None)]
    )


def test_empty_input_has_no_near_duplicates(spark):
    assert (
        simhash.count_near_duplicates(
            documents(spark, [], FINGERPRINTS_SCHEMA)
        ).collect()
        == []
    )

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import documents, random_text
from tests.support import collect_multiset
from tillhouse.llm import shared_keys
from tillhouse.llm.shared_keys import KeySpace
from tillhouse.llm.shingles import hash_words

OWNER_DTYPE = np.dtype([("doc_id", np.int64)])


@pytest.mark.parametrize("fan_out", [1024, 3], ids=["one hop", "three hops"])
def test_finds_every_occurrence_of_duplicate_keys(spark, monkeypatch, fan_out):
    monkeypatch.setattr(shared_keys, "_FAN_OUT", fan_out)
    rng = random.Random(1)
    rows = [
        (doc_id, f"hot {random_text(rng, rng.randrange(30))}") for doc_id in range(300)
    ] + [(300, "")]

    def extract_word_keys(batch):
        word_hashes = hash_words(batch["text"])
        return word_hashes.values, batch["doc_id"].to_numpy()[word_hashes.rows()].view(
            OWNER_DTYPE
        )

    duplicates_df = shared_keys.find_duplicate_keys(
        documents(spark, rows), KeySpace(spark, 0), extract_word_keys, OWNER_DTYPE
    )
    word_counts = Counter(word for _, text in rows for word in text.split())
    assert collect_multiset(duplicates_df, "doc_id") == Counter(
        (doc_id,)
        for doc_id, text in rows
        for word in text.split()
        if word_counts[word] > 1
    )


def test_only_two_occurrences_of_a_hot_key_are_routed_to_its_partition():
    packets = shared_keys._pack(
        np.full(1000, 5 << 32), np.arange(1000).view(OWNER_DTYPE), reach=1
    )
    partition_sizes = {
        int(partition): len(low_bits.as_py()) // 4
        for partition, low_bits in zip(packets["part"], packets["low"], strict=True)
    }
    assert (
        partition_sizes.pop(5) == 2
        and list(partition_sizes.values()) == [998]
        and max(partition_sizes) < 0
    )

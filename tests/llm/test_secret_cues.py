"""Tests for the cheap prefilters that run before the secret regexes. All credentials here are synthetic."""

import random
from dataclasses import replace

from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import collect_multiset
from tillhouse.llm.secret_scan import DEFAULT_RULES, find_secrets

SECRET_PREFIXES = [
    *(
        "",
        "AKIA",
        "Token=",
        "API_KEY' :  \"",
        "passwd: ",
        "://user:",
        "eyJabcdefgh.abcdefgh.",
    ),
    *("ghp_", "github_pat_", "glpat-", "xoxb-", "sk_live_", "AIza"),
    "-----BEGIN PRIVATE KEY-----\nx\n-----END PRIVATE KEY-----",
]
ALPHABETS = [
    "0123456789abcdef",
    "abcdef",
    "AZ09",
    "xyz",
    "zzzzzzzzzzZ9",
    "zZ9_+",
    "z/.=-",
]


def test_prefilters_cause_no_false_negatives(spark):
    rng = random.Random(1)

    def make_candidate():
        value = "".join(rng.choices(rng.choice(ALPHABETS), k=rng.randint(4, 28)))
        return f"{rng.choice(['', 'é😀 ', 'token=x '])}{rng.choice(SECRET_PREFIXES)}{value}{rng.choice(['', '@', ' end'])}"

    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, *((doc_id, make_candidate()) for doc_id in range(3000))],
    )
    rules_with_prefilters = [replace(rule, always=True) for rule in DEFAULT_RULES]
    rules_without_prefilters = [
        replace(rule, marks=(), cue=None) for rule in rules_with_prefilters
    ]
    actual, expected = (
        find_secrets(docs, owner="doc_id", kinds=rules).toArrow()
        for rules in (rules_with_prefilters, rules_without_prefilters)
    )
    assert collect_multiset(actual) == collect_multiset(expected)
    assert set(actual["kind"].to_pylist()) == {rule.name for rule in DEFAULT_RULES}

"""Tests for URL filtering. All URLs and rules here are synthetic."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import assert_extra_columns_preserved, documents
from tests.support import collect_multiset, collect_tuples
from tillhouse.errors import InputError
from tillhouse.llm.url_filter import classify_urls, create_rules_df

PAGES_SCHEMA = "page_id bigint, url string"


def reference_verdict(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


@pytest.mark.parametrize("prefix_bytes", [1, 4], ids=["colliding", "usual"])
def test_verdicts_match_brute_force(spark, either_join, prefix_bytes):
    rng = random.Random(1)

    def random_host_and_path(max_labels, max_path_chars):
        host = ".".join(
            rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(
            rng.choices("/1x😀", k=rng.randint(0, max_path_chars))
        )

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path(3, 3))
        for _ in range(300)
    ]
    urls = [
        "http://"
        + "".join(random_host_and_path(5, 6))
        + rng.choice(["", "?q=/1", "#/x"])
        for _ in range(1000)
    ]
    urls += [
        None,
        "",
        "a.b/1",
        "://",
        "x://A.B",
        "x://A.É/X",
        "x://a?/1",
        "x://a:80/1",
        "x://.a./",
        "x://b/y://a/1",
    ]
    urls += ["x://" + "a." * 5000 + "b/" + "1" * 50_000, "x://a/\n1", urls[0]]
    classified_df = classify_urls(
        documents(spark, [(None, url) for url in urls], PAGES_SCHEMA),
        create_rules_df(spark, rules),
        "allow",
        prefix_bytes,
    )
    result = classified_df.toArrow()
    assert_extra_columns_preserved(result, but=["host"])
    assert collect_multiset(
        result.select(["url", "host", "path", "rule", "verdict"])
    ) == Counter((url, *reference_verdict(url, rules)) for url in urls)


def test_handles_unnormalised_empty_and_invalid_rules(spark):
    pages_df = documents(
        spark,
        [
            (1, "http://www.shop.test"),
            (2, "http://news.test/ads/1"),
            (3, "http://news.test/"),
        ],
        PAGES_SCHEMA,
    )
    unnormalised_rules_df = create_rules_df(
        spark,
        [
            ("allow", "SHOP.test", None),
            ("allow", "news.test", "ads"),
            ("allow", None, "/"),
        ],
    )
    actual = sorted(
        collect_tuples(
            classify_urls(pages_df, unnormalised_rules_df, default="block"),
            "page_id",
            "rule",
            "verdict",
        )
    )
    assert actual == [
        (1, "shop.test", "allow"),
        (2, "news.test/ads", "allow"),
        (3, None, "block"),
    ]
    assert collect_multiset(
        classify_urls(pages_df, create_rules_df(spark, [])), "rule", "verdict"
    ) == {(None, "allow"): 3}
    assert classify_urls(pages_df.limit(0), unnormalised_rules_df).collect() == []
    with pytest.raises(InputError, match="verdict"):
        classify_urls(pages_df, create_rules_df(spark, [("deny", "test", "/")]))

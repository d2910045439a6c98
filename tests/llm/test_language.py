from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import assert_extra_columns_preserved, documents
from tests.support import make_df, collect_tuples
from tillhouse.llm import language
from tillhouse.llm.language_model import fit_language_model

LABELLED_SCHEMA = "lang string, text string"
# "hotel" is the only word the two languages share, and it has the same relative frequency in both.
TRAINING_ROWS = [
    ("de", "hotel zwanzig durch nicht"),
    ("fr", "hotel pouvoir quelq beaux"),
    (None, "xyxy"),
    ("es", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_df(spark, TRAINING_ROWS, LABELLED_SCHEMA))


def page(url, body, declared_lang=None):
    return (
        url,
        f"<html{f' LANG={declared_lang}' if declared_lang else ''}><script>beaux beaux</script><p>{body}&nbsp;</p></html>",
    )


def test_page_metadata_decides_language_only_for_ambiguous_text(
    spark, model, either_join
):
    german_pages = [
        page(f"http://www.site.example/{n}", f"zwanzig nicht {n}") for n in range(30)
    ]
    french_pages = [
        page(f"http://rival.example/{n}", f"pouvoir beaux {n}") for n in range(40)
    ]
    balancing_pages = [
        page(f"http://shop.test/{n}", f"durch nicht {n}") for n in range(10)
    ]
    cases = {
        page("http://a.one/", "hotel", '"de-AT"'): "de",
        page("http://b.two/", "hotel", "'FR'"): "fr",
        page("http://lone.de/", "hotel"): "de",
        page("http://lone.fr:8080/", "hotel"): "fr",
        page("http://WWW.site.example/by-host", "hotel"): "de",
        page("http://new.site.example/by-domain", "hotel"): "de",
        page("http://rival.example/by-host", "hotel", "tlh"): "fr",
        page("http://www.site.example/by-text", "pouvoir quelq beaux", "de"): "fr",
        page(
            "http://www.site.example/unknown", "совсем другой язык и другие буквы", "de"
        ): "und",
        page("http://www.site.example/digits", "12 345", "de"): "und",
        (None, None): "und",
    }
    pages_df = language.extract_page_features(
        make_df(
            spark,
            [*german_pages, *french_pages, *balancing_pages, *cases],
            "url string, html string",
        )
    )
    identified_df = language.identify_languages(
        pages_df, model, host="host", declared="declared"
    )
    actual = {
        (url, html): (lang, is_kept)
        for url, html, lang, is_kept in collect_tuples(
            identified_df, "url", "html", "language", "kept"
        )
    }
    assert {case: actual[case] for case in cases} == {
        case: (lang, lang != "und") for case, lang in cases.items()
    }


def test_every_edge_case_document_gets_a_prediction(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "NICHT"),
        (3, "NICHT"),
        (3, "beaux"),
        (None, "durch " * 300_000),
    ]
    result = language.identify_languages(
        documents(spark, rows).selectExpr("*", "0 AS language"), model
    ).toArrow()
    assert_extra_columns_preserved(result)
    expected = [(1, "und"), (2, "und"), (3, "de"), (3, "de"), (3, "fr"), (None, "de")]
    assert Counter(collect_tuples(result.select(["doc_id", "language"]))) == Counter(
        expected
    )
    assert all(0 <= confidence <= 1 for confidence in result["confidence"].to_pylist())


def test_untrained_model_or_empty_input_identifies_no_language(spark, model):
    untrained_model = fit_language_model(
        make_df(spark, [(None, "text")], LABELLED_SCHEMA)
    )
    assert collect_tuples(
        language.identify_languages(documents(spark, [(1, "text")]), untrained_model),
        "language",
    ) == [("und",)]
    assert language.identify_languages(documents(spark, []), model).collect() == []


def test_training_sample_is_capped_per_language(spark):
    training_rows = [("many", letter) for letter in "abcdefghijklmnopqrstuvwxyz"] + [
        ("few", "a")
    ]
    sampled_model = fit_language_model(
        make_df(spark, training_rows, LABELLED_SCHEMA), rows_per_language=5
    )
    assert dict(
        zip(
            sampled_model.languages,
            np.sum(sampled_model.log_ratios > 0, axis=1),
            strict=True,
        )
    ) == {"few": 1, "many": 5}

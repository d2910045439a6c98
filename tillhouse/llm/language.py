"""Language identification by Bayesian fusion of text, markup, URL and host-level signals.

The text likelihood dominates for long texts; the other signals matter for short or mixed-language ones. Each
signal is an array with one entry per model language, plus a final entry for the undetermined class.
"""

from collections.abc import Mapping, Sequence
from operator import add, mul, sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_replace,
    sha2,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
    zip_with,
)

from tillhouse.llm.arrays import Ragged
from tillhouse.llm.language_model import LanguageModel
from tillhouse.llm.steps import (
    ColumnBatch,
    map_slices,
    settle,
    flatten_struct,
    working_space,
)
from tillhouse.llm.urls import ascii_lower, extract_host
from tillhouse.operators.joins import join_lookup

UNDETERMINED = "und"

# Top-level domains whose sites are mostly in a single language.
SUFFIXES_BY_LANGUAGE = {
    "de": ("at", "de", "li"),
    "en": ("au", "edu", "gov", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy", "ve"),
    "fr": ("fr", "mc", "re", "sn"),
    "it": ("it", "sm"),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}
# Likelihood ratios: how much more likely a declared language or suffix is on a page in that language than on others.
_DECLARED_ODDS = 20.0
_SUFFIX_ODDS = 4.0
# Fraction of a host's pages assumed to be in an arbitrary language, even if the host looks monolingual.
_OUTLIER_SHARE = 0.01

_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
_HTML_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
)
# Grouping levels, ordered from most to least specific.
_HOST_HIERARCHY_LEVELS = {
    "host": "host",
    "domain": "substring_index(host, '.', -2)",
    "suffix": "substring_index(host, '.', -1)",
    "corpus": "''",
}


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Add the visible `text`, `declared` language and `host` columns to `pages` (url, html)."""
    declared = nullif(
        ascii_lower(regexp_extract("html", _HTML_LANG_PATTERN, 1)), lit("")
    )
    host = regexp_replace(extract_host(col("url")), r"^.*@|\.?(:\d*)?$", "")
    return pages.withColumns(
        {
            "text": regexp_replace("html", _HTML_MARKUP_PATTERN, " "),
            "declared": declared,
            "host": host,
        }
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    host: str | None = None,
    declared: str | None = None,
    min_confidence: float = 0.5,
    prior_strength: float = 10.0,
) -> DataFrame:
    """Classify each row's `text` and add `language`, `confidence` and `kept`, replacing columns of the same name.

    `host` and `declared` optionally name the columns holding those signals. A row is rejected, with language "und",
    if its text has no letters (including null and empty text), if the random baseline fits it better than any known
    language, or if no language reaches `min_confidence`. Null or unknown declared languages are ignored, and rows
    without a host are grouped as one host. Duplicate rows count once towards the priors.

    A host's prior sums the page-level probabilities of its other pages, smoothed with its domain's prior weighted
    as `prior_strength` pages. The domain's prior is derived in the same way from its other hosts and its suffix,
    and so on up to the corpus.
    """
    source_columns = {"text": "text", "host": host, "declared": declared}
    signal_columns = (
        coalesce(column or lit(""), lit("")).alias(name)
        for name, column in source_columns.items()
    )
    features = docs.select(struct("*").alias("document"), *signal_columns)
    features = features.withColumn(
        "page", unhex(sha2(concat_ws("\0", "host", "declared", "text"), 256))
    )
    with working_space(docs.sparkSession) as persist_result:
        predictions = persist_result(
            _combine_with_priors(
                _score_pages(features, model), _get_class_labels(model), prior_strength
            )
        )

    confidence = zeroifnull("confidence")
    language = coalesce(
        when(confidence >= min_confidence, col("best")), lit(UNDETERMINED)
    )
    output_columns = {
        "language": language,
        "confidence": confidence,
        "kept": language != UNDETERMINED,
    }
    return flatten_struct(
        join_lookup(features.select("document", "page"), predictions, ["page"], "left"),
        "document",
        output_columns,
    )


def _get_class_labels(model: LanguageModel) -> list[str]:
    return [*model.languages, UNDETERMINED]


def _score_pages(features: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each distinct page that has letters, with its hierarchy keys and text-and-markup probabilities (`own`)."""
    # The broadcast is at most MAX_LANGUAGES * 256 kB.
    model_broadcast = features.sparkSession.sparkContext.broadcast(
        (model.languages, model.log_ratios)
    )

    def score_batch(batch: pa.RecordBatch) -> ColumnBatch:
        log_likelihoods, trigram_counts = LanguageModel(
            *model_broadcast.value
        ).log_likelihoods(batch["text"])
        likelihoods = np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        )
        text_likelihoods = Ragged.of_lengths(
            likelihoods.ravel(), np.full(len(batch), log_likelihoods.shape[1])
        )
        passthrough_columns = {
            name: batch[name] for name in ("page", "host", "declared")
        }
        return passthrough_columns | {
            "by_text": text_likelihoods.to_lists(),
            "n_trigrams": trigram_counts,
        }

    sanitised = features.select(
        "page", "host", "declared", make_valid_utf8("text").alias("text")
    )
    schema = "page binary, host string, declared string, by_text array<double>, n_trigrams long"
    scored = (
        map_slices(sanitised, "text", score_batch, schema)
        .filter("n_trigrams > 0")
        .dropDuplicates(["page"])
    )
    codes_by_language = {language: [language] for language in model.languages}
    markup_odds = _signal_odds(
        col("declared"), codes_by_language, _get_class_labels(model), _DECLARED_ODDS
    )
    page_probs = _normalise_weights(
        scored, zip_with("by_text", markup_odds, mul), "own"
    )
    return settle(
        page_probs.selectExpr(
            "page",
            "own",
            *(f"{expr} AS {level}" for level, expr in _HOST_HIERARCHY_LEVELS.items()),
        )
    )


def _combine_with_priors(
    pages: DataFrame, classes: list[str], prior_strength: float
) -> DataFrame:
    """Combine page-level probabilities with suffix odds and host priors, returning (page, best, confidence)."""
    prior = _smooth_with_prior(
        zip_with("total", "own", sub), col("pages") - 1, col("prior"), prior_strength
    )
    robust_prior = transform(
        prior, lambda prob: (1 - _OUTLIER_SHARE) * prob + _OUTLIER_SHARE / len(classes)
    )
    suffix_odds = _signal_odds(
        col("suffix"), SUFFIXES_BY_LANGUAGE, classes, _SUFFIX_ODDS
    )
    with_priors = join_lookup(
        pages, _compute_host_priors(pages, len(classes), prior_strength), ["host"]
    )
    posteriors = _normalise_weights(
        with_priors,
        zip_with(zip_with("own", suffix_odds, mul), robust_prior, mul),
        "posterior",
    )
    best_class = lit(classes)[array_position("posterior", array_max("posterior")) - 1]
    return posteriors.select(
        "page", best_class.alias("best"), array_max("posterior").alias("confidence")
    )


def _compute_host_priors(
    pages: DataFrame, class_count: int, prior_strength: float
) -> DataFrame:
    """Return (host, pages, total, prior): per-host totals, plus a prior estimated from pages outside the host."""
    levels = list(_HOST_HIERARCHY_LEVELS)

    def aggregate_to_level(df: DataFrame, depth: int) -> DataFrame:
        total = array(*(F.sum(col("total")[index]) for index in range(class_count)))
        return df.groupBy(*levels[depth:]).agg(
            total.alias("total"), F.sum("pages").alias("pages")
        )

    host_totals = settle(
        aggregate_to_level(pages.selectExpr("*", "own AS total", "1 AS pages"), 0)
    )
    priors = aggregate_to_level(host_totals, len(levels) - 1).withColumn(
        "prior", array_repeat(lit(1 / class_count), class_count)
    )
    for depth in reversed(range(len(levels) - 1)):
        parents = priors.selectExpr(
            levels[depth + 1], "total AS wider_total", "pages AS wider_pages", "prior"
        )
        groups = join_lookup(
            aggregate_to_level(host_totals, depth) if depth else host_totals,
            parents,
            [levels[depth + 1]],
        )
        sibling_totals = zip_with("wider_total", "total", sub), col(
            "wider_pages"
        ) - col("pages")
        priors = groups.withColumn(
            "prior", _smooth_with_prior(*sibling_totals, col("prior"), prior_strength)
        )
    return priors.select("host", "pages", "total", "prior")


def _smooth_with_prior(
    total: Column, page_count: Column, prior: Column, prior_strength: float
) -> Column:
    return zip_with(
        total,
        prior,
        lambda observed, expected: (observed + expected * prior_strength)
        / (page_count + prior_strength),
    )


def _signal_odds(
    signal: Column,
    values_by_language: Mapping[str, Sequence[str]],
    classes: Sequence[str],
    odds: float,
) -> Column:
    return array(
        *(
            when(signal.isin(list(values_by_language.get(label, ()))), odds).otherwise(
                1.0
            )
            for label in classes
        )
    )


def _normalise_weights(df: DataFrame, weights: Column, output_col: str) -> DataFrame:
    with_sum = df.withColumn(output_col, weights).withColumn(
        "sum", aggregate(output_col, lit(0.0), add)
    )
    return with_sum.withColumn(
        output_col, transform(output_col, lambda weight: weight / col("sum"))
    )

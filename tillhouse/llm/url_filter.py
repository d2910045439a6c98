"""URL allowlist and blocklist filtering that scales to any number of rules via an equi-join on hashed expressions."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    substring,
    unhex,
)

from tillhouse.errors import InputError
from tillhouse.llm.steps import flatten_struct
from tillhouse.llm.urls import ascii_lower, extract_host, extract_path
from tillhouse.operators.joins import join_lookup

_VERDICTS = ("allow", "block")


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of (verdict, host, path) tuples.

    For a large rule set, use any table with those columns instead.
    """
    names = ("verdict", "host", "path")
    columns = {
        name: pa.array([rule[index] for rule in rules], pa.string())
        for index, name in enumerate(names)
    }
    return spark.createDataFrame(pa.table(columns))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add the `host` and `path` of each page's `url`, the best matching `rule` and its `verdict`.

    A rule (verdict, host, path) matches its host and all subdomains when the URL path starts with the rule's path.
    The longest rule takes precedence; ties go to the longer host, then to `block`. If no rule matches, `rule` is
    null and the verdict is `default`. A null URL, or one without `://`, has an empty host and path. A rule without
    a host is ignored, and one without a path matches every path. The four columns overwrite any of the same name,
    and duplicate rows are preserved.

    Each distinct URL is expanded into host suffixes and path prefixes, limited to the label counts and path lengths
    that occur in the rules. These are joined to the rules on the first `prefix_bytes` of their SHA-256 digest, and
    each match is verified against the full digest.
    """
    rules = _normalise_rules(rules)
    if (
        default not in _VERDICTS
        or not rules.filter(~col("verdict").isin(*_VERDICTS)).isEmpty()
    ):
        raise InputError(f"a verdict must be one of {', '.join(_VERDICTS)}")
    url = col("url")
    parsed = pages.select(
        struct("*").alias("page"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    expressions = _hash_expressions(
        _expand_url_expressions(parsed.select("host", "path").distinct(), rules),
        prefix_bytes,
    )

    # After deduplication, rules share a prefix only on a hash collision. max() picks "block" over "allow".
    distinct_rules = rules.groupBy("host", "path").agg(
        F.max("verdict").alias("verdict")
    )
    entry_expr = "struct(length(expression) AS size, length(host) AS host_size, expression AS rule, verdict, digest)"
    rules_by_prefix = (
        _hash_expressions(
            distinct_rules.withColumn("expression", concat("host", "path")),
            prefix_bytes,
        )
        .groupBy("prefix")
        .agg(expr(f"collect_list({entry_expr}) AS entries"))
    )
    best_matches = (
        join_lookup(expressions, rules_by_prefix, ["prefix"])
        .select("host", "path", "digest", explode("entries").alias("entry"))
        .filter("entry.digest = digest")
        .groupBy("host", "path")
        .agg(F.max("entry").alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )
    classified = join_lookup(parsed, best_matches, ["host", "path"], "left").fillna(
        default, "verdict"
    )
    return flatten_struct(
        classified,
        "page",
        {name: col(name) for name in ("host", "path", "rule", "verdict")},
    )


def _normalise_rules(rules: DataFrame) -> DataFrame:
    path = regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/")
    verdict = coalesce("verdict", lit(""))
    with_host = rules.filter("host <> ''")
    return with_host.select(
        verdict.alias("verdict"),
        ascii_lower(col("host")).alias("host"),
        path.alias("path"),
    )


def _expand_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per URL and candidate `expression` (host suffix plus path prefix) that could match a rule."""
    # Distinct (label count, path length) pairs. Safe to collect: bounded by the longest rule, not the rule count.
    shapes = (
        rules.select(size(split("host", r"\.")), length("path")).distinct().collect()
    )

    def build_shape_array(index: int, name: str) -> Column:
        return lit([shape[index] for shape in shapes]).cast("array<int>").alias(name)

    expanded = urls.select(
        "host",
        "path",
        inline(
            arrays_zip(
                build_shape_array(0, "labels"), build_shape_array(1, "characters")
            )
        ),
    )
    candidates = expanded.filter(
        r"labels <= size(split(host, '\\.')) AND characters <= length(path)"
    )
    expression = "substring_index(host, '.', -labels) || left(path, characters)"
    return candidates.selectExpr("host", "path", f"{expression} AS expression")


def _hash_expressions(expressions: DataFrame, prefix_bytes: int) -> DataFrame:
    hashed = expressions.withColumn("digest", unhex(sha2("expression", 256)))
    return hashed.withColumn("prefix", substring("digest", 1, prefix_bytes))

"""Detect credentials and classify them as likely live or as copied examples by how many owners they appear under.

Everything here is a DataFrame expression. Only hashes of the secrets are shuffled or stored, never the raw values.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tillhouse.llm.spans import merge_spans
from tillhouse.llm.steps import join_document_columns, row_key, settle
from tillhouse.operators.joins import join_lookup


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret. The secret is the only capturing group of `pattern` and ends the match.

    Matches are leftmost and non-overlapping; those with a secret shorter than `min_length` are dropped afterwards.
    Unless `always` is set, values classified as copied examples are not reported.

    Patterns are slow and most texts contain no secret, so two cheaper prefilters run first. Any text with a secret of
    this kind must contain one of the literal strings in `marks` and must match the regex `cue`, where these are set.
    """

    name: str
    pattern: str
    min_length: int = 1
    always: bool = False
    marks: tuple[str, ...] = ()
    cue: str | None = None

    def may_be_in(self, text: Column) -> Column:
        matches_regex = text.rlike(self.cue or self.pattern)
        return (
            reduce(or_, map(text.contains, self.marks)) & matches_regex
            if self.marks
            else matches_regex
        )


# Assignments to credential-like names, cloud access key ids, and long hexadecimal values.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        always=True,
        marks=(":", "="),
        cue=r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}""",
    ),
    SecretRule(
        "access", "(AKIA[A-Z0-9]+)", min_length=18, always=True, marks=("AKIA",)
    ),
    SecretRule("hex", "([0-9a-f]{16,})", always=True, cue="[0123456789abcdef]{16,}"),
)
# Published token formats and random-looking values. Both are common false positives in documentation and tests.
OWNER_SCOPED_RULES = (
    SecretRule(
        "vendor",
        r"((?:gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{16,})",
        marks=("_", "glpat-", "xox", "AIza"),
    ),
    SecretRule(
        "web_token",
        r"(eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,})",
        marks=("eyJ",),
    ),
    SecretRule(
        "private_key",
        r"(-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)",
        marks=("-----BEGIN ",),
    ),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]{6,}+)(?=@)", marks=("://",)),
    SecretRule(
        "opaque",
        r"(?<![\w+])(?=[\w+]{24})(?=[\w+]*?\d)(?=[\w+]*?[a-z][\d+_]*+[A-Z])([\w+]++={0,2})",
        cue=r"[A-Z](?<=[a-z\d+_][A-Z])",
    ),
)
DEFAULT_RULES = BASE_RULES + OWNER_SCOPED_RULES


def find_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    kinds: Sequence[SecretRule] = DEFAULT_RULES,
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
) -> DataFrame:
    """Return one row per secret: row_key, doc_id, kind, start, end, secret_sha256, n_repositories, n_owners, verdict.

    The last column, `match_start`, is the start of the full match: for an assignment, the name rather than the value.

    Offsets are in code points and `end` is exclusive. A value is classified as an `example` if it appears under at
    least `min_example_owners` owners and in at least `min_example_repositories` of their repositories, and as `live`
    otherwise. All null owners count as one owner, and likewise for repositories. Null and empty texts have no matches.
    Rows with the same id and text are reported once, and other input columns are ignored.
    """
    matches = settle(_find_matches(docs, repository, owner, kinds))
    ownership_counts = (
        matches.filter("long_enough")
        .select("secret_sha256", "owner", "repository")
        .distinct()
        .groupBy("secret_sha256", "owner")
        .count()
        .groupBy("secret_sha256")
        .agg(F.sum("count").alias("n_repositories"), count("*").alias("n_owners"))
    )
    spans = (
        matches.drop("owner", "repository")
        .distinct()
        .withColumn(
            "end",
            expr("sum(advance) OVER (PARTITION BY row_key, kind ORDER BY ordinal)"),
        )
        .filter("long_enough")
        .selectExpr(
            "row_key",
            "doc_id",
            "kind",
            "end - length AS start",
            "end",
            "secret_sha256",
            "match_length",
        )
    )
    is_example = (col("n_owners") >= min_example_owners) & (
        col("n_repositories") >= min_example_repositories
    )
    should_report = (
        col("kind").isin([rule.name for rule in kinds if rule.always]) | ~is_example
    )
    verdict = when(is_example, "example").otherwise("live").alias("verdict")
    findings = join_lookup(spans, ownership_counts, ["secret_sha256"]).filter(
        should_report
    )
    match_start = expr("end - match_length AS match_start")
    return findings.select(
        *spans.columns, "n_repositories", "n_owners", verdict, match_start
    ).drop("match_length")


def with_secrets(
    docs: DataFrame, findings: DataFrame, kinds: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Add a `secrets` array to every row of `docs` with its `findings`, sorted by start and then by `kinds` order."""
    precedence = array_position(lit([rule.name for rule in kinds]), col("kind")).alias(
        "precedence"
    )
    sorted_findings = sort_array(
        collect_list(
            struct("start", precedence, "end", "kind", "verdict", "match_start")
        )
    )
    findings_by_doc = findings.groupBy("row_key").agg(
        transform(sorted_findings, lambda x: x.dropFields("precedence")).alias("found")
    )
    return join_document_columns(
        docs, findings_by_doc, {"secrets": coalesce("found", array())}
    )


def mask_secrets(
    docs: DataFrame, findings: DataFrame, mask: str = "<SECRET>"
) -> DataFrame:
    """Replace each merged span of `findings` in `docs` with `mask`. Other texts, including nulls, are unchanged."""
    text = col("document.text")
    spans = col("spans")
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(text))
    unmasked_parts = zip_with(
        starts, ends, lambda start, end: text.substr(start + 1, end - start)
    )
    return join_document_columns(
        docs,
        merge_spans(findings),
        {"text": coalesce(array_join(unmasked_parts, mask), text)},
    )


def _find_matches(
    docs: DataFrame, repository: str, owner: str, kinds: Sequence[SecretRule]
) -> DataFrame:
    """Return all matches of all rules. `advance` counts characters from the end of the previous match to this one's."""
    texts = docs.select(
        "doc_id", "text", col(repository).alias("repository"), col(owner).alias("owner")
    )
    scanned = texts.select(
        row_key(),
        "doc_id",
        "repository",
        "owner",
        concat(*map(_extract_rule_matches, kinds)).alias("matches"),
    )
    # `inline_outer` keeps Spark from evaluating the patterns a second time in an inferred filter on empty arrays.
    exploded = scanned.select("*", inline_outer("matches")).drop("matches")
    return exploded.filter("kind IS NOT NULL")


def _extract_rule_matches(kind: SecretRule) -> Column:
    pattern = lit(kind.pattern)
    parts = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, 1).alias("secret"),
    )

    def build_match_struct(part: Column, ordinal: Column) -> Column:
        return struct(
            lit(kind.name).alias("kind"),
            ordinal.alias("ordinal"),
            (length(part["gap"]) + length(part["whole"])).alias("advance"),
            length(part["whole"]).alias("match_length"),
            length(part["secret"]).alias("length"),
            (length(part["secret"]) >= kind.min_length).alias("long_enough"),
            sha2(part["secret"], 256).alias("secret_sha256"),
        )

    matches = transform(
        F.filter(parts, lambda part: part["whole"].isNotNull()), build_match_struct
    )
    return when(kind.may_be_in(col("text")), matches).otherwise(array())

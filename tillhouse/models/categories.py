"""Product category prediction from the tokens in a product's name."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tillhouse.operators.joins import join_lookup

# Uppercasing first also case-folds letters such as U+00DF (sharp s) that have no single-character uppercase form.
_NORMALISED_NAME_EXPR = "lower(upper(product)) AS name"
# A name's tokens (the `clue` column) are its words plus the full name, which is marked by a leading space.
_TOKENS_EXPR = r"explode(array_union(regexp_extract_all(name, '[\\p{L}\\p{M}\\p{N}]+', 0), array(' ' || name))) AS clue"


def predict_categories(labelled_sales: DataFrame, sales: DataFrame) -> DataFrame:
    """Add `predicted_category` to `sales`, trained on the products and categories in `labelled_sales`.

    Each token in a name votes for its most likely category, weighted by its squared confidence, so a discriminative
    noun outweighs brands and adjectives. A name with no known tokens falls back to the most common category.
    """
    examples = labelled_sales.filter("product <> '' AND category <> ''")
    normalised = sales.selectExpr("*", _NORMALISED_NAME_EXPR)
    tokens = normalised.select("name").distinct().selectExpr("name", _TOKENS_EXPR)
    predictions = (
        join_lookup(tokens, learn_token_categories(examples), ["clue"])
        .groupBy("name", "category")
        .agg(expr("round(sum(confidence * confidence), 9) AS votes"))
        .groupBy("name")
        .agg(expr("min(struct(-votes, category)).category AS verdict"))
    )
    most_common = (
        examples.groupBy("category")
        .count()
        .selectExpr("min(struct(-count, category)).category")
        .scalar()
    )
    predicted_category = coalesce("verdict", most_common).alias("predicted_category")
    return join_lookup(normalised, predictions, ["name"], "left").select(
        *sales.columns, predicted_category
    )


def learn_token_categories(examples: DataFrame) -> DataFrame:
    """Return (clue, category, confidence): each token's most likely category and its share of the token's weight.

    Names are weighted by the log of their sale count so that best sellers do not dominate their tokens. Adding one
    to the denominator smooths the confidence of rare tokens towards zero.
    """
    return (
        examples.groupBy(expr(_NORMALISED_NAME_EXPR), "category")
        .count()
        .selectExpr("category", "count", _TOKENS_EXPR)
        .groupBy("clue", "category")
        .agg(expr("round(sum(log1p(count)), 9) AS evidence"))
        .groupBy("clue")
        .agg(
            expr("min(struct(-evidence, category)).category AS category"),
            expr("max(evidence) / (sum(evidence) + 1) AS confidence"),
        )
    )

"""Repeat-purchase propensity model for existing customers."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, date_diff, exp, expr, lit

from tillhouse.functions.times import utc_date
from tillhouse.storage.scratch import materialize

_FEATURES = (
    "log1p(days_since_last)",
    "sqrt(days_since_last)",
    "log1p(days_since_first)",
    "log1p(shopping_days)",
    "log1p(recent_days)",
)


def predict_repeat_purchases(
    sales: DataFrame, as_of: date, horizon_days: int = 30
) -> DataFrame:
    """Return the probability of a purchase within `horizon_days`, and the actual outcome, for each existing customer.

    Only customers with a sale before `as_of` are scored. The logistic regression is trained on the preceding period,
    so no data from `as_of` onwards leaks into the predictions.
    """
    valid_sales = sales.filter("customer_id <> '' AND sold_at IS NOT NULL")
    shopping_days = materialize(
        valid_sales.select("customer_id", utc_date("sold_at").alias("day")).distinct()
    )
    training = materialize(
        _build_customer_features(
            shopping_days, as_of - timedelta(days=horizon_days), horizon_days
        )
    )
    probability = _fit_logistic_regression(training).alias("buy_probability")
    return _build_customer_features(shopping_days, as_of, horizon_days).select(
        "customer_id", "bought_again", probability
    )


def _fit_logistic_regression(examples: DataFrame) -> Column:
    """Fit the model and return its predicted probability as a column expression over the customer features."""
    num_positives, num_examples = examples.selectExpr(
        "count_if(bought_again)", "count(*)"
    ).first()
    if num_positives in (0, num_examples):
        # Fitting needs both classes, so fall back to the Laplace-smoothed base rate.
        return lit((num_positives + 1) / (num_examples + 2))
    features = [expr(feature) for feature in _FEATURES]
    points = examples.select(
        array_to_vector(array(*features)), expr("double(bought_again)")
    )
    model = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4).fit(
        points.toDF("features", "label")
    )
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray(), strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _build_customer_features(
    shopping_days: DataFrame, as_of: date, period_days: int
) -> DataFrame:
    """Return each customer's features before `as_of` and the `bought_again` label for the period starting on it."""
    agg_exprs = (
        "min(age) FILTER (WHERE age > 0) AS days_since_last",
        "max(age) AS days_since_first",
        "count_if(age > 0) AS shopping_days",
        f"count_if(age BETWEEN 1 AND {period_days}) AS recent_days",
        f"bool_or(age BETWEEN {1 - period_days} AND 0) AS bought_again",
    )
    with_age = shopping_days.withColumn("age", date_diff(lit(as_of), "day"))
    return (
        with_age.groupBy("customer_id")
        .agg(*map(expr, agg_exprs))
        .filter("shopping_days > 0")
    )

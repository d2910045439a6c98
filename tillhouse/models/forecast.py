"""Daily order forecasting: a linear trend per category, multiplied by weekly seasonality shared across categories."""

from datetime import date, timedelta
from statistics import fmean, median

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_diff, expr, get, lit, try_divide, when

# Days above this multiple of their weekday's median orders count as promotions and are excluded as outliers.
_PROMOTION_FACTOR = 2
_MIN_TREND_DAYS = 28


def forecast_orders(
    daily_mart: DataFrame, train_start: date, train_end: date, horizon_days: int = 14
) -> DataFrame:
    """Train on `train_start` through `train_end` and return forecast and actual orders for the next `horizon_days`."""
    training_days = (train_end - train_start).days + 1
    observed = (
        daily_mart.filter("category <> ''")
        .select(
            "category",
            date_diff("sale_date", lit(train_start)).alias("day"),
            "order_count",
        )
        .filter(f"day >= 0 AND day < {training_days + horizon_days}")
    )
    training = observed.filter(f"day < {training_days}")
    daily_totals = dict(training.groupBy("day").sum("order_count").collect())
    factors, promotion_days = _estimate_weekly_seasonality(
        [daily_totals.get(day, 0) for day in range(training_days)]
    )

    date_spine = training.select("category").distinct()
    date_spine = date_spine.selectExpr(
        "*", f"explode(sequence(0, {training_days + horizon_days - 1})) AS day"
    )
    is_baseline_day = (col("day") < training_days) & ~col("day").isin(promotion_days)
    series = (
        date_spine.join(observed, ["category", "day"], "left")
        .fillna(0, ["order_count"])
        .withColumn("factor", get(lit(factors), expr("day % 7")))
        .withColumn("level", when(is_baseline_day, try_divide("order_count", "factor")))
    )
    category_window = "OVER (PARTITION BY category)"
    expected_level = f"""
        if(count(level) {category_window} >= {_MIN_TREND_DAYS},
            regr_intercept(level, day) {category_window} + regr_slope(level, day) {category_window} * day,
            avg(level) {category_window})
    """
    return series.selectExpr(
        "category",
        f"date'{train_start}' + day AS sale_date",
        "order_count AS actual_orders",
        f"greatest(factor * {expected_level}, 0) AS forecast_orders",
    ).filter(col("sale_date") >= train_end + timedelta(days=1))


def _estimate_weekly_seasonality(orders: list[int]) -> tuple[list[float], list[int]]:
    """Return the seven weekday factors (starting with day 0's) and the promotion days, given total orders per day."""
    medians = [median(orders[weekday::7] or orders) for weekday in range(7)]
    promotion_days = [
        day
        for day, count in enumerate(orders)
        if 0 < _PROMOTION_FACTOR * medians[day % 7] < count
    ]
    baseline = {
        day: count for day, count in enumerate(orders) if day not in promotion_days
    }
    means = [
        fmean(
            [count for day, count in baseline.items() if day % 7 == weekday] or orders
        )
        for weekday in range(7)
    ]
    return [mean / (fmean(means) or 1) for mean in means], promotion_days

"""Data-skipping helpers. Lookup tables are sorted by `_day`, so a micro-batch reads only the days it can affect."""

from pyspark.sql import DataFrame


def collect_surrounding_days(
    df: DataFrame, before: int = 0, after: int = 0
) -> list[int]:
    """Collect each distinct `_day`, padded by `before` and `after` days. The date range bounds the result size."""
    return expand_days(
        [day for (day,) in df.select("_day").distinct().collect()], before, after
    )


def expand_days(days: list[int], before: int, after: int) -> list[int]:
    return sorted(
        {day + offset for day in days for offset in range(-before, after + 1)}
    )

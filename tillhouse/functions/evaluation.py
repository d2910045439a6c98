"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` so that it is fully evaluated once per row. The result must be used as a top-level column.

    Predicate pushdown inlines a column's expression into every filter on it, which is expensive for parsing. The
    optimizer does not inline through a generator, so exploding a single-element array acts as a barrier.
    """
    return explode(array(expr))

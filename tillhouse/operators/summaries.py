"""Aggregates derived from additive sums, so stored groups can be updated incrementally without rereading sales."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, struct
from pyspark.sql.types import DataType, StructType

SUMS_COLUMN = "_sums"


@dataclass(frozen=True)
class SummarySpec:
    """An incremental aggregate: `terms` maps a row's sign (1 or -1) to additive measures, `figures` sums to metrics.

    The sums always include `sales`, the group's row count.
    """

    keys: tuple[str, ...]
    terms: Callable[[Column], Mapping[str, Column]]
    figures: Callable[[Column], Mapping[str, Column]]

    def of(self, sales: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Return each group's keys, exact `_sums` and metrics. Rows flagged `_removed` are subtracted."""
        sign = expr("if(_removed, -1L, 1L)" if "_removed" in sales.columns else "1L")
        measures = struct(
            sign.alias("sales"),
            *(measure.alias(name) for name, measure in self.terms(sign).items())
        )
        return self._added_up(sales.withColumn(SUMS_COLUMN, measures), *extra_aggs)

    def changes(self, stored_df: DataFrame, increment_df: DataFrame) -> DataFrame:
        """Return the groups in `increment_df` merged with their stored sums. Groups left empty are flagged `_removed`."""
        combined_df = increment_df.withColumn("_touched", lit(True)).unionByName(
            stored_df, allowMissingColumns=True
        )
        merged_df = self._added_up(combined_df, bool_or("_touched").alias("_touched"))
        return (
            merged_df.filter("_touched")
            .drop("_touched")
            .withColumn("_removed", col(SUMS_COLUMN)["sales"] == 0)
        )

    def _added_up(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        sums = _sum_nested(col(SUMS_COLUMN), df.schema[SUMS_COLUMN].dataType).alias(
            SUMS_COLUMN
        )
        return (
            df.groupBy(*self.keys)
            .agg(sums, *extra_aggs)
            .withColumns(self.figures(col(SUMS_COLUMN)))
        )


def _sum_nested(column: Column, dtype: DataType) -> Column:
    if not isinstance(dtype, StructType):
        return F.sum(column)
    return struct(
        *(
            _sum_nested(column[field.name], field.dataType).alias(field.name)
            for field in dtype
        )
    )

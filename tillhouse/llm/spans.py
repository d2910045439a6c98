"""Document spans, represented as (row_key, start, end) rows with an exclusive end."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans. Return (row_key, spans) with the spans sorted by start."""
    window_spec = "PARTITION BY row_key ORDER BY start, end"
    prev_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans.select("row_key", "start", "end")
        .distinct()
        .selectExpr("*", f"if(start <= {prev_max_end}, NULL, start) AS opens")
        .selectExpr(
            "row_key",
            f"max(opens) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS run_start",
            "end",
        )
        .groupBy("row_key", "run_start")
        .agg(F.max("end").alias("end"))
        .groupBy("row_key")
        .agg(expr("sort_array(collect_list(struct(run_start AS start, end))) AS spans"))
    )

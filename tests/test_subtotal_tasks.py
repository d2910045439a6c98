"""Test that a cube's distinct customer counts are computed in tasks of bounded size."""

from pyspark.sql.functions import expr

from tests.support import at, collect_multiset, physical_plan, sale, sales
from tillhouse.analytics.revenue import subtotals
from tillhouse.functions.times import utc_month


def test_subtotals_scale_partitions_with_cell_count_and_match_builtin_cube(spark):
    customer_ids = [None, "", *map(str, range(98))]
    dimension_values = [(0, "WEB", "A"), (0, None, "A"), (40, "WEB", None)]
    rows = [
        sale(
            customer_id=customer_id,
            sold_at=at(days=day),
            channel=channel,
            category=category,
        )
        for customer_id in customer_ids
        for day, channel, category in dimension_values
    ]
    sales_df = sales(
        spark, [*rows, *rows[:50], sale(customer_id=None, channel="NOBODY")]
    ).coalesce(2)
    cube_df = subtotals(sales_df, cells_per_task=4)
    expected_partitions = max(76, spark.sparkContext.defaultParallelism)
    assert f", {expected_partitions}), REPARTITION_BY_NUM" in physical_plan(cube_df)

    measures = (
        "int(grouping_id()) total_level",
        "count(*) order_count",
        "sum(quantity) units_sold",
    )
    measures += (
        "count(DISTINCT nullif(customer_id, '')) customer_count",
        "sum(line_total) revenue",
    )
    builtin_cube = sales_df.withColumn("sale_month", utc_month("sold_at")).cube(
        "sale_month", "channel", "category"
    )
    assert collect_multiset(cube_df) == collect_multiset(
        builtin_cube.agg(*map(expr, measures)), *cube_df.columns
    )

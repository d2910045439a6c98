"""K-means clustering over plain numeric columns."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit

from tillhouse.settings import get_shuffle_partitions


def assign_clusters(
    df: DataFrame,
    key: str,
    features: Sequence[Column],
    num_clusters: int,
    output_col: str,
    seed: int,
    passes: int,
) -> DataFrame:
    """Add a cluster ID in [0, `num_clusters`) as `output_col`. Rows with equal features get the same ID.

    K-means initialisation depends on row order. Repartitioning and sorting by the unique `key` makes the result
    deterministic for given rows and seed, regardless of how the input is partitioned or ordered.
    """
    if df.isEmpty():
        return df.withColumn(output_col, lit(0))
    points = df.withColumn("_point", array_to_vector(array(*features)))
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(k=num_clusters, seed=seed, maxIter=passes, tol=0.01, solver="row")
    kmeans.setFeaturesCol("_point").setPredictionCol(output_col)
    sorted_points = points.repartition(
        get_shuffle_partitions(df.sparkSession), key
    ).sortWithinPartitions(key)
    return kmeans.fit(sorted_points).transform(points).drop("_point")

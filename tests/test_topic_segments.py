"""Test that a single topic segment is read in parallel. The payloads are synthetic."""


def test_large_message_file_is_split_across_partitions(spark, topic, configure):
    configure("spark.sql.files.maxPartitionBytes", "4m")
    topic.send(
        spark.range(0, 150_000, numPartitions=1).selectExpr(
            "binary(sha2(string(id), 512)) AS value"
        )
    )
    rows_per_partition = dict(
        topic.read(spark)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(rows_per_partition.values()) == 150_000
        and max(rows_per_partition.values()) < 60_000
    )

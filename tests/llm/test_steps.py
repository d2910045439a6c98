import pyarrow as pa

from tests.support import collect_tuples
from tillhouse.llm.steps import settle

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_arrow_batch_size_is_capped_for_long_texts(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})

    original_limit = spark.conf.get(MAX_BATCH_BYTES_CONF)
    texts_df = spark.range(0, 2000, numPartitions=1).selectExpr(
        "lpad(string(id), 10000, 'x') AS text"
    )
    row_counts, byte_sizes = zip(
        *collect_tuples(
            settle(texts_df.mapInArrow(measure_batches, "rows long, bytes long"))
        ),
        strict=True
    )
    assert sum(row_counts) == 2000 and max(byte_sizes) < 5 << 20
    assert spark.conf.get(MAX_BATCH_BYTES_CONF) == original_limit

"""Spark helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import copy_context
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import lengths_to_offsets, run_start_mask
from tillhouse.operators.joins import join_lookup
from tillhouse.storage.scratch import materialize, scratch_scope

ColumnBatch = Mapping[str, object]

# NumPy processing uses tens of bytes per byte of text, so this keeps a Python worker at around 100 MB.
SLICE_SIZE = 1 << 20
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Sending a batch to Python copies it several times into off-heap buffers that are retained for reuse.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_SIZE),
}


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def row_key() -> Column:
    """Return a surrogate key hashed from both id and text, so that null and duplicate ids are safe to join on."""
    id_and_text = concat(
        coalesce(col("doc_id").cast("string"), lit("")), lit(":"), text_or_empty()
    )
    return unhex(substring(sha2(id_and_text, 256), 1, 32)).alias("row_key")


def join_document_columns(
    docs: DataFrame, lookup: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Left join `lookup` to `docs` on `row_key` and add `columns`, replacing existing columns of the same name.

    The expressions may reference the fields of the `document` struct and the columns of `lookup`, which must have at
    most one row per `row_key`.
    """
    keyed = docs.select(struct("*").alias("document"), row_key())
    return flatten_struct(
        join_lookup(keyed, lookup, ["row_key"], "left"), "document", columns
    )


def flatten_struct(
    df: DataFrame, struct_col: str, columns: Mapping[str, Column]
) -> DataFrame:
    """Expand `struct_col`, which wraps the caller's columns to avoid name collisions, and add or replace `columns`."""
    updated_struct = col(struct_col)
    for name, value in columns.items():
        updated_struct = updated_struct.withField(name, value)
    return df.select(updated_struct.alias(struct_col)).select(f"{struct_col}.*")


def settle(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and have Spark clean up the upstream shuffle files immediately."""
    with _use_step_settings(df.sparkSession):
        return materialize(df)


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope whose materialized tables and shuffle files are cleaned up on exit.

    Yields a function like `settle` for results that must outlive the scope.
    """
    outer_context = copy_context()
    with scratch_scope(spark), _use_step_settings(spark):
        yield lambda df: outer_context.run(materialize, df)


@contextmanager
def _use_step_settings(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _STEP_SETTINGS}
    for key, value in _STEP_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _release_unused_memory() -> None:
    """Release unused memory. Workers are reused, so the Arrow and NumPy allocators would each stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `size` bytes or elements in `column`. A single value is never split."""
    _release_unused_memory()
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        starts = np.flatnonzero(
            run_start_mask(lengths_to_offsets(lengths.to_numpy())[:-1] // size)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
    _release_unused_memory()


def map_slices(
    df: DataFrame,
    column: str,
    func: Callable[[pa.RecordBatch], ColumnBatch],
    schema: str,
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply `func` to batches of rows bounded by the size of `column`, which must not contain nulls."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column, size):
            yield pa.record_batch(func(batch), arrow_schema)

    return df.mapInArrow(map_partition, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], ColumnBatch], schema: str
) -> DataFrame:
    """Apply `func` to each group of rows. The caller must ensure that every group fits in memory."""
    arrow_schema = ddl_to_arrow_schema(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(func(group), arrow_schema), schema
    )


def replicate_to_tiles(df: DataFrame, block: Column, num_partners: Column) -> DataFrame:
    """Replicate each row to every `tile` that pairs its `block` with one of the blocks 0 to `num_partners` - 1.

    This lets a group that is too large for one task be compared two blocks at a time without missing any pair.
    """
    replicated = df.withColumn("block", block).withColumn(
        "partner", explode(sequence(lit(0), num_partners - 1))
    )
    tile = expr(
        "shiftleft(bigint(least(block, partner)), 32) + greatest(block, partner)"
    )
    return replicated.withColumn("tile", tile).drop("partner")


class WorkerCache:
    """Lazily builds an object once per Python worker from a small broadcast source and caches it across tasks."""

    def __init__(self, spark: SparkSession, source: object, factory: Callable):
        self._shelf = spark.sparkContext.broadcast({"source": source})
        self._build = factory

    def get(self):
        cache = self._shelf.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]

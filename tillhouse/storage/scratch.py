"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import WarehouseError
from tillhouse.storage.files import HadoopFileSystem

_RUN_FOLDER = f"tillhouse-{uuid4().hex}"
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may do without the setting."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if spark_context.master.split("[")[0] != "local":
            raise WarehouseError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillhouse-")
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is deleted when the enclosing `scratch_scope`, or otherwise the application, exits."""
    parent = _scope_folder.get() or f"{get_checkpoint_dir(spark)}/{_RUN_FOLDER}"
    fs = HadoopFileSystem(spark, parent)
    if not fs.exists(parent):
        fs.make_folder(parent)
        fs.remove_on_exit(parent)
    return f"{parent}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data written inside the block on exit, so that long-running jobs do not accumulate it."""
    folder = new_scratch_path(spark, "scope")
    fs = HadoopFileSystem(spark, folder)
    fs.make_folder(folder)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs.remove(folder)


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write `rows` to Parquet and read it back, for a truncated lineage, column pruning and accurate size statistics.

    The result is bound to the `reader` session, which defaults to the session of `rows`.
    """
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_partitions(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a reliable checkpoint, preserving its partitioning and the order within each partition."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()

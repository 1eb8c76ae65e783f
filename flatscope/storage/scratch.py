"""Scratch storage for intermediate results in the cluster's shared checkpoint folder.

Results are written as Parquet rather than cached, so they survive executor loss, support
column pruning, and give the optimizer accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from flatscope.storage.files import hadoop_path, parquet_writer

_active_scope: ContextVar[str | None] = ContextVar("open_scope", default=None)
_process_folders: dict[str, str] = {}


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up when the enclosing ``scratch_scope``, or else the application, exits."""
    return f"{_active_scope.get() or _process_folder(spark)}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, repetitive: bool = False) -> DataFrame:
    """Write ``df`` to Parquet and read it back to truncate its lineage. See ``parquet_writer`` for ``repetitive``."""
    path = scratch_folder(df.sparkSession)
    parquet_writer(df, repetitive).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so it does not accumulate in long-running streams."""
    folder = scratch_folder(spark)
    token = _active_scope.set(folder)
    try:
        yield
    finally:
        _active_scope.reset(token)
        file_system, jvm_path = hadoop_path(spark, folder)
        file_system.delete(jvm_path, True)


def _process_folder(spark: SparkSession) -> str:
    """Get or create this process's scratch folder, which is deleted on exit."""
    checkpoint_dir = _shared_folder(spark)
    if checkpoint_dir not in _process_folders:
        folder = f"{checkpoint_dir}/flatscope-{uuid.uuid4().hex}"
        file_system, jvm_path = hadoop_path(spark, folder)
        file_system.mkdirs(jvm_path)
        file_system.deleteOnExit(jvm_path)
        _process_folders[checkpoint_dir] = folder
    return _process_folders[checkpoint_dir]


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flatscope-"))
    return sc.getCheckpointDir()

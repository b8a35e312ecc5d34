"""Working space for intermediate tables, inside the shared folder named by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from ledgerspark.sources.filesystem import FileSystem

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors, valid until the ``scratch_scope`` or the application ends."""
    return f"{_get_scratch_root(spark)}/{label}-{uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch space for reuse. The result has truncated lineage and survives executor loss."""
    return _write_and_read(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def scratch_scope(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Store the block's intermediate tables in a temporary folder that is deleted on exit.

    Yields a function like ``materialize`` for results that must outlive the block.
    """
    parent_folder = _get_scratch_root(spark)
    with FileSystem(spark, parent_folder).temporary_folder(
        parent_folder
    ) as temp_folder:
        token = _scope_folder.set(temp_folder)
        try:
            yield lambda df, label: _write_and_read(
                df, f"{parent_folder}/{label}-{uuid4().hex}"
            )
        finally:
            _scope_folder.reset(token)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. It is required except in local mode, which falls back to the system temp folder."""
    configured = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        return configured
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write to Parquet and read it back, removing the unneeded shuffle files without waiting for garbage collection."""
    spark = df.sparkSession
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_value)
    return spark.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    return _scope_folder.get() or _create_app_folder(
        spark.sparkContext, get_checkpoint_folder(spark)
    )


@cache
def _create_app_folder(context: SparkContext, shared: str) -> str:
    return FileSystem(context, shared).create_temporary_folder(shared)

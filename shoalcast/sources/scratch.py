"""Intermediate tables stored in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from shoalcast.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folders: ContextVar[list[str] | None] = ContextVar("scope_folders", default=None)
_checkpoint_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if configured_dir:
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    with _checkpoint_lock:
        if sc.getCheckpointDir() is None:
            if sc.master != "local" and not sc.master.startswith("local["):
                raise ValueError(
                    f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoalcast-"))
        return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Enable checkpointing so long fits truncate lineage and avoid recomputing on executor loss."""
    checkpoint_dir = get_checkpoint_dir(spark)
    with _checkpoint_lock:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(checkpoint_dir)


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/shoalcast/{prefix}-{uuid.uuid4().hex}"


def freeze(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a scratch table so that all downstream steps read the same rows.

    Unlike an RDD checkpoint, Parquet supports column pruning and gives the planner size statistics.
    """
    return _materialize_to_parquet(df, new_scratch_dir(df.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and delete the intermediate scratch tables it created."""
    result_dir = new_scratch_dir(spark)
    with scratch_scope(spark):
        return _materialize_to_parquet(build_df(), result_dir)


def leaves_only_its_result(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a query in `materialize_with_cleanup`. Its first argument must be the Spark session."""

    @wraps(query)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        return materialize_with_cleanup(spark, lambda: query(spark, *args, **kwargs))

    return wrapper


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that `freeze` created inside the block.

    For jobs that write out their results. DataFrames reading these tables must not outlive the block.
    """
    scratch_dirs: list[str] = []
    token = _scope_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for scratch_dir in scratch_dirs:
            file_system, path = files.resolve_hadoop_path(spark, scratch_dir)
            file_system.delete(path, True)


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path, registered for cleanup with the active `scratch_scope`, if any."""
    scratch_dir = new_checkpoint_path(spark, "frozen")
    if (scratch_dirs := _scope_folders.get()) is not None:
        scratch_dirs.append(scratch_dir)
    return scratch_dir


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

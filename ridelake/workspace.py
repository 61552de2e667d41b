"""Materialise intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import gc
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ridelake.sources.folders import Folder

T = TypeVar("T")

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"Set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridelake-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's directory on shared storage."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_root(spark)}/ridelake-{app_id}/{prefix}-{uuid.uuid4().hex}"


def pin(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialise ``rows`` as Parquet and return a DataFrame that reads it back.

    This truncates the lineage and gives the planner actual file sizes, so it broadcasts the result
    only if it is small and shuffles it otherwise. The files are kept because downstream DataFrames
    may read them at any time; use ``Scratch`` for intermediates that no result depends on.
    """
    return _materialise(rows, new_temp_path(rows.sparkSession, "pinned"), compression)


class Scratch:
    """Context manager that materialises temporary DataFrames and deletes their files on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, new_temp_path(spark, "scratch"))

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def pin(self, rows: DataFrame) -> DataFrame:
        """Materialise ``rows`` and return a DataFrame that is valid until the context exits."""
        return _materialise(rows, f"{self._folder.path}/{uuid.uuid4().hex}")


class LoopState:
    """Checkpointed state of an iterative job. Only the latest iteration is retained."""

    def __init__(self, rows: DataFrame):
        self._folder = Folder(
            rows.sparkSession, new_temp_path(rows.sparkSession, "loop")
        )
        self._step = 0
        self.rows = _materialise(rows, self._folder.child("0").path)

    def advance(self, rows: DataFrame) -> None:
        """Checkpoint the next state. DataFrames derived from the previous one can no longer be read."""
        previous_dir = self._folder.child(str(self._step))
        self._step += 1
        self.rows = _materialise(rows, self._folder.child(str(self._step)).path)
        previous_dir.remove()


def release_shuffles(spark: SparkSession) -> None:
    """Trigger Python and JVM garbage collection so that Spark cleans up unreferenced shuffle files."""
    gc.collect()
    spark._jvm.java.lang.System.gc()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _materialise(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

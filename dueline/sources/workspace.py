"""Scratch space on the cluster's shared storage, where results survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from dueline.sources.filesystem import make_temp_folder

T = TypeVar("T")

_MAX_CONCURRENT_ACTIONS = 16

# Parquet v2 delta-encodes ascending numbers. Small row groups keep highly compressed files splittable across tasks.
_SCRATCH_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(16 << 20),
}

# Maps each scratch folder in the innermost scope to its cleanup callback.
_scope: ContextVar[dict[str, Callable[[], None]] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dueline-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def make_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder under the shared root, deleted when its scratch scope (or else the application) exits."""
    path, cleanup = make_temp_folder(spark, get_shared_root(spark), prefix)
    if (scope := _scope.get()) is not None:
        scope[path] = cleanup
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit. DataFrames backed by them become unreadable."""
    scope: dict[str, Callable[[], None]] = {}
    token = _scope.set(scope)
    try:
        yield
    finally:
        _scope.reset(token)
        for cleanup in scope.values():
            cleanup()


def frees_scratch[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job to delete the scratch folders it creates, except those its result still reads."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_scope = _scope.get()
        with scratch_scope():
            result_df = job(*args, **kwargs)
            scope = _scope.get()
            input_segments = {
                segment
                for file in result_df.inputFiles()
                for segment in file.split("/")
            }
            retained = {
                path: scope.pop(path)
                for path in list(scope)
                if path.rpartition("/")[2] in input_segments
            }
            if outer_scope is not None:
                outer_scope.update(retained)
        return result_df

    return wrapper


def resolve_output_folder(
    spark: SparkSession, output: str | None, prefix: str = "output"
) -> str:
    """Return ``output`` if given, otherwise a new temporary folder that lasts until the application exits."""
    return (
        str(output)
        if output
        else make_temp_folder(spark, get_shared_root(spark), prefix)[0]
    )


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    rows.write.options(**options).parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    table_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return table_df.select(*rows.columns) if partition_by else table_df


def materialize(
    rows: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Write the rows to a scratch Parquet table and return a DataFrame that reads it back.

    Unlike caching, this truncates the lineage and survives executor loss. Readers benefit from
    column pruning, and the optimizer sees the actual size when it picks a join strategy.
    """
    return write_table(
        rows,
        f"{make_scratch_folder(rows.sparkSession, prefix)}/rows",
        partition_by,
        **_SCRATCH_OPTIONS,
    )


@contextmanager
def side_by_side(
    spark: SparkSession,
) -> Iterator[Callable[[Callable[[], T]], Future[T]]]:
    """Yield a function that submits Spark actions asynchronously, so straggler tasks don't leave the cluster idle.

    On exit, wait for all actions, including those submitted by other actions, and raise the first error.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:

        def submit(action: Callable[[], T]) -> Future[T]:
            future = pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            futures.append(future)
            return future

        yield submit
        for future in futures:
            future.result()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with side_by_side(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]

"""Helpers for reading document tables, keying their rows and materializing intermediate results.

A document table has an integer ``doc_id`` and a ``text``. Either may be null or duplicated, so
operators identify a row by its ``doc_id`` and ``row_key``, a hash that only needs to distinguish
texts with the same id. Rows with the same id and text are occurrences of a single document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from dueline.session import enable_skew_join_optimization
from dueline.sources.workspace import make_scratch_folder, scratch_scope, write_table

DOCUMENT_KEY = ["row_key", "doc_id"]

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_session(spark: SparkSession) -> None:
    """Enable skew join optimization and small Arrow batches, unless the session is explicitly configured otherwise."""
    enable_skew_join_optimization(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name.parquet`` from a corpus folder."""
    configure_session(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``row_key``, ``doc_id`` and ``text``, to avoid name collisions with an operator's own columns."""
    configure_session(docs.sparkSession)
    return docs.select(
        _row_key().alias("row_key"),
        col("doc_id").cast("long"),
        col("text").cast("string"),
    )


def join_annotations(docs: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Left-join annotations (at most one row per document), replacing existing columns with the same names."""
    join_key, docs, annotations_df = _with_join_key(docs, annotations_df)
    return (
        docs.drop(*(name for name in annotations_df.columns if name not in join_key))
        .join(annotations_df, join_key, "left")
        .drop(*join_key)
    )


def filter_documents(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Keep one row per document in ``selected_df``, with all of its columns. The texts are shuffled once."""
    join_key, docs, selected_df = _with_join_key(
        docs, selected_df.select(*DOCUMENT_KEY)
    )
    return (
        docs.dropDuplicates(join_key)
        .join(selected_df, join_key, "left_semi")
        .drop(*join_key)
    )


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize the DataFrame in the cluster's shared folder, so it is computed once and survives executor loss."""
    return store_result(df.sparkSession, label, lambda: df)


def store_result(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` like :func:`store`, then delete the intermediate tables it stored."""
    path = f"{make_scratch_folder(spark, label)}/rows"
    with scratch_scope(), _shuffle_cleanup_enabled(spark):
        return write_table(compute(), path, compression="zstd")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. A table's shuffle files are never read again once it is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _row_key() -> Column:
    return xxhash64(col("doc_id").cast("long"), col("text").cast("string"))


def _with_join_key(
    docs: DataFrame, annotations_df: DataFrame
) -> tuple[list[str], DataFrame, DataFrame]:
    """Add a non-null join key to both DataFrames, using column names that do not collide with those of ``docs``.

    Annotations grow with the corpus, so they are never broadcast, and a trial run gets the same plan as a full run.
    """
    prefix = "key_"
    while any(name.lower().startswith(prefix) for name in docs.columns):
        prefix += "_"
    join_key = [prefix + name for name in DOCUMENT_KEY]
    doc_id = coalesce(col("doc_id").cast("long"), lit(0))
    return (
        join_key,
        docs.withColumns(dict(zip(join_key, (_row_key(), doc_id)))),
        annotations_df.withColumns(dict(zip(join_key, (col("row_key"), doc_id))))
        .drop(*DOCUMENT_KEY)
        .hint("merge"),
    )

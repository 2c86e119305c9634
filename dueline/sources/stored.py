"""Parquet tables that persist across runs, with idempotent writes that are safe to retry after a failure."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from dueline.operators.relational import with_columns, union_by_name
from dueline.sources.filesystem import is_complete, list_names


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned by batch ID, with one folder per batch.

    A batch is committed once its write completes and is immutable after that, so readers never see
    partial batches and retries are idempotent. Reads return ``None`` if no batch is committed.
    Passing ``before`` restricts a read to batches with a lower ID.
    """

    spark: SparkSession
    path: str

    def _folder(self, batch: int) -> str:
        return f"{self.path}/batch={batch}"

    def has(self, batch: int) -> bool:
        return is_complete(self.spark, self._folder(batch))

    def write(self, batch: int, rows: DataFrame) -> None:
        if not self.has(batch):
            writer = rows.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.parquet(self._folder(batch), mode="overwrite", compression="zstd")

    def _newest_first(self, before: int | None) -> Iterator[int]:
        batch_ids = (
            int(name[6:])
            for name in list_names(self.spark, self.path)
            if name.startswith("batch=")
        )
        candidate_ids = (
            batch for batch in batch_ids if before is None or batch < before
        )
        return filter(self.has, sorted(candidate_ids, reverse=True))

    def last_batch(self, before: int | None = None) -> int | None:
        return next(self._newest_first(before), None)

    def next_batch(self, default: int = 0) -> int:
        last_id = self.last_batch()
        return default if last_id is None else last_id + 1

    def read(self, batch_ids: Iterable[int]) -> DataFrame | None:
        """Read the given batches, including the ``batch`` partition column."""
        folders = [self._folder(batch) for batch in batch_ids]
        return (
            self.spark.read.option("basePath", self.path).parquet(*folders)
            if folders
            else None
        )

    def batch(self, batch: int) -> DataFrame:
        return self.spark.read.parquet(self._folder(batch))

    def appended(self, before: int | None = None) -> DataFrame | None:
        """Read all committed batches as one append-only table."""
        df = self.read(self._newest_first(before))
        return None if df is None else df.drop("batch")

    def latest(self, before: int | None = None) -> DataFrame | None:
        """Read only the latest batch, for tables where each batch is a full snapshot."""
        batch = self.last_batch(before)
        return None if batch is None else self.batch(batch)


@dataclass(frozen=True)
class KeyedTable(BatchTable):
    """A merge-on-read table: batches hold changed rows, and the latest row per key is current.

    The first batch in each interval of ``fold_every`` is compacted into a full snapshot. This bounds
    the number of batches a read has to merge and allows all earlier batches to be archived.
    """

    key: Sequence[str]
    fold_every: int = 16

    def upsert(self, batch: int, updates_df: DataFrame) -> None:
        previous_id = self.last_batch(batch)
        if (
            previous_id is not None
            and previous_id // self.fold_every != batch // self.fold_every
        ):
            updates_df = self._newest(
                union_by_name(
                    [self.since_fold(batch), with_columns(updates_df, batch=str(batch))]
                )
            )
        self.write(batch, updates_df)

    def current(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame | None:
        """Return the latest row per key, optionally semi-joined to the key columns in ``matching``."""
        df = self.since_fold(before)
        if df is None:
            return None
        return self._newest(
            df if matching is None else df.join(matching, matching.columns, "left_semi")
        )

    def since_fold(self, before: int | None) -> DataFrame | None:
        """Read all row versions from the last compaction onward, with their ``batch``. Requires no shuffle."""
        _, batch_ids = next(
            groupby(self._newest_first(before), lambda batch: batch // self.fold_every),
            (None, ()),
        )
        return self.read(batch_ids)

    def _newest(self, rows: DataFrame) -> DataFrame:
        key = ", ".join(self.key)
        ranked_df = with_columns(
            rows,
            age=f"row_number() OVER (PARTITION BY xxhash64({key}), {key} ORDER BY batch DESC)",
        )
        return ranked_df.filter("age = 1").drop("age", "batch")


@dataclass(frozen=True)
class BatchLedger(BatchTable):
    """Tracks the input keys assigned to each batch of a job, so later runs can process incrementally.

    Keys are recorded before the batch is processed. A retried batch therefore gets the same rows,
    even if the input has grown since.
    """

    key: Sequence[str]
    first_batch: int = 0

    def pending(
        self,
        rows: DataFrame,
        split: Callable[[DataFrame, int], Sequence[DataFrame]],
        num_initial_batches: int,
    ) -> Iterator[tuple[int, DataFrame]]:
        """Yield the last recorded batch, which may be incomplete, then new batches of unassigned rows.

        The initial load is ``split`` into ``num_initial_batches`` parts; each later increment is one batch.
        """
        # Wrap the join key in a struct to make the joins null-safe.
        keyed_df = with_columns(rows, entry=f"struct({', '.join(self.key)})")

        def get_batch_input(batch: int) -> tuple[int, DataFrame]:
            return batch, keyed_df.join(self.batch(batch), "entry", "left_semi").drop(
                "entry"
            )

        new_df = keyed_df
        next_id = self.next_batch(self.first_batch)
        if next_id > self.first_batch:
            yield get_batch_input(next_id - 1)
            new_df = keyed_df.join(self.appended(), "entry", "left_anti")
            if new_df.isEmpty():
                return
        num_splits = self.first_batch + num_initial_batches - next_id
        for batch, batch_df in enumerate(
            split(new_df, num_splits) if num_splits > 1 else [new_df], next_id
        ):
            self.write(batch, batch_df.select("entry").distinct())
            yield get_batch_input(batch)

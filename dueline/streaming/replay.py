"""Backfill a streaming job by replaying existing tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dueline.operators.relational import aggregate_by
from dueline.sources.stored import BatchTable
from dueline.streaming.job import StreamJob

DEFAULT_DELIVERIES = 3


def read_inbox(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet files under ``path`` recursively as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def split_by_arrival_order(
    df: DataFrame, sequence_col: str, num_splits: int
) -> list[DataFrame]:
    """Split the rows deterministically into consecutive ranges of ``sequence_col``."""
    min_seq, max_seq = aggregate_by(
        df,
        [],
        first=f"coalesce(min({sequence_col}), 0)",
        last=f"coalesce(max({sequence_col}), 0)",
    ).first()
    bounds = [
        min_seq + (max_seq - min_seq + 1) * index // num_splits
        for index in range(num_splits + 1)
    ]
    return [
        df.filter(f"{sequence_col} BETWEEN {start} AND {end - 1}")
        for start, end in zip(bounds, bounds[1:])
    ]


@dataclass(frozen=True)
class ReplaySource:
    """Rows to replay, with their stream ``schema`` and an optional arrival sequence column, ``number``."""

    schema: str
    rows: DataFrame
    number: str | None = None

    def not_in(self, inbox: BatchTable) -> DataFrame:
        source_df = _cast_to_schema(self.rows, self.schema)
        delivered_df = inbox.appended()
        if delivered_df is None:
            return source_df
        return (
            source_df.join(delivered_df, self.number, "left_anti")
            if self.number
            else source_df.exceptAll(delivered_df)
        )

    def split(self, df: DataFrame, num_splits: int) -> list[DataFrame]:
        if self.number:
            return split_by_arrival_order(df, self.number, num_splits)
        return [
            df.filter(f"pmod(xxhash64(*), {num_splits}) = {bucket}")
            for bucket in range(num_splits)
        ]


def replay(
    job: StreamJob, *sources: ReplaySource, num_deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Replay the source rows that are not yet in the job's inboxes and return the job's result.

    The initial load is split into ``num_deliveries`` batches; each later increment is one batch. After
    each delivery the job processes all available data and stops, as it would under a scheduler.
    """
    inboxes = [
        BatchTable(job.spark, f"{job.folder}/inbox_{index}")
        for index in range(len(sources))
    ]

    def process_available() -> None:
        job.catch_up(
            *(
                read_inbox(job.spark, inbox.path, source.schema)
                for inbox, source in zip(inboxes, sources)
            )
        )

    num_completed = min(inbox.next_batch() for inbox in inboxes)
    pending_dfs = [source.not_in(inbox) for inbox, source in zip(inboxes, sources)]
    if num_completed >= num_deliveries and all(df.isEmpty() for df in pending_dfs):
        process_available()
        return job.result()
    for batch_dfs in zip(
        *(
            source.split(df, max(num_deliveries - num_completed, 1))
            for source, df in zip(sources, pending_dfs)
        )
    ):
        for inbox, batch_df in zip(inboxes, batch_dfs):
            inbox.write(inbox.next_batch(), batch_df)
        process_available()
    return job.result()


def _cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    columns = (column.split() for column in schema.split(","))
    return df.selectExpr(
        *(f"try_cast({name} AS {data_type}) AS {name}" for name, data_type in columns)
    )

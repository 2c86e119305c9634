"""Exact deduplication using collision-free block ids, so there are no false positives.

Texts are split into fixed-size blocks. Sorting groups equal blocks, and each gets an integer id: the
position of its first occurrence in sort order. Adjacent ids are then paired and given new ids in the
same way, halving every document until one id is left. Two documents end with the same id at the
same level if and only if their bytes are equal.

The texts are shuffled once. Later levels hold a few integers per block, and halve in size each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from dueline.llm.corpus import (
    DOCUMENT_KEY,
    join_annotations,
    filter_documents,
    select_keyed_texts,
    store,
    store_result,
)
from dueline.llm.words import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    expand_ranges,
)
from dueline.operators.relational import (
    with_columns,
    aggregate_for_join,
    union_by_name,
    aggregate_by,
)

BLOCK_BYTES = 1024

# Per symbol: the document key, the document's row count, its symbol count at this level, and the symbol's index.
_POSITION_COLUMNS = [*DOCUMENT_KEY, "listings", "width", "position"]
_POSITION_SCHEMA = ", ".join(f"{name} long" for name in _POSITION_COLUMNS)


def mark_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add or replace ``keep_id``, ``group_size`` and ``kept`` on every row.

    Texts are duplicates if they are identical after ASCII lowercasing, with null treated as empty.
    Each duplicate group keeps its largest ``doc_id``, with null ids sorting lowest; ties between text
    variants under that id are broken deterministically. ``group_size`` counts rows. Rows with the
    same id and text all get the same result.
    """
    return join_annotations(docs, _verdicts(docs, block_bytes))


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Keep exactly one row per group found by :func:`mark_exact_duplicates`, with its columns unchanged."""
    return filter_documents(docs, _verdicts(docs, block_bytes).filter("kept"))


def assign_content_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return each document's content id (``level``, ``name``) and row count (``listings``).

    Ids are only comparable within a single call.
    """
    levels = [
        assign_symbol_ids(_split_into_blocks(select_keyed_texts(docs), block_bytes))
    ]
    max_width = levels[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_width - 1).bit_length()):
        levels.append(
            assign_symbol_ids(_pair_adjacent_ids(levels[-1].filter("width > 1")))
        )
    final_ids_df = union_by_name(
        with_columns(df.filter("width = 1"), level=str(level))
        for level, df in enumerate(levels)
    )
    return aggregate_by(
        final_ids_df, [*DOCUMENT_KEY, "level", "name"], listings="sum(listings)"
    )


def assign_symbol_ids(
    symbols_df: DataFrame, sort_prefix: str = "xxhash64(symbol)"
) -> DataFrame:
    """Replace each binary ``symbol`` with an integer id, ``name``. Ids are equal if and only if the symbols are.

    The sort compares ``sort_prefix``, any compact function of the symbol, before the bytes. Range
    partitioning therefore samples only numbers, and a skewed symbol is spread across partitions by
    row key and position. Each partition reports its boundary symbols, and those that span partitions
    are remapped to their smallest id.
    """
    sorted_df = with_columns(symbols_df, lead=sort_prefix).repartitionByRange(
        "lead", "row_key", "position"
    )
    sorted_df = with_columns(
        sorted_df.sortWithinPartitions("lead", "symbol"),
        name="monotonically_increasing_id()",
    )
    ids_df = store(
        sorted_df.mapInArrow(
            _assign_ids_in_partition, f"{_POSITION_SCHEMA}, name long, at_end binary"
        ),
        "names",
    )
    boundary_df = ids_df.filter("at_end IS NOT NULL").selectExpr(
        "name", "min(name) OVER (PARTITION BY at_end) AS first_name"
    )
    # Safe to broadcast: about one row per sort partition, regardless of the data.
    id_mapping_df = broadcast(boundary_df.filter("name != first_name"))
    return (
        ids_df.filter("at_end IS NULL")
        .join(id_mapping_df, "name", "left")
        .selectExpr(*_POSITION_COLUMNS, "coalesce(first_name, name) AS name")
    )


def _verdicts(docs: DataFrame, block_bytes: int) -> DataFrame:
    ids_df = store_result(
        docs.sparkSession, "identities", lambda: assign_content_ids(docs, block_bytes)
    )
    groups_df = aggregate_for_join(
        ids_df,
        ["level", "name"],
        keeper="max(struct(doc_id, row_key))",
        group_size="sum(listings)",
    )
    return ids_df.join(groups_df, ["level", "name"]).selectExpr(
        *DOCUMENT_KEY,
        "keeper.doc_id AS keep_id",
        "group_size",
        "keeper = struct(doc_id, row_key) AS kept",
    )


def _split_into_blocks(texts_df: DataFrame, block_bytes: int) -> DataFrame:
    """Lowercase the texts and split them into fixed-size blocks. An empty text yields one empty block."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lowercased = pc.ascii_lower(batch["text"].fill_null("")).cast(pa.binary())
            block_counts = np.maximum(
                -(
                    -pc.binary_length(lowercased).to_numpy().astype(np.int64)
                    // block_bytes
                ),
                1,
            )
            blocks = [
                text[i : i + block_bytes]
                for text in lowercased.to_pylist()
                for i in range(0, len(text) or 1, block_bytes)
            ]
            doc_indices = offsets_to_parent_indices(lengths_to_offsets(block_counts))
            doc_columns = [
                *batch.select(DOCUMENT_KEY).take(doc_indices).columns,
                np.ones_like(doc_indices),
                block_counts[doc_indices],
            ]
            yield pa.record_batch(
                [
                    *doc_columns,
                    expand_ranges(0, block_counts),
                    pa.array(blocks, pa.binary()),
                ],
                [*_POSITION_COLUMNS, "symbol"],
            )

    return texts_df.mapInArrow(split_batches, f"{_POSITION_SCHEMA}, symbol binary")


def _pair_adjacent_ids(ids_df: DataFrame) -> DataFrame:
    """Build the next level's symbols from pairs of adjacent ids. A trailing unpaired id forms its own symbol."""
    paired_df = with_columns(
        ids_df,
        is_left="position % 2 = 0",
        width="(width + 1) DIV 2",
        position="position DIV 2",
    )
    pair_ids_sql = (
        "max(name) FILTER (WHERE is_left), max(name) FILTER (WHERE NOT is_left)"
    )
    return aggregate_by(
        paired_df,
        [*DOCUMENT_KEY, "width", "position"],
        listings="sum(listings) FILTER (WHERE is_left)",
        symbol=f"CAST(concat_ws(' ', {pair_ids_sql}) AS binary)",
    )


def _assign_ids_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Give each row the id of its symbol's first occurrence in the partition.

    Then emit a boundary row for each symbol with the partition's first or last sort prefix.
    """
    current_prefix = None
    first_group_ids = {}
    current_group_ids = {}
    for batch in batches:
        ids = []
        for prefix, symbol, row_id in zip(
            *(batch[column].to_pylist() for column in ("lead", "symbol", "name"))
        ):
            if prefix != current_prefix:
                current_prefix = prefix
                first_group_ids = first_group_ids or current_group_ids
                current_group_ids = {}
            ids.append(current_group_ids.setdefault(symbol, row_id))
        columns = [
            *batch.select(_POSITION_COLUMNS).columns,
            pa.array(ids, pa.int64()),
            pa.nulls(len(ids), pa.binary()),
        ]
        yield pa.record_batch(columns, [*_POSITION_COLUMNS, "name", "at_end"])
    if boundary_ids := first_group_ids | current_group_ids:
        columns = [pa.nulls(len(boundary_ids), pa.int64())] * len(_POSITION_COLUMNS) + [
            list(boundary_ids.values()),
            list(boundary_ids),
        ]
        yield pa.record_batch(columns, [*_POSITION_COLUMNS, "name", "at_end"])

"""Pack documents into training sequences using hierarchical best-fit bin packing.

Chunks are hash-partitioned into groups of bounded size, and each group is packed by best-fit decreasing.
Nearly full bins are final. The rest become the items of the next level, where several groups merge
into one, as in a tree reduction. Packing uses only item ids and lengths, never the tokens themselves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from dueline.llm.corpus import select_keyed_texts, store
from dueline.llm.tokens import broadcast_hf_encoder, read_tokenizer
from dueline.llm.words import (
    to_binary_array,
    rebatch_by_bytes,
    list_offsets,
    lengths_to_offsets,
    offsets_to_parent_indices,
    expand_ranges,
)

SEQUENCE_LENGTH = 2048


def chunk_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    *,
    capacity: int = SEQUENCE_LENGTH,
    separator: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``separator`` and split it into chunks if it exceeds ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length``
    and ``ids``, packed as little-endian unsigned 32-bit integers. A null or empty text yields only the
    separator. Every row is chunked separately, even if its id is null or duplicated. Other columns are ignored.
    """
    get_encoder = broadcast_hf_encoder(docs.sparkSession, read_tokenizer(tokenizer))

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            encoded = get_encoder().encode(batch["text"])
            offsets = list_offsets(encoded)
            ids = np.insert(
                encoded.flatten().to_numpy(), offsets[1:], separator
            ).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            chunk_counts = -(-doc_lengths // capacity)
            doc_indices = offsets_to_parent_indices(lengths_to_offsets(chunk_counts))
            chunk_indices = expand_ranges(0, chunk_counts)
            chunk_lengths = np.minimum(
                doc_lengths[doc_indices] - chunk_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": chunk_lengths,
                    "ids": to_binary_array(lengths_to_offsets(chunk_lengths), ids),
                }
            )

    texts = select_keyed_texts(docs).select("doc_id", "text")
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_sequences(
    chunks: DataFrame,
    *,
    capacity: int = SEQUENCE_LENGTH,
    fill_threshold: float = 0.995,
    group_size: int = 100_000,
    fan_in: int = 16,
) -> DataFrame:
    """Assign each row to a sequence based on its ``length``, adding or replacing ``sequence_id`` and ``offset``.

    Offsets are contiguous from 0 and no sequence exceeds ``capacity``. A bin is final once its fill
    ratio reaches ``fill_threshold``. A task packs about ``group_size`` items, and each level has up to
    ``fan_in`` times fewer groups than the previous one. Duplicate rows are placed separately, a null
    length counts as 0, and a length outside 0 to ``capacity`` raises an error.
    """
    size_expr = f"""CASE WHEN length NOT BETWEEN 0 AND {capacity} THEN raise_error('a piece does not fit a sequence')
               ELSE CAST(coalesce(length, 0) AS long) END"""
    indexed_chunks = chunks.drop("sequence_id", "offset").selectExpr(
        "struct(*) AS piece",
        f"{size_expr} AS size",
        "monotonically_increasing_id() AS item",
    )
    indexed_chunks = store(indexed_chunks, "pieces")
    items = indexed_chunks.select("item", "size")
    levels = []
    n_groups = max(1, ceil(items.count() / group_size))
    while True:
        levels.append(store(_pack_level(items, n_groups, capacity), "bins"))
        underfull_bins = levels[-1].filter(
            f"item = bin AND fill < {fill_threshold * capacity}"
        )
        items = underfull_bins.selectExpr("item", "fill AS size")
        next_n_groups = max(ceil(n_groups / fan_in), ceil(items.count() / group_size))
        # Stop at the root, or when too few bins can be merged to reduce the number of groups.
        if next_n_groups >= n_groups:
            break
        n_groups = next_n_groups
    # Placements grow with the corpus, so force a sort-merge join instead of a broadcast.
    placements = _resolve_placements(levels).hint("merge")
    return indexed_chunks.join(placements, "item").selectExpr(
        "piece.*", "bin AS sequence_id", "offset"
    )


def best_fit(sizes: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield (bin, offset) for each item, choosing the fullest bin it fits. A bin's id is its first item's index."""
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit r is set while some bin has a remaining capacity of exactly r.
    free_space_mask = 0
    for index, size in enumerate(sizes):
        if candidate_mask := free_space_mask >> size:
            free_space = size + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            bin_id, free_space = index, capacity
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
        yield bin_id, capacity - free_space


def _pack_level(items: DataFrame, n_groups: int, capacity: int) -> DataFrame:
    """Pack one level, returning each item's ``bin`` (the id of its first item), ``offset`` and the bin's ``fill``."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("item", "ascending")])
        item_ids = group["item"].to_numpy()
        sizes = group["size"].to_numpy()
        bin_indices, offsets = np.array(
            list(best_fit(sizes.tolist(), capacity)), np.int64
        ).T
        bin_totals = np.bincount(bin_indices, sizes).astype(np.int64)
        return pa.table(
            {
                "item": item_ids,
                "bin": item_ids[bin_indices],
                "offset": offsets,
                "fill": bin_totals[bin_indices],
            }
        )

    bucketed_items = items.withColumn("group", pmod(xxhash64("item"), lit(n_groups)))
    return bucketed_items.groupBy("group").applyInArrow(
        pack_group, "item long, bin long, offset long, fill long"
    )


def _resolve_placements(levels: list[DataFrame]) -> DataFrame:
    """Resolve each item's final bin and offset by propagating bin merges from the root level down."""
    placements = levels[-1].select("item", "bin", "offset")
    for level in reversed(levels[:-1]):
        merged_bins = placements.filter("item != bin").selectExpr(
            "item AS bin", "bin AS host", "offset AS shift"
        )
        placements = level.join(merged_bins, "bin", "left").selectExpr(
            "item",
            "coalesce(host, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )
    return placements

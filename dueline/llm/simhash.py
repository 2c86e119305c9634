"""Near-duplicate removal using 64-bit SimHash fingerprints and an inverted index of their bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The index
has a posting list of fingerprints for each (position, byte). Each pair's shared bytes are counted over
those lists, pairs that reach the minimum become candidates, and their exact distance is then verified.

In a single global index, each posting list would hold 1/256 of the corpus, so the index is sharded.
Byte positions are split into ``d + 2`` bands, and near duplicates must match in at least two. Each pair
of bands therefore forms a shard key, whose bytes count towards the shared total. Only distinct
fingerprints are indexed, and there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from dueline.llm.components import connected_components
from dueline.llm.corpus import (
    DOCUMENT_KEY,
    filter_documents,
    select_keyed_texts,
    store,
    store_result,
)
from dueline.llm.words import (
    split_by_size,
    hash_strings,
    map_texts,
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_words,
    expand_ranges,
)
from dueline.operators.relational import aggregate_for_join, aggregate_by

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

_FINGERPRINT_BYTES = 8
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_PAIRS_PER_BATCH = 1 << 20


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long), ``component_id`` and ``kept`` for every row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id``
    is the smallest ``doc_id`` in the connected component, and that document is kept. Null ids sort last.
    Null texts and texts without words have fingerprint 0 and are matched like any other. Duplicate
    rows of a document all get the same result. Other columns are ignored.
    """
    return _verdicts(docs, shingle_words, max_distance).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return exactly one row per group from :func:`find_near_duplicate_groups`, with its columns unchanged."""
    return filter_documents(
        docs, _verdicts(docs, shingle_words, max_distance).filter("kept")
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text's word shingles after ASCII lower-casing.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Repeated shingles
    count each time. A text shorter than a shingle is treated as a single shingle.
    """
    return map_texts(
        lambda texts: _compute_fingerprints(texts, shingle_words), "long", text
    )


def link_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, skew_threshold: int = 1024
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as the set of all near-duplicate pairs.

    Near duplicates skew a few shards. A shard with more than ``skew_threshold`` fingerprints is therefore
    resharded on each of ``max_distance + 1`` additional bytes, of which near duplicates must share one.
    At the default distance this caps a task's shard at 2**24 fingerprints, regardless of the corpus.
    """
    if max_distance not in range(4):
        raise ValueError("an index of bytes serves distances from 0 to 3 bits")
    shard_key = ["mask", "shared"]
    sharded = (
        df.select("fingerprint")
        .distinct()
        .selectExpr("fingerprint", f"inline({_shard_masks_sql(max_distance)})")
        .selectExpr("*", "fingerprint & mask AS shared")
    )
    with_counts = sharded.join(
        aggregate_for_join(sharded, shard_key, members="count(*)").filter(
            "members > 1"
        ),
        shard_key,
    )
    resharded = with_counts.selectExpr(
        "fingerprint",
        f"explode(if(members > {skew_threshold}, finer, array(mask))) AS mask",
    )
    resharded = resharded.selectExpr("*", "fingerprint & mask AS shared")
    shards = aggregate_by(resharded, shard_key, members="collect_set(fingerprint)")
    return shards.filter("size(members) > 1").mapInArrow(
        lambda batches: (_link_shards(batch, max_distance) for batch in batches),
        "node long, other long",
    )


def _verdicts(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    def assign_components() -> DataFrame:
        fingerprints = select_keyed_texts(docs).select(
            *DOCUMENT_KEY, fingerprint("text", shingle_words).alias("fingerprint")
        )
        fingerprints = store(fingerprints, "fingerprints")
        roots = connected_components(
            link_fingerprints(fingerprints, max_distance)
        ).withColumnRenamed("node", "fingerprint")
        return fingerprints.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )

    components = store_result(docs.sparkSession, "components", assign_components)
    sort_key = "struct(doc_id IS NULL AS unnamed, doc_id, row_key)"
    return components.join(
        aggregate_for_join(components, ["root"], keeper=f"min({sort_key})"), "root"
    ).selectExpr(
        *DOCUMENT_KEY,
        "fingerprint",
        "keeper.doc_id AS component_id",
        f"keeper = {sort_key} AS kept",
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    starts = expand_ranges(words.offsets[:-1], n_shingles)
    text_ids = offsets_to_parent_indices(lengths_to_offsets(n_shingles))
    hashes = hash_strings(
        words.spell(starts, starts + np.minimum(n_words, shingle_words)[text_ids]), SEED
    )
    majority_bits = np.empty((len(texts), _FINGERPRINT_BYTES, 8), bool)
    for position, values in enumerate(_to_byte_matrix(hashes).T):
        byte_counts = np.bincount(
            text_ids * 256 + values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        majority_bits[:, position] = (
            2 * np.einsum("tv,vb->tb", byte_counts, _BITS_OF_BYTE) > n_shingles[:, None]
        )
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def _shard_masks_sql(max_distance: int) -> str:
    """Build SQL for the byte ``mask`` of each pair of bands and the ``finer`` masks used to split its skewed shards."""

    def format_mask(positions: Iterable[int]) -> str:
        return f"{int.from_bytes(bytes(255 * (pos in positions) for pos in range(_FINGERPRINT_BYTES)), 'little', signed=True)}L"

    mask_structs = []
    for first_band, second_band in combinations(
        np.array_split(range(_FINGERPRINT_BYTES), max_distance + 2), 2
    ):
        masked = {*first_band, *second_band}
        unmasked = [pos for pos in range(_FINGERPRINT_BYTES) if pos not in masked]
        # Near duplicates must still share an unmasked byte after the split, or the index would miss them.
        finer_masks = (
            [masked | {pos} for pos in unmasked[: max_distance + 1]]
            if len(unmasked) > max_distance + 1
            else [masked]
        )
        mask_structs.append(
            f"struct({format_mask(masked)} AS mask, array({', '.join(map(format_mask, finer_masks))}) AS finer)"
        )
    return f"array({', '.join(mask_structs)})"


def _link_shards(shards: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest of the near-duplicate pairs within each shard, with at most one edge per member."""
    members = shards["members"].flatten().to_numpy()
    shard_ids = pc.list_parent_indices(shards["members"]).to_numpy()
    is_unmasked = _to_byte_matrix(shards["mask"].to_numpy())[shard_ids] == 0
    n_masked_bytes = _FINGERPRINT_BYTES - is_unmasked.sum(axis=1)
    roots = np.arange(len(members))
    for left, right, shared_counts in _count_shared_bytes(
        members, shard_ids, is_unmasked
    ):
        is_candidate = (
            n_masked_bytes[left] + shared_counts >= _FINGERPRINT_BYTES - max_distance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = (
            np.bitwise_count((members[left] ^ members[right]).view(np.uint64))
            <= max_distance
        )
        roots = _union_sets(roots, left[is_match], right[is_match])
    has_parent = roots != np.arange(len(members))
    return pa.record_batch(
        {"node": members[has_parent], "other": members[roots[has_parent]]}
    )


def _count_shared_bytes(
    members: np.ndarray, shard_ids: np.ndarray, is_unmasked: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded batches of member pairs that share a posting list, with the number of lists each pair shares."""
    member_ids, positions = np.nonzero(is_unmasked)
    terms = (
        shard_ids[member_ids] * _FINGERPRINT_BYTES + positions
    ) * 256 + _to_byte_matrix(members)[member_ids, positions]
    sort_order = np.argsort(terms, kind="stable")
    # Pair each entry with the later entries in its posting list.
    pair_starts = np.argsort(sort_order) + 1
    pair_counts = np.searchsorted(terms[sort_order], terms, "right") - pair_starts
    entry_offsets = lengths_to_offsets(is_unmasked.sum(axis=1))
    for start, end in split_by_size(
        np.diff(lengths_to_offsets(pair_counts)[entry_offsets]), _PAIRS_PER_BATCH
    ):
        batch = slice(entry_offsets[start], entry_offsets[end])
        left = np.repeat(member_ids[batch], pair_counts[batch])
        right = member_ids[
            sort_order[expand_ranges(pair_starts[batch], pair_counts[batch])]
        ]
        pairs, shared_counts = np.unique(
            left * len(members) + right, return_counts=True
        )
        yield *np.divmod(pairs, len(members)), shared_counts


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair (union-find). ``roots`` maps each element to the smallest element of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.astype("<u8").view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)

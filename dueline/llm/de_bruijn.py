"""Substring deduplication across documents, using a compacted de Bruijn graph.

Every window of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``, so a
document is a walk, and a duplicated passage is a path shared by several documents.

1. *Edges.* One row per word would be far larger than the corpus, so consecutive edges with the same
   minimizer are shuffled as one run. Equal edges have equal minimizers, so a run whose minimizer is
   in no other document is dropped, a run that is identical in all documents stays one long edge, and
   only the remaining runs are split into individual edges.
2. *Compaction.* Joining the edges to their degrees shows where walks branch. Between branches the
   repeated edges merge into one path, which every document on it traverses in full.
3. *Verification.* Each path's words are read back from the source texts by position. Only occurrences
   with identical words count as duplicates, so a short-hash collision cannot cause a removal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, struct

from dueline.llm import words as flat
from dueline.llm.corpus import (
    DOCUMENT_KEY,
    join_annotations,
    select_keyed_texts,
    store,
    store_result,
)
from dueline.operators.relational import with_columns, aggregate_for_join, aggregate_by

WINDOW = 50

# The base is odd, so it has an inverse modulo 2**64 that can shift a polynomial hash back.
_HASH_BASE = 0x9E3779B97F4A7C15
_OVER_DOCUMENT = "OVER (PARTITION BY row_key, doc_id ORDER BY start)"


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove from ``text`` every word in a window that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original
    input. Each word is removed with its trailing whitespace, and all other text is preserved. Adds or
    replaces ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (see :func:`repeated_spans`).

    Every row is returned. A null text stays null and has no words. Rows with equal ids are not
    deduplicated against each other, and rows with a null id are excluded from matching.
    """
    sorted_spans_expr = "sort_array(collect_list(struct(start, end)))"
    spans = aggregate_by(
        repeated_spans(docs, window), DOCUMENT_KEY, removed_spans=sorted_spans_expr
    )
    annotated = join_annotations(docs, spans).withColumn(
        "removed_spans", coalesce("removed_spans", array())
    )
    result_type = "struct<text: string, n_words: long, n_removed: long>"
    annotated = annotated.withColumn(
        "text",
        flat.map_arrays(_remove_spans, result_type, struct("text", "removed_spans")),
    )
    return annotated.withColumns(
        {name: col("text")[name] for name in ("n_words", "n_removed", "text")}
    )


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return the word ranges [``start``, ``end``) that first occur at ``source_start`` of ``source_doc_id``.

    Each range is one path of the compacted graph, so adjacent ranges overlap by less than a window.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs).filter("doc_id IS NOT NULL")

    def compute_path_digests() -> DataFrame:
        candidates = store_result(
            spark, "candidates", lambda: _find_candidate_documents(texts, window)
        )
        compacted = store_result(
            spark, "compacted", lambda: _compact_paths(candidates, window)
        )
        return _compute_word_ranges(
            candidates.drop("runs").join(compacted, DOCUMENT_KEY),
            _hash_paths,
            "digest binary",
        )

    paths = store_result(spark, "paths", compute_path_digests)
    sources = aggregate_for_join(paths, ["digest"], source="min(struct(doc_id, start))")
    return (
        paths.join(sources, "digest")
        .filter("doc_id > source.doc_id")
        .selectExpr(
            *DOCUMENT_KEY,
            "start",
            "end",
            "source.doc_id AS source_doc_id",
            "source.start AS source_start",
        )
    )


def _find_candidate_documents(texts: DataFrame, window: int) -> DataFrame:
    """Return one row per document that shares a minimizer with another, with the ``runs`` of those minimizers."""
    runs = store(
        _compute_word_ranges(
            texts,
            lambda rows: _compute_minimizer_runs(rows, window),
            "minimizer long, spelling long",
        ),
        "runs",
    )
    minimizers = aggregate_for_join(
        runs,
        ["minimizer"],
        shared="min(doc_id) < max(doc_id)",
        alike="min(spelling) = max(spelling)",
    )
    shared_runs = runs.join(minimizers.filter("shared"), "minimizer")
    runs_by_doc = aggregate_by(
        shared_runs,
        DOCUMENT_KEY,
        runs="collect_set(struct(start, end, minimizer, alike))",
    )
    return texts.dropDuplicates(DOCUMENT_KEY).join(runs_by_doc, DOCUMENT_KEY)


def _compact_paths(candidates: DataFrame, window: int) -> DataFrame:
    """Return each document's ``paths``: maximal chains of repeated edges within which no walk branches or ends."""
    edge_schema = "minimizer long, edge long, before long, after long"
    edges = store(
        _compute_word_ranges(
            candidates, lambda rows: _build_edges(rows, window), edge_schema
        ),
        "edges",
    )
    degrees = aggregate_for_join(
        edges,
        ["minimizer", "edge"],
        repeated="min(doc_id) < max(doc_id)",
        one_way_in="min(before) = max(before)",
        one_way_out="min(after) = max(after)",
    )
    repeated_edges = edges.join(degrees.filter("repeated"), ["minimizer", "edge"])
    continues_expr = f"one_way_in AND lag(if(one_way_out, end, NULL)) {_OVER_DOCUMENT} <=> start + {window - 1}"
    with_path_ids = with_columns(
        with_columns(repeated_edges, continues=continues_expr),
        path=f"count_if(NOT continues) {_OVER_DOCUMENT}",
    )
    paths = aggregate_by(
        with_path_ids, [*DOCUMENT_KEY, "path"], start="min(start)", end="max(end)"
    )
    return aggregate_by(paths, DOCUMENT_KEY, paths="collect_list(struct(start, end))")


def _compute_word_ranges(
    texts: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    extra_schema: str,
) -> DataFrame:
    """Apply ``batch_fn`` to size-bounded batches of texts, returning document keys, word ranges and extra columns."""
    schema = f"row_key long, doc_id long, start int, end int, {extra_schema}"
    return texts.mapInArrow(
        lambda batches: map(batch_fn, flat.rebatch_by_bytes(batches)), schema
    )


class _DocumentWords:
    """The words of a batch of documents, indexed consecutively across the batch."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self.rows = rows
        self.words = flat.split_words(rows["text"])

    def ranges(self, column: str) -> tuple[np.ndarray, np.ndarray]:
        """Flatten a column of range lists into batch-relative starts and ends."""
        return _flatten_ranges(self.rows[column], self.words.offsets)

    def document_of(self, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.offsets, starts, "right") - 1

    def hasher(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that hashes word ranges in constant time per range."""
        encoded = self.words.values.dictionary_encode()
        hashes = np.append(
            flat.hash_strings(encoded.dictionary)[encoded.indices.to_numpy()],
            np.uint64(0),
        )
        powers, inverses = (
            np.full(
                len(hashes), pow(_HASH_BASE, exponent, 1 << 64), np.uint64
            ).cumprod()
            for exponent in (1, -1)
        )
        prefix_sums = np.append(np.uint64(0), (hashes * powers).cumsum())
        return lambda starts, ends: (
            (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]
        ).view(np.int64)

    def listing(
        self, starts: np.ndarray, ends: np.ndarray, **columns: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        """Build a record batch of the ranges with their document keys and document-relative positions."""
        doc_indices = self.document_of(starts)
        doc_starts = self.words.offsets[doc_indices]
        keys = {name: self.rows[name].take(doc_indices) for name in DOCUMENT_KEY}
        return pa.record_batch(
            keys
            | {
                "start": np.int32(starts - doc_starts),
                "end": np.int32(ends - doc_starts),
            }
            | columns
        )


def _compute_minimizer_runs(rows: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Group consecutive windows by minimizer: the minimum hash of their n-grams, where n is a third of a window."""
    doc_words = _DocumentWords(rows)
    seed_length = max(window // 3, 1)
    hash_ranges = doc_words.hasher()
    offsets = doc_words.words.offsets
    seed_starts = np.arange(offsets[-1] - seed_length + 1)
    min_hashes = hash_ranges(seed_starts, seed_starts + seed_length)
    covered = 1
    seeds_per_window = window - seed_length + 1
    while covered < seeds_per_window:
        step = min(covered, seeds_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    n_windows = np.maximum(np.diff(offsets) - window + 1, 0)
    window_starts = flat.expand_ranges(offsets[:-1], n_windows)
    starts_run = flat.is_run_start(min_hashes[window_starts]) | flat.is_run_start(
        flat.offsets_to_parent_indices(flat.lengths_to_offsets(n_windows))
    )
    starts = window_starts[starts_run]
    ends = window_starts[np.roll(starts_run, -1)] + window
    return doc_words.listing(
        starts, ends, minimizer=min_hashes[starts], spelling=hash_ranges(starts, ends)
    )


def _build_edges(rows: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Build the edges of the shared runs. ``before`` and ``after`` are the adjacent words' hashes, or 0 if absent."""
    doc_words = _DocumentWords(rows)
    runs = rows["runs"].flatten()
    hash_ranges, (starts, ends) = doc_words.hasher(), doc_words.ranges("runs")
    is_identical = runs.field("alike").to_numpy(zero_copy_only=False)
    n_edges = np.where(is_identical, 1, ends - starts - window + 1)
    run_indices = flat.offsets_to_parent_indices(flat.lengths_to_offsets(n_edges))
    starts = flat.expand_ranges(starts, n_edges)
    ends = np.where(is_identical[run_indices], ends[run_indices], starts + window)
    doc_indices = doc_words.document_of(starts)
    return doc_words.listing(
        starts,
        ends,
        minimizer=runs.field("minimizer").take(run_indices),
        edge=hash_ranges(starts, ends),
        before=hash_ranges(
            np.maximum(starts - 1, doc_words.words.offsets[doc_indices]), starts
        ),
        after=hash_ranges(
            ends, np.minimum(ends + 1, doc_words.words.offsets[doc_indices + 1])
        ),
    )


def _hash_paths(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Compute the SHA-256 digest of each path's words, read from the source text."""
    doc_words = _DocumentWords(rows)
    starts, ends = doc_words.ranges("paths")
    data, byte_offsets = flat.to_utf8_bytes(
        pc.binary_join_element_wise(doc_words.words.values, "", " ")
    )
    buffer = memoryview(data)
    digests = [
        hashlib.sha256(buffer[start:end]).digest()
        for start, end in zip(
            byte_offsets[starts].tolist(), byte_offsets[ends].tolist()
        )
    ]
    return doc_words.listing(starts, ends, digest=pa.array(digests, pa.binary()))


def _remove_spans(rows: pa.StructArray) -> pa.StructArray:
    texts = rows.field("text")
    data, byte_offsets = flat.to_utf8_bytes(texts)
    in_word = ~flat.is_whitespace(data)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[byte_offsets] = True
    word_starts = np.flatnonzero(in_word & (is_text_start[:-1] | ~np.roll(in_word, 1)))
    offsets = np.searchsorted(word_starts, byte_offsets)
    starts, ends = _flatten_ranges(rows.field("removed_spans"), offsets)
    depth_deltas = np.bincount(starts, minlength=offsets[-1] + 1) - np.bincount(
        ends, minlength=offsets[-1] + 1
    )
    is_removed = depth_deltas.cumsum()[:-1] > 0
    word_ends = np.minimum(
        np.append(word_starts, len(data))[1:],
        byte_offsets[1:][flat.offsets_to_parent_indices(offsets)],
    )
    removed_lengths = (word_ends - word_starts) * is_removed
    remaining = np.delete(data, flat.expand_ranges(word_starts, removed_lengths))
    remaining = flat.from_utf8_bytes(
        remaining, byte_offsets - flat.lengths_to_offsets(removed_lengths)[offsets]
    )
    counts = {
        "n_words": np.diff(offsets),
        "n_removed": flat.segmented_sum(is_removed, offsets),
    }
    return pa.record_batch(
        {"text": pc.if_else(texts.is_valid(), remaining, None)} | counts
    ).to_struct_array()


def _flatten_ranges(
    range_lists: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    doc_starts = offsets[flat.offsets_to_parent_indices(flat.list_offsets(range_lists))]
    ranges = range_lists.flatten()
    return (
        doc_starts + ranges.field("start").to_numpy(),
        doc_starts + ranges.field("end").to_numpy(),
    )

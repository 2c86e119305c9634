"""Quality filters that reject documents with too much repeated text.

A suffix array is built over each text's words. Suffixes with a common prefix form an LCP (longest
common prefix) interval, and the deepest interval containing a suffix, found from the LCPs of adjacent
suffixes, gives the longest repeat starting there. A repeat is maximal if no earlier repeat contains it.
The rules limit the fraction of words covered by maximal repeats and the length of the longest one.

All work is vectorised over batches of documents during the scan, so there is no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from dueline.llm.corpus import configure_session
from dueline.llm.words import (
    Words,
    to_list_array,
    list_offsets,
    map_texts,
    is_run_start,
    offsets_to_parent_indices,
    segmented_sum,
    split_words,
)

SYMBOLS = "[#*$%&|<>]"

_METRICS_SCHEMA = """struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long,
    base_failed: boolean, kept: boolean, n_covered_words: long, longest_repeat: long,
    repeat_spans: array<struct<start: long, end: long>>>"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a document must satisfy. Lengths are in words."""

    # Base rules: minimum document length and maximum coverage by repeated n-grams of size `window`.
    least_words: int = 20
    window: int = 8
    most_window_percent: int = 30
    # Shorter repeats catch keyword stuffing but also occur in normal prose, so their coverage limit is higher.
    shortest_repeat: int = 4
    most_covered_percent: int = 50
    longest_repeat: int = 200


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add or replace ``repetition``, a struct of metrics and filter results computed over each full text.

    Words are split on ASCII whitespace and compared without normalisation. A repeat is a word sequence
    that occurs at least twice in a text; occurrences may overlap, and the first one is counted too.

    - ``n_words``, ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``: the number of characters matching ``SYMBOLS``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words in repeats of at least ``window`` words.
    - ``repeat_spans``: the union of the repeats of at least ``shortest_repeat`` words, as zero-based,
      half-open word ranges.
    - ``n_covered_words``: the total length of those spans.
    - ``longest_repeat``: the length of the longest repeat.
    - ``base_failed``: whether any base rule fails.
    - ``kept``: whether all rules pass.

    Null text is treated as empty and fails the minimum length. Each row is evaluated on its text alone.
    """
    configure_session(docs.sparkSession)
    return docs.withColumn("repetition", _build_metrics_column(rules))


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that :func:`measure_repetition` marks as ``kept``, with their columns unchanged."""
    configure_session(docs.sparkSession)
    return docs.filter(_build_metrics_column(rules)["kept"])


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length of each suffix with the next. The last symbol must be unique.

    Uses prefix doubling, where each pass re-sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    keys = symbols
    # ranks[k] ranks each suffix by its first 2**k symbols.
    ranks: list[np.ndarray] = []
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied][sort_order]
        is_group_start = is_run_start(keys[sort_order])
        rank = ranks[-1].copy() if ranks else np.empty(size, np.int32)
        rank[suffix_array[tied]] = np.maximum.accumulate(
            np.where(is_group_start, tied, 0)
        )
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = (
            rank[suffix_array[tied]].astype(np.int64) * size
            + rank[suffix_array[tied] + (1 << len(ranks))]
        )
        ranks.append(rank)
    lcp = np.zeros(max(size - 1, 0), np.int64)
    matching = np.flatnonzero(symbols[suffix_array[:-1]] == symbols[suffix_array[1:]])
    left = suffix_array[matching]
    right = suffix_array[matching + 1]
    for level in reversed(range(len(ranks))):
        step = (ranks[level][left] == ranks[level][right]) << level
        left, right = left + step, right + step
    lcp[matching] = left - suffix_array[matching]
    return suffix_array, lcp


def compute_repeat_lengths(words: Words) -> np.ndarray:
    """Return, for each word, the length of the longest sequence starting there that also occurs elsewhere in its text."""
    encoded = words.values.dictionary_encode()
    # Give each text a disjoint symbol range and a unique sentinel, so one suffix array covers the whole batch.
    symbols = (
        offsets_to_parent_indices(words.offsets) * len(encoded.dictionary)
        + encoded.indices.to_numpy()
    )
    symbols = np.insert(symbols, words.offsets[1:], -np.arange(1, len(words.offsets)))
    suffix_array, lcp = build_suffix_array(symbols)
    lengths = np.zeros(len(symbols), np.int64)
    lengths[suffix_array[:-1]] = lcp
    lengths[suffix_array[1:]] = np.maximum(lengths[suffix_array[1:]], lcp)
    return lengths[symbols >= 0]


def _build_metrics_column(rules: RepetitionRules) -> Column:
    return map_texts(lambda texts: _judge(texts, rules), _METRICS_SCHEMA, "text")


def _judge(texts: pa.Array, rules: RepetitionRules) -> pa.StructArray:
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    lengths = compute_repeat_lengths(words)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, offsets_to_parent_indices(words.offsets), lengths)
    _, n_repeat_words = _compute_repeat_coverage(lengths, words.offsets, rules.window)
    spans, n_covered_words = _compute_repeat_coverage(
        lengths, words.offsets, rules.shortest_repeat
    )
    base_failed = (n_words < rules.least_words) | (
        100 * n_repeat_words > rules.most_window_percent * n_words
    )
    within_limits = (100 * n_covered_words <= rules.most_covered_percent * n_words) & (
        longest_repeat <= rules.longest_repeat
    )
    metrics = {
        "n_words": n_words,
        "word_chars": segmented_sum(
            pc.utf8_length(words.values).to_numpy(), words.offsets
        ),
        "n_symbols": pc.count_substring_regex(texts, SYMBOLS).cast(pa.int64()),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & within_limits,
        "n_covered_words": n_covered_words,
        "longest_repeat": longest_repeat,
        "repeat_spans": spans,
    }
    return pa.record_batch(metrics).to_struct_array()


def _compute_repeat_coverage(
    lengths: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each text's merged spans of maximal repeats of at least ``min_length`` words, and their total word count."""
    starts = np.flatnonzero(lengths >= min_length)
    # End positions never decrease, so a repeat is contained in an earlier one only if they have the same end.
    starts = starts[is_run_start(starts + lengths[starts])]
    ends = starts + lengths[starts]
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    is_span_start = is_run_start(text_ids)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    text_ids = text_ids[is_span_start]
    span_offsets = np.searchsorted(text_ids, np.arange(len(offsets)))
    spans = pa.record_batch(
        {"start": starts - offsets[text_ids], "end": ends - offsets[text_ids]}
    ).to_struct_array()
    return to_list_array(span_offsets, spans), segmented_sum(
        ends - starts, span_offsets
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    text_ids = offsets_to_parent_indices(list_offsets(lines))
    has_word = (
        pc.binary_length(pc.ascii_ltrim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    line_ids = encoded.indices.to_numpy()
    n_distinct = max(len(encoded.dictionary), 1)
    keys = np.sort((text_ids * n_distinct + line_ids)[has_word[line_ids]])
    return np.bincount(keys[~is_run_start(keys)] // n_distinct, minlength=len(texts))

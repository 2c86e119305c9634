"""Vectorized text utilities on flat Arrow and NumPy arrays, which avoid per-word Python loops in tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Intermediate arrays use roughly 20 times the memory of the input text.
SLICE_BYTES = 1 << 20


class Words(NamedTuple):
    """A flat array of the words of several texts. Text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    values: pa.Array
    offsets: np.ndarray

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Join the words in each range with single spaces."""
        selected = self.values.take(expand_ranges(starts, ends - starts))
        return pc.binary_join(
            to_list_array(lengths_to_offsets(ends - starts), selected), " "
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts into non-empty words on ASCII whitespace. Null text yields no words."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    values = parts.flatten()
    is_word = pc.binary_length(values).to_numpy() > 0
    return Words(
        values.filter(is_word), lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
    )


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each text's byte offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. Inverse of :func:`to_utf8_bytes`."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_strings(values: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's UTF-8 bytes."""
    encoded = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(encoded)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segmented_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each segment, or zero for an empty segment."""
    return np.diff(lengths_to_offsets(values)[offsets])


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges, in order, into one flat array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first entry is always true."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Pack each segment as raw bytes, which Spark transfers much faster than a numeric array."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of each list within ``lists.flatten()``. Null lists are treated as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def split_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each totaling at most ``max_size`` excluding its last element."""
    starts = np.flatnonzero(is_run_start(lengths_to_offsets(sizes)[:-1] // max_size))
    return pairwise([*starts.tolist(), len(sizes)])


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of roughly ``SLICE_BYTES`` of text. Individual texts are never split."""
    for batch in batches:
        for start, end in split_by_size(_byte_lengths(batch[column]), SLICE_BYTES):
            yield batch.slice(start, end - start)


def map_arrays(
    func: Callable[[pa.Array], pa.Array], result_type: str, column: Column | str
) -> Column:
    """Apply ``func`` to batches of a column as an Arrow UDF."""

    def apply_to_batch(batch: pa.Array) -> pa.Array:
        return func(batch)

    return arrow_udf(apply_to_batch, result_type)(column)


def map_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, column: Column | str
) -> Column:
    """Apply ``func`` to size-bounded slices of a text column, with nulls replaced by empty strings."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string()).fill_null("")
        ranges = list(split_by_size(_byte_lengths(texts), SLICE_BYTES)) or [(0, 0)]
        return pa.concat_arrays([func(texts[start:end]) for start, end in ranges])

    return map_arrays(apply_to_slices, result_type, column)


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()

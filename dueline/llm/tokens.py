"""Batch tokenization that encodes each distinct word only once.

Text is split into *segments*: a word with its leading whitespace, or the punctuation after a word. With the
supported tokenizers no pre-token crosses a segment boundary, so a text's token IDs are the concatenation
of its segments' IDs.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from dueline.llm.words import (
    Words,
    to_list_array,
    from_utf8_bytes,
    is_whitespace,
    list_offsets,
    lengths_to_offsets,
    to_utf8_bytes,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Together these limits keep a worker's cache near 100 MB.
_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHED_SEGMENT_LENGTH = 48

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

# Takes segments and returns each one's token IDs as packed 32-bit integers.
SegmentEncoder = Callable[[list[str]], list[bytes]]


def read_tokenizer(path: str | None) -> str:
    """Read a tokenizer's JSON definition as text. Defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def broadcast_tokenizer[T](
    spark: SparkSession, definition: str, build: Callable[[str], T]
) -> Callable[[], T]:
    """Broadcast a fixed-size tokenizer definition and return a getter that lazily builds one instance per worker."""
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_or_build() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = build(state["definition"])
        return state["built"]

    return get_or_build


def split_segments(texts: pa.Array) -> Words:
    """Split before whitespace runs and between an ASCII letter and a period or comma, preserving every character."""
    data, text_offsets = to_utf8_bytes(texts)
    is_space = is_whitespace(data)
    run_starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    may_be_inside_run = (data[run_starts - 1] >= 0x80) & np.isin(
        data[run_starts - 2], _UNICODE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[run_starts[~may_be_inside_run]] = True
    punct_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    prev_lower = data[punct_indices - 1] | 0x20
    is_boundary[punct_indices[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]] = (
        True
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words(
        from_utf8_bytes(data, boundaries), np.searchsorted(boundaries, text_offsets)
    )


class CachingEncoder:
    """Encodes texts using a bounded cache of previously encoded segments."""

    def __init__(self, segment_encoder: SegmentEncoder) -> None:
        self._encode_new = segment_encoder
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text. Null text yields an empty list."""
        segments = split_segments(texts)
        ids = self.encode_segments(segments.values)
        return to_list_array(list_offsets(ids)[segments.offsets], ids.flatten())

    def encode_segments(self, segments: pa.Array) -> pa.ListArray:
        """Return the token IDs of each segment."""
        dict_array = segments.dictionary_encode()
        packed = self._look_up(
            dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        return to_list_array(
            lengths_to_offsets(lengths), np.frombuffer(b"".join(packed), np.int32)
        ).take(dict_array.indices)

    def _look_up(self, segments: list[str]) -> list[bytes]:
        packed = list(map(self._known.get, segments))
        miss_indices = [index for index, ids in enumerate(packed) if ids is None]
        uncached = [segments[index] for index in miss_indices]
        for index, segment, ids in zip(
            miss_indices, uncached, self._encode_new(uncached)
        ):
            packed[index] = ids
            if len(segment) <= _MAX_CACHED_SEGMENT_LENGTH:
                self._known[segment] = ids
        if len(self._known) > _MAX_CACHE_ENTRIES:
            # Frequent words tend to be cached early, so evict the newest entries first.
            while len(self._known) > _MAX_CACHE_ENTRIES * 3 // 4:
                self._known.popitem()
        return packed


def broadcast_hf_encoder(
    spark: SparkSession, definition: str
) -> Callable[[], CachingEncoder]:
    """Return a getter for a per-worker caching encoder backed by the ``tokenizers`` library."""
    _validate_word_boundaries(definition)
    return broadcast_tokenizer(
        spark,
        definition,
        lambda source: CachingEncoder(build_hf_segment_encoder(source)),
    )


def build_hf_segment_encoder(definition: str) -> SegmentEncoder:
    """Build a single-threaded segment encoder backed by the ``tokenizers`` library."""
    tokenizer = load_hf_tokenizer(definition)

    def encode(segments: list[str]) -> list[bytes]:
        encoding = tokenizer.encode(
            segments, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32).tobytes()
        byte_offsets = 4 * np.searchsorted(
            encoding.word_ids, np.arange(len(segments) + 1)
        )
        return [ids[start:end] for start, end in pairwise(byte_offsets.tolist())]

    return encode


def load_hf_tokenizer(definition: str) -> Tokenizer:
    """Load a Hugging Face tokenizer with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _validate_word_boundaries(definition: str) -> None:
    tokenizer = load_hf_tokenizer(definition)
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    sample_text = (
        f"It's one of the  12\twords, e.g. {' '.join(added_tokens)} these.\n\nNext \n"
    )
    segments = split_segments(pa.array([sample_text])).values.to_pylist()
    segmented_encoding = tokenizer.encode(
        segments, is_pretokenized=True, add_special_tokens=False
    )
    if (
        segmented_encoding.ids
        != tokenizer.encode(sample_text, add_special_tokens=False).ids
    ):
        raise ValueError(
            "this tokenizer's pre-tokens run on from a word into what follows it"
        )

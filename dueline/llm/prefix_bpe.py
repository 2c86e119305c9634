"""Byte-pair encoding (BPE) by dynamic programming over prefixes, with a matching decoder.

Two tokens are *compatible* if encoding their concatenated text yields those same two tokens. A token
sequence is the encoding of its text if and only if all adjacent pairs are compatible. So among the
tokens that end a prefix, found with an Aho-Corasick automaton, exactly one is compatible with the
last token of the text before it. That token is stored, and the ids are recovered by backtracking.
No merges are applied, and the running time is linear in the length of a pre-token.

Encoding and decoding both run in the scan stage and need no shuffle.
"""

from __future__ import annotations

import json
import re
from array import array

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from dueline.llm.corpus import configure_session
from dueline.llm.tokens import (
    CachingEncoder,
    broadcast_tokenizer,
    load_hf_tokenizer,
    read_tokenizer,
)
from dueline.llm.words import to_list_array, list_offsets, map_arrays, map_texts

# Byte-level symbols are below this code point. Adding it to a symbol gives a distinct end-of-word variant.
_END_OF_WORD_OFFSET = 0x200
_START = -1
_MAX_CACHED_PAIRS = 1 << 20

# Byte-level vocabularies map these bytes to themselves, and all others to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class BpeCodec:
    """A byte-level BPE tokenizer, loaded from its JSON file. Each worker builds its automaton and tables once."""

    def __init__(self, spark: SparkSession, tokenizer: str | None = None) -> None:
        configure_session(spark)
        definition = _read_byte_level_tokenizer(tokenizer)
        self._tools = broadcast_tokenizer(
            spark,
            definition,
            lambda tokenizer_json: (
                CachingEncoder(PrefixEncoder(tokenizer_json)),
                Decoder(tokenizer_json),
            ),
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``ids`` by encoding the full ``text``, as the ``tokenizers`` library does without special tokens.

        A null or empty text yields no ids. An added token's string is encoded as that token. Every row
        is kept, regardless of its other columns.
        """
        return docs.withColumn(
            "ids",
            map_texts(
                lambda texts: self._tools()[0].encode(texts), "array<int>", "text"
            ),
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Add or replace ``decoded`` by decoding ``ids``, as the ``tokenizers`` library does with special tokens included.

        If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown ids are
        skipped, and a null list decodes to an empty string.
        """
        return df.withColumn(
            "decoded", map_arrays(lambda ids: self._tools()[1](ids), "string", "ids")
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of ``ids`` and ``decoded``. Selecting both from separate steps would make Spark encode twice."""

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            encoder, decoder = self._tools()
            ids = encoder.encode(texts)
            return pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

        return map_texts(
            encode_and_decode, "struct<ids: array<int>, decoded: string>", text
        )


class PrefixEncoder:
    """Encodes text segments using the tokenizer's normalizer and pre-tokenizer, but not its merge algorithm."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        hf_tokenizer = load_hf_tokenizer(definition)
        self._normalize = (
            hf_tokenizer.normalizer.normalize_str if hf_tokenizer.normalizer else str
        )
        self._pre_tokenize = hf_tokenizer.pre_tokenizer.pre_tokenize_str
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        added_token_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._split_at_added = re.compile(f"({added_token_pattern or '(?!)'})").split
        self._word_end = spec["model"]["end_of_word_suffix"]
        self._ranks: dict[tuple[int, int], int] = {}
        self._made_by: dict[int, tuple[int, int, int]] = {}
        token_strings = self._read_merges(spec["model"])
        self._lengths = {
            token: len(token_string) for token, token_string in token_strings.items()
        }
        self._verdicts = {token: {_START: True} for token in token_strings}
        self._n_verdicts = 0
        self._automaton = ahocorasick.Automaton()
        for token, token_string in token_strings.items():
            self._automaton.add_word(
                token_string, (token, len(token_string), self._verdicts[token])
            )
        self._automaton.make_automaton()

    def __call__(self, segments: list[str]) -> list[bytes]:
        return list(map(self._encode_segment, segments))

    def _encode_segment(self, segment: str) -> bytes:
        ids = array("i")
        for part in self._split_at_added(segment):
            if part in self._added:
                ids.append(self._added[part])
                continue
            for symbols, _ in self._pre_tokenize(self._normalize(part)):
                ids.fromlist(
                    self._encode_symbols(
                        _mark_end_of_word(symbols) if self._word_end else symbols
                    )
                )
        return ids.tobytes()

    def _encode_symbols(self, symbols: str) -> list[int]:
        # The last token of the prefix that ends at each symbol. Index -1 is the empty prefix.
        last_tokens: list = [None] * len(symbols) + [_START]
        for end, (token, length, compatibility_cache) in self._automaton.iter(symbols):
            if last_tokens[end] is None:
                compatible = compatibility_cache.get(last_tokens[end - length])
                if compatible or (
                    compatible is None and self._judge(last_tokens[end - length], token)
                ):
                    last_tokens[end] = token
        ids = []
        end = len(symbols) - 1
        lengths = self._lengths
        while end >= 0:
            ids.append(last_tokens[end])
            end -= lengths[last_tokens[end]]
        ids.reverse()
        return ids

    def _judge(self, left: int, right: int) -> bool:
        """Check whether a pair is compatible and cache the result for the automaton's next match of ``right``."""
        self._n_verdicts += 1
        if self._n_verdicts % _MAX_CACHED_PAIRS == 0:
            for compatibility_cache in self._verdicts.values():
                compatibility_cache.clear()
                compatibility_cache[_START] = True
        return self._verdicts[right].setdefault(left, self._stay_apart(left, right))

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo both tokens' merges, latest first, and check that no merge across their boundary would apply earlier."""
        rank_limit = float("inf")
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_inner = self._made_by[left]
            right_rank, right_inner, _ = self._made_by[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_inner
            elif right_rank >= 0:
                # Merges of equal rank apply left to right, so one across the boundary takes precedence here.
                rank_limit, right = right_rank + 1, right_inner
            else:
                return True
        return False

    def _read_merges(self, model: dict) -> dict[int, str]:
        """Record the merge that produces each token, and return the strings of all reachable tokens by id."""
        vocabulary, token_strings = model["vocab"], {}
        for token_string, token in vocabulary.items():
            if token_string[1:] in ("", self._word_end):
                token_strings[token] = (
                    _mark_end_of_word(token_string[0])
                    if token_string[1:]
                    else token_string
                )
                self._made_by[token] = (-1, token, token)
        for rank, merge in enumerate(model["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left = vocabulary[first]
            right = vocabulary[second]
            token = vocabulary[first + second]
            if (
                left in token_strings
                and right in token_strings
                and self._stay_apart(left, right)
            ):
                token_strings[token] = token_strings[left] + token_strings[right]
                self._made_by[token] = (rank, left, right)
                self._ranks[left, right] = rank
        return token_strings


class Decoder:
    """Decodes lists of token ids with one vectorized table lookup per batch."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        token_strings = {
            token: token_string
            for token_string, token in spec["model"]["vocab"].items()
        }
        self._restores_bytes = spec["decoder"] is not None
        if self._restores_bytes:
            unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
            code_point_to_byte = dict(enumerate(unprintable, 256))
            token_bytes = {
                token: token_string.translate(code_point_to_byte).encode("latin-1")
                for token, token_string in token_strings.items()
            }
        else:
            token_bytes = {
                token: token_string.encode()
                for token, token_string in token_strings.items()
            }
        token_bytes |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self._spellings = pa.array(
            map(token_bytes.get, range(max(token_bytes) + 1)), pa.binary()
        )

    def __call__(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spellings))
        )
        token_bytes = self._spellings.take(pc.if_else(in_range, flat_ids, None))
        offsets = list_offsets(ids)
        if token_bytes.null_count:
            valid_indices = pc.indices_nonzero(token_bytes.is_valid()).to_numpy()
            token_bytes = token_bytes.drop_null()
            offsets = valid_indices.searchsorted(offsets)
        joined = pc.binary_join(
            to_list_array(offsets, token_bytes), b"" if self._restores_bytes else b" "
        )
        if not self._restores_bytes:
            return joined.cast(pa.string())
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _mark_end_of_word(symbols: str) -> str:
    return symbols[:-1] + chr(ord(symbols[-1]) + _END_OF_WORD_OFFSET)


def _read_byte_level_tokenizer(path: str | None) -> str:
    definition = read_tokenizer(path)
    spec = json.loads(definition)
    model = spec["model"]
    has_unsupported_options = any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    )
    is_byte_level = "ByteLevel" in json.dumps(spec["pre_tokenizer"])
    is_decoder_supported = (
        spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel"
    )
    if (
        model["type"] != "BPE"
        or has_unsupported_options
        or not is_byte_level
        or not is_decoder_supported
    ):
        raise ValueError("the tokenizer must be a plain byte-level BPE")
    return definition

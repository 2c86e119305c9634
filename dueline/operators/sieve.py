"""A Bloom filter for dropping unmatched rows before a join shuffles them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dueline.operators.relational import aggregate_by
from dueline.sources.workspace import materialize

MOST_WORDS = 1 << 20


def _bloom_word_and_mask(key: Sequence[str]) -> tuple[str, str]:
    """Return SQL for a key's word index and the mask of its three bits within that word."""
    key_hash = f"xxhash64({', '.join(key)})"
    bits = (
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    return f"pmod({key_hash}, {MOST_WORDS})", f"({' | '.join(bits)})"


class BloomFilter:
    """A Bloom filter over a DataFrame's keys, stored as a table of 64-bit words.

    The table size is bounded, so it can always be broadcast. The false positive rate grows with the number of keys.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str]):
        word_index, mask = _bloom_word_and_mask(key)
        key_masks = rows.selectExpr(f"{word_index} AS sieve_word", f"{mask} AS bits")
        self.words = materialize(
            aggregate_by(key_masks, ["sieve_word"], sieve_bits="bit_or(bits)"), "sieve"
        )

    def sift(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose key is in the filter, plus false positives. Key types must match the filter's."""
        word_index, mask = _bloom_word_and_mask(key)
        might_contain = expr(
            f"sieve_word = {word_index} AND (sieve_bits & {mask}) = {mask}"
        )
        return rows.join(self.words.hint("broadcast"), might_contain, "left_semi")

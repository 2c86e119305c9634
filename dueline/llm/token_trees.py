"""Incremental token counts that avoid re-encoding whole documents after an edit.

Each document has a segment tree. A leaf covers a short run of pre-tokens, and every node stores the
character and token counts of its subtree. An edit locates its leaves by character offset, with one
character of context on each side, re-encodes only those leaves and updates their ancestors. The tree
is an ordinary column, so successive batches of edits can be applied to a persisted table.

Building and editing are both narrow transformations and need no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, size, struct, when

from dueline.llm.corpus import configure_session
from dueline.llm.tokens import (
    CachingEncoder,
    broadcast_hf_encoder,
    read_tokenizer,
    split_segments,
)
from dueline.llm.words import (
    to_list_array,
    list_offsets,
    map_arrays,
    map_texts,
    lengths_to_offsets,
)

LEAF_SEGMENTS = 32

# Edits can grow leaves to this multiple of their target size before the tree is rebuilt.
_MAX_GROWTH_FACTOR = 4
_ROOT_TOKEN_COUNT = "CAST(token_tree[3] AS long)"


class TokenIndex:
    """Builds and updates document token trees for one tokenizer, reusing each worker's encoder for both."""

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_path: str | None = None,
        leaf_segments: int = LEAF_SEGMENTS,
    ) -> None:
        configure_session(spark)
        self._encoder = broadcast_hf_encoder(spark, read_tokenizer(tokenizer_path))
        self._leaf_segments = leaf_segments

    def build(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``token_tree`` and ``n_tokens``, the token count of the full ``text``.

        No special tokens are added. Null or empty text has zero tokens. All input rows are preserved.
        """
        trees = map_texts(
            lambda texts: _build_trees(texts, self._encoder(), self._leaf_segments),
            "array<int>",
            "text",
        )
        return docs.withColumn("token_tree", trees).withColumn(
            "n_tokens", expr(_ROOT_TOKEN_COUNT)
        )

    def apply_edits(self, indexed_docs: DataFrame) -> DataFrame:
        """Apply each row's ``edits`` to its ``text``, update ``token_tree`` and ``n_tokens``, and drop ``edits``.

        ``edits`` is an array of (``keep``, ``delete``, ``insert``), applied from the start of the text: skip
        ``keep`` code points, remove the next ``delete``, then add ``insert``. Null and negative counts are
        treated as 0, counts are clamped to the end of the text, and a null text or insertion is treated as
        empty. Rows without edits are unchanged. ``reencoded_chars`` is the number of characters re-encoded.
        """
        edited = map_arrays(
            lambda rows: _edit_rows(rows, self._encoder(), self._leaf_segments),
            "struct<text: string, token_tree: array<int>, reencoded_chars: long>",
            when(size("edits") > 0, struct("text", "token_tree", "edits")),
        )
        defaults = {
            "text": col("text"),
            "token_tree": col("token_tree"),
            "reencoded_chars": lit(0),
        }
        return (
            indexed_docs.withColumn("edits", edited)
            .withColumns(
                {
                    name: coalesce(col("edits")[name], default)
                    for name, default in defaults.items()
                }
            )
            .withColumn("n_tokens", expr(_ROOT_TOKEN_COUNT))
            .drop("edits")
        )


class TokenTree:
    """A perfect binary tree of (characters, tokens) in heap order: node ``i`` is the sum of ``2i`` and ``2i + 1``."""

    def __init__(self, nodes: np.ndarray) -> None:
        self.nodes = nodes.reshape(-1, 2)

    @classmethod
    def over(cls, leaves: np.ndarray) -> TokenTree:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros(4 * width, np.int32))
        tree._assign(width, leaves)
        return tree

    @property
    def n_tokens(self) -> int:
        return int(self.nodes[1, 1])

    def replace(
        self,
        edited_text: str,
        start: int,
        end: int,
        encoder: CachingEncoder,
        leaf_segments: int,
    ) -> int:
        """Update the tree after ``[start, end)`` was replaced, and return the number of characters re-encoded.

        A segment boundary depends on the characters on both sides of it. The re-encoded region extends
        at least one character beyond the edit, so its endpoints remain valid boundaries.
        """
        old_length = int(self.nodes[1, 0])
        width = len(self.nodes) // 2
        first, region_start = self._locate(max(start - 1, 0))
        last, last_start = self._locate(max(min(end, old_length - 1), 0))
        region = edited_text[
            region_start : last_start
            + int(self.nodes[last, 0])
            + len(edited_text)
            - old_length
        ]
        sums, _ = _compute_prefix_sums(pa.array([region]), encoder)
        n_segments = len(sums) - 1
        n_leaves = last - first + 1
        if n_segments <= _MAX_GROWTH_FACTOR * leaf_segments * n_leaves:
            self._assign(
                first,
                np.diff(sums[np.arange(n_leaves + 1) * n_segments // n_leaves], axis=0),
            )
        else:
            leaves = np.concatenate(
                [
                    self.nodes[width:first],
                    _build_leaves(sums, leaf_segments),
                    self.nodes[last + 1 :],
                ]
            )
            self.nodes = self.over(leaves[leaves[:, 0] > 0]).nodes
        return len(region)

    def _locate(self, char_index: int) -> tuple[int, int]:
        """Return the node index and starting character offset of the leaf containing ``char_index``."""
        node, offset = 1, 0
        while 2 * node < len(self.nodes):
            node *= 2
            if char_index >= offset + self.nodes[node, 0]:
                node, offset = node + 1, offset + int(self.nodes[node, 0])
        return node, offset

    def _assign(self, first: int, leaves: np.ndarray) -> None:
        """Set consecutive leaves and recompute only their ancestors' sums."""
        nodes, end = self.nodes, first + len(leaves)
        nodes[first:end] = leaves
        while first > 1:
            first, end = first // 2, (end + 1) // 2
            nodes[first:end] = (
                nodes[2 * first : 2 * end : 2] + nodes[2 * first + 1 : 2 * end : 2]
            )


def edit_text(
    text: str,
    tree: TokenTree,
    edits: list[dict | None],
    encoder: CachingEncoder,
    leaf_segments: int,
) -> tuple[str, int]:
    """Apply the edits, updating ``tree`` in place, and return the new text and the re-encoded character count."""
    cursor = reencoded_chars = 0
    for edit in filter(None, edits):
        start = min(cursor + max(edit["keep"] or 0, 0), len(text))
        end = min(start + max(edit["delete"] or 0, 0), len(text))
        inserted = edit["insert"] or ""
        text = text[:start] + inserted + text[end:]
        cursor = start + len(inserted)
        reencoded_chars += tree.replace(text, start, end, encoder, leaf_segments)
    return text, reencoded_chars


def _build_trees(
    texts: pa.Array, encoder: CachingEncoder, leaf_segments: int
) -> pa.ListArray:
    sums, offsets = _compute_prefix_sums(texts, encoder)
    return _trees_to_arrow(
        [
            TokenTree.over(_build_leaves(sums[a : b + 1], leaf_segments))
            for a, b in zip(offsets, offsets[1:])
        ]
    )


def _edit_rows(
    rows: pa.StructArray, encoder: CachingEncoder, leaf_segments: int
) -> pa.StructArray:
    non_null = rows.drop_null()
    trees = [
        TokenTree(nodes.values.to_numpy().copy())
        for nodes in non_null.field("token_tree")
    ]
    results = [
        edit_text(text or "", tree, edits, encoder, leaf_segments)
        for text, tree, edits in zip(
            non_null.field("text").to_pylist(),
            trees,
            non_null.field("edits").to_pylist(),
        )
    ]
    columns = {
        "text": pa.array([text for text, _ in results], pa.string()),
        "token_tree": _trees_to_arrow(trees),
        "reencoded_chars": pa.array(
            [reencoded_chars for _, reencoded_chars in results], pa.int64()
        ),
    }
    is_null = rows.is_null().to_numpy(zero_copy_only=False)
    return (
        pa.record_batch(columns)
        .to_struct_array()
        .take(pa.array(lengths_to_offsets(~is_null)[:-1], mask=is_null))
    )


def _compute_prefix_sums(
    texts: pa.Array, encoder: CachingEncoder
) -> tuple[np.ndarray, np.ndarray]:
    """Return (character, token) prefix sums over the segments, from zero to the total, and each text's segment offsets."""
    segments = split_segments(texts)
    char_offsets = lengths_to_offsets(pc.utf8_length(segments.values).to_numpy())
    return (
        np.column_stack(
            [char_offsets, list_offsets(encoder.encode_segments(segments.values))]
        ),
        segments.offsets,
    )


def _build_leaves(sums: np.ndarray, leaf_segments: int) -> np.ndarray:
    return np.diff(np.concatenate([sums[:-1:leaf_segments], sums[-1:]]), axis=0)


def _trees_to_arrow(trees: list[TokenTree]) -> pa.ListArray:
    nodes = [tree.nodes.ravel() for tree in trees]
    return to_list_array(
        lengths_to_offsets(np.array([*map(len, nodes)], np.int64)),
        np.concatenate([np.empty(0, np.int32), *nodes]),
    )

"""Document scoring by cross-entropy difference (Moore and Lewis, ACL 2010).

One n-gram model is trained on the target documents and one on the whole corpus. Both use the same
tokenizer vocabulary, order and smoothing, and the background counts are scaled to the target's
size. A difference in loss therefore reflects content rather than model configuration.

The counts grow with the corpus and are never broadcast. Documents are grouped into blocks of bounded
size. Each block emits its distinct n-grams once, so even the most frequent has only one row per block.
The corpus-wide totals are then joined back, giving each block all it needs to score its documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from dueline.llm.corpus import configure_session, store, store_result
from dueline.llm.tokens import broadcast_hf_encoder, load_hf_tokenizer, read_tokenizer
from dueline.llm.words import (
    to_binary_array,
    rebatch_by_bytes,
    list_offsets,
    lengths_to_offsets,
    is_run_start,
    expand_ranges,
)
from dueline.operators.relational import aggregate_for_join

_SCORES_SCHEMA = "doc_id long, in_target boolean, n_tokens long, target_loss double, background_loss double, score double"


def score_documents(
    docs: DataFrame,
    is_target: Column,
    tokenizer: str | None = None,
    *,
    order: int = 2,
    prior: float = 100.0,
    block_tokens: int = 1_500_000,
) -> DataFrame:
    """Compute each row's mean loss under both models and their difference, in bits per token.

    ``score`` is ``target_loss`` minus ``background_loss``: lower means more similar to the rows that
    match ``is_target``. Those rows are flagged ``in_target``, as both models were trained on them.
    Each order is smoothed towards the next lower one with a weight of ``prior`` pseudo-counts:
    ``P(w | h) = (c(h w) + prior * P(w | shorter h)) / (c(h) + prior)``, down to the uniform distribution.

    Each text gets an end-of-text token, so null and empty texts are scored too. Duplicate rows are each
    counted, a null ``is_target`` is treated as false, and every score is 0 if there are no target rows.
    ``doc_id`` is only passed through, and other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_definition = read_tokenizer(tokenizer)
    configure_session(spark)
    model = _ModelConfig(
        load_hf_tokenizer(tokenizer_definition).get_vocab_size() + 1, order, prior
    )
    if not 0 < order or (model.vocabulary + 1) ** order >= 1 << 63:
        raise ValueError("the order must be positive, and an n-gram must fit 63 bits")
    texts_df = docs.select(
        col("doc_id").cast("long"),
        coalesce(is_target, lit(False)).alias("in_target"),
        "text",
    )
    blocks_df = store(
        _tokenize_into_blocks(texts_df, tokenizer_definition, model, block_tokens),
        "tokens",
    )

    def compute_totals_per_block() -> DataFrame:
        counts_df = store(
            blocks_df.mapInArrow(
                model.count, "block long, gram long, target long, background long"
            ),
            "grams",
        )
        totals_df = aggregate_for_join(
            counts_df, ["gram"], target="sum(target)", background="sum(background)"
        )
        return counts_df.select("block", "gram").join(totals_df, "gram")

    totals_df = store_result(spark, "totals", compute_totals_per_block)
    cogrouped = blocks_df.groupBy("block").cogroup(totals_df.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, counts: model.score(block, counts), _SCORES_SCHEMA
    )


@dataclass(frozen=True)
class _ModelConfig:
    """Configuration shared by both models. The last id in the vocabulary is the end-of-text token."""

    vocabulary: int
    order: int
    prior: float

    @property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(self.vocabulary)

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each block's distinct n-grams of every order, with their counts in target rows and in all rows."""
        for block in _iter_blocks(batches):
            tokens, lengths = self._tokens(block)
            in_target = np.repeat(block["in_target"].to_numpy(), lengths)
            for ngrams, is_complete in self._grams(tokens, lengths):
                encoded = pa.array(ngrams[is_complete]).dictionary_encode()
                ngram_indices = encoded.indices.to_numpy()
                num_distinct = len(encoded.dictionary)
                yield pa.record_batch(
                    {
                        "block": pa.repeat(block["block"][0], num_distinct),
                        "gram": encoded.dictionary,
                        "target": np.bincount(
                            ngram_indices[in_target[is_complete]],
                            minlength=num_distinct,
                        ),
                        "background": np.bincount(
                            ngram_indices, minlength=num_distinct
                        ),
                    }
                )

    def score(self, block: pa.Table, totals: pa.Table) -> pa.Table:
        """Compute the losses of a block's documents from the corpus-wide counts of its n-grams."""
        tokens, lengths = self._tokens(block)
        known_ngrams = totals["gram"].combine_chunks()
        lookups = [
            (pc.index_in(ngrams, known_ngrams).fill_null(0).to_numpy(), is_complete)
            for ngrams, is_complete in self._grams(tokens, lengths)
        ]
        target = totals["target"].to_numpy()
        background = totals["background"].to_numpy()
        # The maximum count belongs to the empty n-gram and equals the total number of tokens.
        scaled_background = background * (target.max() / background.max())
        doc_starts = lengths_to_offsets(lengths)[:-1]
        losses = [
            np.add.reduceat(self._losses(counts, lookups), doc_starts) / lengths
            for counts in (target, scaled_background)
        ]
        columns = [
            block["doc_id"],
            block["in_target"],
            lengths,
            *losses,
            losses[0] - losses[1],
        ]
        return pa.table(
            columns, [column.split()[0] for column in _SCORES_SCHEMA.split(",")]
        )

    def _losses(
        self, counts: np.ndarray, lookups: list[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        probs = np.full(len(lookups[0][0]), 1 / self.vocabulary)
        for (lower_order_indices, _), (ngram_indices, is_complete) in zip(
            lookups, lookups[1:]
        ):
            # A token's context is the (n-1)-gram that ends at the previous token.
            context_counts = counts[np.roll(lower_order_indices, 1)]
            np.divide(
                counts[ngram_indices] + self.prior * probs,
                context_counts + self.prior,
                out=probs,
                where=is_complete,
            )
        return -np.log2(probs)

    def _tokens(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        lengths = (
            pc.binary_length(block["tokens"]).to_numpy().astype(np.int64)
            // self.id_type.itemsize
        )
        return (
            np.frombuffer(b"".join(block["tokens"].to_pylist()), self.id_type),
            lengths,
        )

    def _grams(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each order from 0 up, yield the collision-free id of the n-gram ending at each token.

        The ids come with a mask of the n-grams that lie within a single text.
        """
        ngrams = np.zeros(len(tokens), np.int64)
        positions = expand_ranges(0, lengths)
        for n in range(self.order + 1):
            if n:
                ngrams = np.roll(ngrams, 1) * (self.vocabulary + 1) + tokens + 1
            yield ngrams, positions >= n - 2


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield consecutive rows of the same block as a table. A block split across two tasks is counted in two parts."""
    slices = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(batch["block"].to_numpy())), len(batch)]
        )
    )
    return (
        pa.Table.from_batches(group)
        for _, group in groupby(slices, lambda part: part["block"][0].as_py())
    )


def _tokenize_into_blocks(
    texts_df: DataFrame,
    tokenizer_definition: str,
    model: _ModelConfig,
    block_tokens: int,
) -> DataFrame:
    """Encode each text as packed ``tokens``, followed by an end-of-text token.

    Each ``block`` is a run of consecutive rows within a partition.
    """
    get_encoder = broadcast_hf_encoder(texts_df.sparkSession, tokenizer_definition)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        tokens_seen = 0
        for batch in rebatch_by_bytes(batches):
            encoded = get_encoder().encode(batch["text"])
            offsets = list_offsets(encoded)
            tokens = np.insert(
                encoded.flatten().to_numpy(), offsets[1:], model.vocabulary - 1
            ).astype(model.id_type)
            offsets += np.arange(len(offsets))
            block_ids = first_block_id + (tokens_seen + offsets[:-1]) // block_tokens
            columns = {"block": block_ids, "tokens": to_binary_array(offsets, tokens)}
            tokens_seen += len(tokens)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "in_target": batch["in_target"]} | columns
            )

    return texts_df.mapInArrow(
        tokenize, "doc_id long, in_target boolean, block long, tokens binary"
    )

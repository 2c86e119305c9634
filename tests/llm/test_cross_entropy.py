from collections import Counter
from math import log2

import pytest
from pyspark.sql.functions import expr, lit

from dueline.llm import queries
from dueline.llm.cross_entropy import score_documents
from dueline.llm.tokens import load_hf_tokenizer, read_tokenizer
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)


def reference_scores(rows, order, prior=100.0):
    tokenizer = load_hf_tokenizer(read_tokenizer(None))
    uniform_prob = 1 / (tokenizer.get_vocab_size() + 1)

    def extract_ngrams(text):
        """Return the (context, token) pairs of every available order for each token, including the end marker."""
        ids = [
            "start",
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            "end",
        ]
        return [
            [(tuple(ids[i - size : i]), ids[i]) for size in range(min(order, i + 1))]
            for i in range(1, len(ids))
        ]

    def train(texts):
        ngrams = [
            ngram
            for text in texts
            for token_ngrams in extract_ngrams(text)
            for ngram in token_ngrams
        ]
        return Counter(ngrams), Counter(context for context, _ in ngrams)

    def compute_loss(text, model, scale):
        total = 0.0
        for token_ngrams in extract_ngrams(text):
            prob = uniform_prob
            for ngram in token_ngrams:
                prob = (scale * model[0][ngram] + prior * prob) / (
                    scale * model[1][ngram[0]] + prior
                )
            total -= log2(prob)
        return total / len(extract_ngrams(text))

    target_mask = [doc_id is not None and doc_id % 3 == 0 for doc_id, _ in rows]
    target_lm = train(
        text for (_, text), in_target in zip(rows, target_mask) if in_target
    )
    background_lm = train(text for _, text in rows)
    for (doc_id, text), in_target in zip(rows, target_mask):
        losses = compute_loss(text, target_lm, 1), compute_loss(
            text, background_lm, target_lm[1][()] / background_lm[1][()]
        )
        yield doc_id, in_target, len(extract_ngrams(text)), *losses, losses[0] - losses[
            1
        ]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_across_blocks_match_reference_model(spark, order):
    rows = [
        *enumerate(EDGE_CASE_TEXTS + [random_text(seed, 30, 20) for seed in range(20)]),
        (None, "no id"),
        (3, "one"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    scores_df = score_documents(
        docs_df, expr("doc_id % 3 = 0"), order=order, block_tokens=200
    )
    assert_same_rows(scores_df, reference_scores(rows, order))


def test_handles_empty_target_and_empty_input(spark):
    assert [
        row.score
        for row in score_documents(
            documents(spark, ["a b", None]), lit(False)
        ).collect()
    ] == [0, 0]
    assert score_documents(documents(spark, []), lit(True)).collect() == []


def test_held_out_low_quality_docs_score_worse_than_high_quality(spark, medium):
    labels_df = spark.read.parquet(f"{medium}/labels.parquet")
    docs_df = spark.read.parquet(f"{medium}/documents.parquet").join(
        labels_df, "doc_id", "left"
    )
    scores_df = score_documents(docs_df, expr("quality = 1 AND doc_id % 2 = 0")).filter(
        "doc_id % 2 = 1"
    )
    held_out = collect_rows(
        scores_df.join(docs_df, "doc_id").select("quality", "score")
    )
    low_quality, high_quality = (
        [score for label, score in held_out if label == quality] for quality in (0, 1)
    )
    assert sum(bad > good for bad in low_quality for good in high_quality) >= 0.8 * len(
        low_quality
    ) * len(high_quality)


def test_report_scores_every_document(spark, small):
    report_rows = queries.cross_entropy_scores(spark, small).collect()
    target_rows = (
        spark.read.parquet(f"{small}/labels.parquet")
        .filter("quality = 1 AND toxic = 0")
        .collect()
    )
    assert len(report_rows) == spark.read.parquet(f"{small}/documents.parquet").count()
    assert {row.doc_id for row in report_rows if row.in_target} == {
        row.doc_id for row in target_rows
    }

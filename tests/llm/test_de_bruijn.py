import hashlib
import random

import pytest

from dueline.llm import queries
from dueline.llm.de_bruijn import remove_repeated_passages, repeated_spans
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_texts,
    with_clashing_columns,
    words_of,
)


def reference_removal(rows, window):
    """Deduplicate passages by brute force, yielding (doc_id, original word count, remaining words) per row."""

    def extract_ngrams(words):
        return [
            (start, tuple(words[start : start + window]))
            for start in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in sorted(
        ((doc_id, text or "") for doc_id, text in rows if doc_id is not None),
        reverse=True,
    ):
        min_doc_ids |= {ngram: doc_id for _, ngram in extract_ngrams(words_of(text))}
    for doc_id, text in rows:
        words = words_of(text)
        duplicate_starts = [
            start
            for start, ngram in extract_ngrams(words)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            pos for start in duplicate_starts for pos in range(start, start + window)
        }
        yield doc_id, len(words), [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]


@pytest.mark.parametrize(("window", "vocabulary"), [(6, 3), (12, 500)])
def test_overlapping_duplicates_and_edge_cases_match_brute_force(
    spark, window, vocabulary
):
    rng, texts = random.Random(window), [random_text(0, 80, vocabulary)]
    for seed in range(1, 120):
        sources = [words_of(rng.choice(texts)) for _ in range(rng.randint(1, 3))]
        passages = [
            " ".join(words[rng.randrange(len(words)) :][: rng.randint(1, 60)])
            for words in sources
        ]
        texts.append(
            f"\n{random_text(seed, rng.randint(0, 4), vocabulary)} ".join(passages)
        )
    texts += EDGE_CASE_TEXTS * 2 + ["ab " * 20 + "cd", texts[0]]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    rows += [rows[5], rows[9], (rows[7][0], texts[0]), (None, texts[0])]
    deduped = remove_repeated_passages(
        with_clashing_columns(documents(spark, rows)), window
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.n_words, words_of(row.text)) for row in deduped],
        reference_removal(rows, window),
    )
    assert all(
        row.n_removed == row.n_words - len(words_of(row.text)) and row.spans == "mine"
        for row in deduped
    )
    assert all((row.doc_id, row.text) in rows for row in deduped if not row.n_removed)


def test_repeated_spans_split_at_graph_branches(spark):
    passage = random_text(1, 300).split()
    texts = [
        ["intro", *passage],
        [*passage, "outro"],
        ["a", "b", *passage[:100], "elsewhere"],
    ]
    spans_df = repeated_spans(documents(spark, map(" ".join, texts))).drop("row_key")
    assert_same_rows(
        spans_df, [(1, 0, 100, 0, 1), (1, 51, 300, 0, 52), (2, 2, 102, 0, 1)]
    )


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_report_matches_reference(spark, small):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(remaining_words),
            hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc_id, n_words, remaining_words in reference_removal(read_texts(small), 50)
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(queries.repeated_passages(spark, small), expected)

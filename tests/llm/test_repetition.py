from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dueline.llm import queries
from dueline.llm.repetition import (
    drop_repetitive,
    measure_repetition,
    compute_repeat_lengths,
    build_suffix_array,
)
from dueline.llm.words import split_words
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_texts,
    with_clashing_columns,
    words_of,
)

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def common_prefix_length(left, right):
    return next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )


def find_repeated_word_positions(words, ngram_size):
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return {
        pos
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for pos in range(start, start + ngram_size)
    }


def compute_base_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    n_repeat_words = len(find_repeated_word_positions(words, 8))
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_matches_naive_sort(symbols):
    symbols = [*symbols, -1]
    suffix_array, lcp = build_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )
    assert lcp.tolist() == [
        common_prefix_length(symbols[a:], symbols[b:])
        for a, b in zip(suffix_array, suffix_array[1:])
    ]


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from("ab"), max_size=25), max_size=4))
def test_repeats_do_not_cross_document_boundaries(texts):
    expected = [
        max(
            (
                common_prefix_length(words[i:], words[j:])
                for j in range(len(words))
                if j != i
            ),
            default=0,
        )
        for words in texts
        for i in range(len(words))
    ]
    assert (
        compute_repeat_lengths(
            split_words(pa.array(map(" ".join, texts), pa.string()))
        ).tolist()
        == expected
    )


def test_metrics_match_brute_force_for_edge_cases(spark):
    texts = (
        EDGE_CASE_TEXTS * 2
        + [random_text(seed, 40 * seed, vocabulary=2 + seed) for seed in range(8)]
        + [random_text(9, 200_000)]
    )
    docs_df = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    metric_rows = measure_repetition(docs_df).select("text", "repetition.*").collect()
    assert len(metric_rows) == len(texts)
    for row in metric_rows:
        assert tuple(row[name] for name in BASE_METRIC_COLUMNS) == compute_base_metrics(
            row.text
        )
        covered_positions = [pos for span in row.repeat_spans for pos in range(*span)]
        assert covered_positions == sorted(
            find_repeated_word_positions(words_of(row.text), 4)
        )
        assert row.n_covered_words == len(covered_positions)


def test_each_threshold_filters_independently(spark):
    keyword_stuffed = " ".join(f"buy our fine cheap shoes w{i}" for i in range(30))
    repeat_over_limit = (
        f"{random_text(1, 201)} {random_text(2, 1500)} {random_text(1, 201)}"
    )
    repeat_at_limit = (
        f"{random_text(1, 200)} {random_text(2, 1500)} {random_text(1, 200)}"
    )
    docs_df = with_clashing_columns(
        documents(
            spark,
            [
                keyword_stuffed,
                repeat_over_limit,
                repeat_at_limit,
                random_text(3, 19),
                random_text(3, 20),
            ],
        )
    )
    flags_df = measure_repetition(docs_df).select(
        "doc_id", "repetition.base_failed", "repetition.kept"
    )
    assert_same_rows(
        flags_df, [(doc_id, doc_id == 3, doc_id in (2, 4)) for doc_id in range(5)]
    )
    filtered_df = drop_repetitive(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [2, 4]


def test_handles_empty_input(spark):
    assert measure_repetition(documents(spark, [])).collect() == []


def test_report_matches_reference(spark, small):
    report_df = queries.repetition_rules(spark, small)
    assert report_df.columns[:8] == ["doc_id", *BASE_METRIC_COLUMNS, "kept"]
    expected = [
        (doc_id, *compute_base_metrics(text)) for doc_id, text in read_texts(small)
    ]
    assert_same_rows(report_df.select("doc_id", *BASE_METRIC_COLUMNS), expected)
    high_quality_df = spark.read.parquet(f"{small}/labels.parquet").filter(
        "quality = 1"
    )
    assert (
        report_df.join(high_quality_df, "doc_id")
        .filter("NOT base_failed AND NOT kept")
        .count()
        == 0
    )

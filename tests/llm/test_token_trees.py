import json
import os
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, from_json, lit

from dueline.llm import queries
from dueline.llm.entities import build_masking_edits
from dueline.llm.token_trees import TokenIndex, TokenTree, edit_text
from dueline.llm.tokens import (
    CachingEncoder,
    build_hf_segment_encoder,
    load_hf_tokenizer,
    read_tokenizer,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)

FRAGMENTS = st.sampled_from(
    [*" \n'sé\u0301\xa0!", "the", "  ", "12", " a b c d e", "<|endoftext|>"]
)
COUNTS = st.none() | st.integers(-1, 25)
INSERTIONS = st.lists(FRAGMENTS, max_size=12).map("".join)
EDITS = st.fixed_dictionaries({"keep": COUNTS, "delete": COUNTS, "insert": INSERTIONS})


@cache
def tools(name="word_bpe_49k.json"):
    definition = read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/{name}")
    tokenizer = load_hf_tokenizer(definition)
    encoder = CachingEncoder(build_hf_segment_encoder(definition))
    return (
        lambda text: len(tokenizer.encode(text or "", add_special_tokens=False)),
        encoder,
    )


def reference_apply_edits(text, edits):
    output, remaining = "", text or ""
    for edit in edits:
        keep = max(edit["keep"] or 0, 0)
        delete = max(edit["delete"] or 0, 0)
        output = output + remaining[:keep] + (edit["insert"] or "")
        remaining = remaining[keep + delete :]
    return output + remaining


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=200)
@given(
    batches=st.lists(st.lists(EDITS, max_size=3), max_size=8),
    leaf_segments=st.integers(1, 3),
)
def test_counts_are_exact_after_arbitrary_edits(name, batches, leaf_segments):
    (count_tokens, encoder), text, tree = (
        tools(name),
        "",
        TokenTree.over(np.zeros((0, 2))),
    )
    for edits in batches:
        expected = reference_apply_edits(text, edits)
        text, _ = edit_text(text, tree, edits, encoder, leaf_segments)
        assert text == expected
        assert tree.nodes[1].tolist() == [len(text), count_tokens(text)]
        assert (
            tree.nodes[1 : len(tree.nodes) // 2] == tree.nodes[2::2] + tree.nodes[3::2]
        ).all()


def test_persisted_index_applies_successive_edit_batches_to_edge_cases(spark, tmp_path):
    count_tokens, rows = tools()[0], [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (99, random_text(1, 200_000)),
    ]
    TokenIndex(spark).build(
        with_clashing_columns(documents(spark, rows))
    ).write.parquet(str(tmp_path / "index"))
    indexed_df = spark.read.parquet(str(tmp_path / "index"))
    assert_same_rows(
        indexed_df.select("doc_id", "n_tokens"),
        [(doc_id, count_tokens(text)) for doc_id, text in rows],
    )
    edits = [
        {"keep": 2, "delete": 3, "insert": " new words "},
        {"keep": 500_000, "delete": None, "insert": "'s"},
    ]
    edits_col = from_json(
        lit(json.dumps([*edits, None])),
        "array<struct<keep: int, delete: int, insert: string>>",
    )
    for _ in range(2):
        indexed_df = TokenIndex(spark).apply_edits(
            indexed_df.withColumn("edits", edits_col)
        )
        rows = [(doc_id, reference_apply_edits(text, edits)) for doc_id, text in rows]
    expected = [(doc_id, text, count_tokens(text)) for doc_id, text in rows]
    assert_same_rows(indexed_df.select("doc_id", "text", "n_tokens"), expected)
    assert indexed_df.filter("doc_id = 99").first().reencoded_chars < 1000


def test_handles_empty_input(spark):
    indexed_df = TokenIndex(spark).build(documents(spark, []))
    assert (
        TokenIndex(spark)
        .apply_edits(indexed_df.withColumn("edits", build_masking_edits(col("text"))))
        .collect()
        == []
    )


def test_report_matches_reference(spark, small):
    count_tokens = tools()[0]
    docs_df = spark.read.parquet(f"{small}/documents.parquet").select(
        "doc_id", "text", build_masking_edits(col("text"))
    )
    expected = [
        (
            doc_id,
            count_tokens(text),
            len(edits or ()),
            count_tokens(reference_apply_edits(text, edits or ())),
        )
        for doc_id, text, edits in docs_df.collect()
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(
        queries.masked_token_counts(spark, small).drop("reencoded_chars"), expected
    )

import struct

import pytest

import corpus_pipeline
from dueline.llm.tokens import load_hf_tokenizer, read_tokenizer
from dueline.sources.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)

# The email address is synthetic.
TEXT_WITH_PII = f"{random_text(3, 40)} write to jo.doe@mail.example.com"
ROWS = [
    (1, random_text(1, 100)),
    (2, random_text(1, 100).upper()),
    (3, random_text(2, 3000)),
    (4, random_text(2, 3000) + " postscript"),
    (5, TEXT_WITH_PII),
    (5, TEXT_WITH_PII),
    (None, random_text(4, 50)),
    *((6, text) for text in EDGE_CASE_TEXTS),
]


def test_each_stage_processes_previous_stage_output(spark):
    docs_df = with_clashing_columns(documents(spark, ROWS)).selectExpr(
        "*", "'mine' AS surrogates", "0L AS n_chars"
    )
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, ""), name)
        assert docs_df.dtypes == input_df.dtypes
        doc_ids_by_stage.append(sorted(row.doc_id or 0 for row in docs_df.collect()))
    assert doc_ids_by_stage == [
        [0, 1, 2, 3, 4, 5, 5],
        [0, 2, 3, 4, 5],
        [0, 2, 3, 5],
        [0, 2, 3, 5],
    ]
    (masked_row,) = [
        row for row in docs_df.collect() if (row.doc_id, row.text) not in ROWS
    ]
    assert "jo.doe" not in masked_row.text and (
        masked_row.n_chars,
        masked_row.surrogates,
    ) == (len(TEXT_WITH_PII), "mine")


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, stage):
    assert stage(spark, documents(spark, []), "").collect() == []


def test_run_packs_token_ids_of_retained_documents(spark, tmp_path):
    documents(spark, ROWS[:2] + ROWS[7:]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    (chunk,) = corpus_pipeline.run(spark, str(tmp_path)).collect()
    token_ids = load_hf_tokenizer(read_tokenizer(None)).encode(ROWS[1][1]).ids + [0]
    assert (chunk.doc_id, chunk.offset, chunk.ids) == (
        2,
        0,
        struct.pack(f"<{len(token_ids)}I", *token_ids),
    )

import random
import struct
import zlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dueline.llm import queries
from dueline.llm.packing import best_fit, chunk_documents, pack_sequences
from dueline.llm.tokens import load_hf_tokenizer, read_tokenizer
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_texts,
    with_clashing_columns,
)


def reference_pieces(rows, capacity):
    tokenizer = load_hf_tokenizer(read_tokenizer(None))
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def count_valid_sequences(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.selectExpr("sequence_id", "offset", "nvl(length, 0)"))
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_pieces_df(spark, lengths):
    return spark.createDataFrame([(length,) for length in lengths], "length long")


@settings(deadline=None)
@given(st.lists(st.integers(0, 20), max_size=40))
def test_best_fit_selects_fullest_bin_with_capacity(sizes):
    bin_loads = {}
    for size, (bin_id, offset) in zip(sizes, best_fit(sizes, 20), strict=True):
        assert (
            offset
            == bin_loads.get(bin_id, 0)
            == max(
                (load for load in bin_loads.values() if load + size <= 20), default=0
            )
        )
        bin_loads[bin_id] = offset + size


def test_chunks_preserve_all_token_ids_for_edge_cases(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (20, "a " * 15),
        (21, "a " * 16),
    ]
    packed_df = pack_sequences(
        chunk_documents(with_clashing_columns(documents(spark, rows)), capacity=16),
        capacity=16,
    )
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"), reference_pieces(rows, 16)
    )
    count_valid_sequences(packed_df, 16)


def test_merging_underfilled_bins_keeps_small_groups_efficient(spark):
    rng = random.Random(1)
    lengths = [rng.randint(1, 30) for _ in range(600)]
    packed_df = pack_sequences(
        make_pieces_df(spark, lengths), capacity=400, group_size=8, fan_in=4
    )
    assert sorted(row.length for row in packed_df.collect()) == sorted(lengths)
    assert count_valid_sequences(packed_df, 400) <= 1.3 * sum(lengths) / 400


def test_packing_terminates_when_bins_cannot_be_merged(spark):
    assert (
        count_valid_sequences(
            pack_sequences(
                make_pieces_df(spark, [6] * 50 + [None]), capacity=10, group_size=8
            ),
            10,
        )
        == 50
    )


def test_raises_when_chunk_exceeds_capacity(spark):
    with pytest.raises(Exception, match="does not fit"):
        pack_sequences(make_pieces_df(spark, [11]), capacity=10)


def test_handles_empty_input(spark):
    assert pack_sequences(chunk_documents(documents(spark, []))).collect() == []


def test_report_packs_all_chunks_near_optimally(spark, small):
    report_df = queries.best_fit_packing(spark, small)
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_pieces(read_texts(small), 2048)
    ]
    assert report_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert_same_rows(report_df.drop("sequence_id", "offset"), expected)
    assert (
        count_valid_sequences(report_df, 2048)
        <= sum(chunk[3] for chunk in expected) / 2048 + 2
    )

import json
import os
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dueline.llm.tokens import (
    broadcast_hf_encoder,
    load_hf_tokenizer,
    read_tokenizer,
    split_segments,
)


@cache
def library(name):
    return load_hf_tokenizer(read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/{name}"))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=500)
@given(text=st.text("aZé1's.,! \n\xa0\u3000\u0301", max_size=30))
def test_segmentation_preserves_text_and_pre_tokens(name, text):
    segments = split_segments(pa.array(["before", text, None])[1:]).values.to_pylist()
    assert "".join(segments) == text
    assert (
        library(name).encode(segments, is_pretokenized=True).ids
        == library(name).encode(text).ids
    )


def test_rejects_tokenizer_with_tokens_spanning_segments(spark):
    definition = json.loads(read_tokenizer(None))
    definition["added_tokens"][0]["content"] = "<two words>"
    with pytest.raises(ValueError, match="pre-tokens"):
        broadcast_hf_encoder(spark, json.dumps(definition))

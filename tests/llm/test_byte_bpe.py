"""Tests for BPE encoding against tiktoken, and for round-trip decoding."""

import sys

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.byte_bpe import BytePairCodec, decode_tokens, encode_texts
from rollbook.llm.merge_replay import MergeTable, replay_merges
from rollbook.llm.pretokenizer import character_classes, split_words
from tests.llm.conftest import SPLIT_PATTERN, library_encoding
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    make_text_array,
)
from tests.support import make_dataframe, collect_rows

BYTES = [bytes([byte]) for byte in range(256)]
CLASSES = character_classes()
EDGE_CASE_FRAGMENTS = st.lists(
    st.sampled_from([*"''  \n\xa0\x1c　stdmS7٣é界🌿.", "re", "ll", "ve", "r"])
)


def encoded(codec, texts):
    return pa.concat_arrays(codec.encode(make_text_array(*texts)))


@settings(max_examples=500)
@given(st.lists(EDGE_CASE_FRAGMENTS.map("".join), max_size=4))
def test_split_words_matches_reference_regex(texts):
    words, offsets = split_words(make_text_array(*texts), CLASSES)
    actual = pa.ListArray.from_arrays(offsets, words.cast(pa.string())).to_pylist()
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@given(st.lists(st.text() | EDGE_CASE_FRAGMENTS.map("".join), min_size=1, max_size=4))
def test_encoding_matches_tiktoken_and_round_trips(codec, library, texts):
    token_ids = encoded(codec, texts)
    assert token_ids.to_pylist() == list(map(library.encode_ordinary, texts))
    assert (
        pa.concat_arrays(codec.decode(token_ids)).cast(pa.string()).to_pylist() == texts
    )


def test_encodes_long_runs_and_full_unicode_range(codec, library):
    code_points = (
        point for point in range(0, sys.maxunicode, 37) if not 0xD800 <= point < 0xE000
    )
    texts = [
        "a" * 20_001,
        " " * 5_000 + "x",
        "ab" * 9_000,
        "'s".join(map(chr, code_points)),
    ]
    assert encoded(codec, texts).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


@settings(max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True, max_size=20),
    st.lists(st.text("ab", min_size=5, max_size=24), max_size=5),
)
def test_replay_merges_handles_arbitrary_rank_order(merged_tokens, words):
    tokens = BYTES + [token.encode() for token in merged_tokens]
    token_ids = replay_merges(MergeTable(tokens), pa.array(words, pa.binary()))
    assert token_ids.to_pylist() == list(
        map(library_encoding(tokens).encode_ordinary, words)
    )


def test_codec_keeps_vocabulary_words_whole_and_requires_all_bytes():
    token_ids = encoded(BytePairCodec([*BYTES, b"xyz"]), ["xyz", "xyzx"])
    assert token_ids.to_pylist() == [[256], [*b"xyzx"]]
    with pytest.raises(ValueError, match="256"):
        BytePairCodec(BYTES[1:])


def test_edge_case_rows_round_trip(spark, codec, library):
    result = encode_texts(make_edge_case_documents(spark), codec)
    expected = [
        (doc_id, library.encode_ordinary(text or "")) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_rows(result.select("doc_id", "token_ids")) == expected
    decoded = collect_rows(decode_tokens(result, codec).select("decoded", "size"))
    assert decoded == [((text or "").encode(), "extra") for _, text in EDGE_CASE_ROWS]


def test_handles_nulls_and_empty_input(spark, codec, library):
    tokens_df = make_dataframe(
        spark,
        [(None,), ([None, *library.encode_ordinary("a")],)],
        "token_ids array<int>",
    )
    assert collect_rows(decode_tokens(tokens_df, codec)) == [(b"",), (b"a",)]
    assert encode_texts(make_documents(spark, []), codec).isEmpty()

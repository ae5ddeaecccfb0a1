"""Test the text array helpers against pure Python references, and the doc id prefilter."""

import re

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unhex

from rollbook.llm import documents as documents_module
from rollbook.llm.documents import (
    select_keyed_texts,
    map_texts,
    build_doc_id_prefilter,
    slice_texts,
    exclude_documents,
)
from rollbook.llm.words import Words, normalise_words
from tests.llm.corpus import make_text_array
from tests.support import collect_rows

TEXT_LISTS = st.lists(st.text("abAé\0 \t\n\x0b\x1c\xa0", max_size=60), max_size=6)


@given(TEXT_LISTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    texts = [*texts, "x" * 8 + "a" * 8 + "b" * 8, "x" * 8 + "b" * 8 + "a" * 8]
    expected = [text.encode().lower().split() for text in texts]
    words = Words.of(make_text_array(*texts))
    assert list(words.offsets[1:] - words.offsets[:-1]) == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


@given(st.lists(st.text("aZÉß7 _.,’—\n界", max_size=20), max_size=5))
def test_normalised_words_are_lowercase_alphanumeric(texts):
    expected = [" ".join(re.findall(r"[^\W_]+", text.lower())) for text in texts]
    assert [
        text.strip() for text in normalise_words(make_text_array(*texts)).to_pylist()
    ] == expected


@given(TEXT_LISTS, st.integers(1, 50))
def test_slices_contain_every_text_exactly_once(texts, slice_size):
    slices = [
        chunk.to_pylist() for chunk in slice_texts(make_text_array(*texts), slice_size)
    ]
    assert all(slices) and sum(slices, []) == texts


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupt_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert collect_rows(
        map_texts(corrupt_df, lambda texts: [texts], "seen string")
    ) == [("a�b",)]


def test_prefilter_has_few_false_positives_and_saturation_does_not_change_results(
    spark, monkeypatch
):
    docs_df = spark.range(20_000).select(
        col("id").alias("doc_id"), lit("same").alias("text")
    )
    selected_df = docs_df.filter("doc_id < 1000")
    candidate_ids = {
        doc_id
        for doc_id, _ in collect_rows(
            docs_df.filter(build_doc_id_prefilter(selected_df))
        )
    }
    assert set(range(1_000)) <= candidate_ids and len(candidate_ids) < 1_400
    for max_words in (40, 1):
        monkeypatch.setattr(documents_module, "MAX_FILTER_WORDS", max_words)
        remaining_df = exclude_documents(docs_df, select_keyed_texts(selected_df))
        assert remaining_df.agg(F.min("doc_id"), count("*")).first() == (1_000, 19_000)

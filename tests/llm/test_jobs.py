"""Test the corpus jobs on sample tables against SQL, library and pure Python references."""

import html
import re
from hashlib import sha256
from zlib import crc32

import duckdb
import pyarrow as pa
import pytest

from rollbook.catalog import read_result_sql
from rollbook.llm import jobs
from tests.llm.test_language_model import (
    reference_unigram_scores,
    extract_unigram_scores,
)
from tests.llm.test_near_dedup import brute_force_near_duplicates
from tests.support import assert_same_rows, input_rows, collect_rows, sample_folder


@pytest.fixture(scope="module")
def small() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="module")
def docs(small) -> list[tuple]:
    return sorted(row[:2] for row in input_rows(small, "documents"))


def test_page_texts_extracts_article_text(spark, small):
    expected = []
    for page_id, url, page in sorted(input_rows(small, "pages")):
        blocks = re.split(
            "</?p>|<br>|</h1>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert sorted(collect_rows(jobs.page_texts(spark, small))) == expected


def test_exact_copy_groups_match_sql(spark, sample):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM read_parquet('{sample}/documents.parquet')"
    )
    expected = pa.table(connection.sql(read_result_sql(jobs.exact_copy_groups)).arrow())
    assert_same_rows(jobs.exact_copy_groups(spark, sample).toArrow(), expected)


def test_near_copy_groups_match_brute_force(spark, small, docs):
    assert sorted(
        collect_rows(jobs.near_copy_groups(spark, small))
    ) == brute_force_near_duplicates(docs)


def test_shard_manifest_has_checksum_for_every_document(spark, small, docs):
    manifest = sorted(collect_rows(jobs.shard_manifest(spark, small)))
    expected = [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()), "bytes")
        for doc_id, text in docs
    ]
    assert [row[:4] for row in manifest] == expected
    assert {row[4] for row in manifest} == set(range(16))


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, small, docs
):
    scores = jobs.language_model_scores(spark, small).collect()
    assert extract_unigram_scores(scores) == reference_unigram_scores(
        docs, lambda doc_id: crc32(b"%d" % doc_id) % 5 == 1
    )
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0


def test_toxicity_is_predicted_for_held_out_documents(spark):
    data_dir = sample_folder("sf0.1")
    labels = {doc_id: toxic for doc_id, _, toxic in input_rows(data_dir, "labels")}
    scores = jobs.toxicity_scores(spark, data_dir).collect()
    held_out_ids = {row.doc_id for row in scores if row.held_out}
    assert held_out_ids == {
        row.doc_id for row in scores if crc32(b"%d" % row.doc_id) % 4 == 2
    }
    assert not held_out_ids & {
        neighbour.doc_id for row in scores for neighbour in row.evidence
    }
    toxic_ids = {doc_id for doc_id in held_out_ids if labels.get(doc_id)}
    flagged_ids = (
        {row.doc_id for row in scores if row.predicted} & held_out_ids & set(labels)
    )
    assert len(toxic_ids & flagged_ids) > 0.9 * max(len(toxic_ids), len(flagged_ids))


def test_encoding_checksums(spark, small, docs, library):
    expected = []
    for doc_id, text in docs:
        token_ids = library.encode_ordinary(text)
        checksums = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *checksums))
    assert sorted(collect_rows(jobs.encoding_checksums(spark, small))) == expected


def test_word_piece_counts_cover_every_word(spark, small, docs):
    counts = sorted(collect_rows(jobs.word_piece_counts(spark, small)))
    assert [row[:2] for row in counts] == [
        (doc_id, len(text.encode().split())) for doc_id, text in docs
    ]


def test_packed_sequences_preserve_token_count(spark, small, docs, library):
    packed_tokens = sum(
        row[1] for row in collect_rows(jobs.packed_sequences(spark, small))
    )
    assert packed_tokens == sum(
        len(library.encode_ordinary(text)) + 1 for _, text in docs
    )


def test_contamination_flags_only_documents_containing_benchmark_items(spark, sample):
    benchmark_texts = [text.lower() for _, text in input_rows(sample, "benchmark")]
    rows = input_rows(sample, "documents")
    expected_ids = {
        doc_id
        for doc_id, text, *_ in rows
        if any(item in text.lower() for item in benchmark_texts)
    }
    flagged_ids = {
        row[0]
        for row in collect_rows(jobs.benchmark_contamination(spark, sample))
        if row[1]
    }
    assert expected_ids and flagged_ids == expected_ids

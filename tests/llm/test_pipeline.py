"""Test the pipeline on a corpus with one injected case per stage. The insults are made up."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, make_edge_case_documents, random_text
from tests.support import add_file, row_multiset, collect_rows


def write_corpus(folder, documents=(), labels=(), benchmark=()) -> str:
    tables = {
        "documents": (documents, [("doc_id", pa.int64()), ("text", pa.string())]),
        "labels": (labels, [("doc_id", pa.int64()), ("toxic", pa.int32())]),
        "benchmark": (benchmark, [("item_id", pa.int64()), ("text", pa.string())]),
    }
    for name, (rows, fields) in tables.items():
        add_file(
            folder, name, pa.Table.from_struct_array(pa.array(rows, pa.struct(fields)))
        )
    return str(folder)


def test_pipeline_removes_injected_cases_and_tokenizes_clean_documents(
    spark, library, tmp_path
):
    clean_docs = {doc_id: random_text(doc_id, 120) for doc_id in range(100)}
    toxic_docs = {
        doc_id: random_text(doc_id, 120) + " you wuzzock" for doc_id in range(100, 115)
    }
    injected_docs = {
        200: clean_docs[1].replace(" ", "\n"),
        201: clean_docs[2] + " and a little more",
        202: f"{random_text(202, 50)} {random_text(300, 20).title()} {random_text(203, 50)}",
    }
    labels = [(doc_id, int(doc_id in toxic_docs)) for doc_id in range(20, 110)]
    rows = list((clean_docs | toxic_docs | injected_docs).items())
    data_dir = write_corpus(tmp_path, rows, labels, [(1, random_text(300, 20))])
    expected_tokens = {
        doc_id: library.encode_ordinary(text) for doc_id, text in clean_docs.items()
    }
    assert sorted(collect_rows(corpus_pipeline.run(spark, data_dir))) == [
        (doc_id, len(token_ids), token_ids, True)
        for doc_id, token_ids in expected_tokens.items()
    ]


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    ("name", "staying"),
    [
        ("toxicity", range(10)),
        ("exact_dedup", [0, 2, 3, 5, 7, 8]),
        ("near_dedup", [0, 1, 2, 3, 5, 7, 8]),
        ("decontamination", [0, 1, 2, 5, 7, 8, 9]),
    ],
)
def test_filter_stages_preserve_all_columns_of_edge_case_rows(
    spark, tmp_path, name, staying
):
    data_dir = write_corpus(
        tmp_path, labels=[(4, 0), (None, 1)], benchmark=[(1, random_text(1, 30))]
    )
    docs_df = make_edge_case_documents(spark)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    extra_values = ("extra",) * (len(docs_df.columns) - 2)
    assert result_df.dtypes == docs_df.dtypes
    assert row_multiset(result_df) == Counter(
        EDGE_CASE_ROWS[i] + extra_values for i in staying
    )


def test_all_edge_case_rows_are_tokenized(spark):
    result_df = corpus_pipeline.tokenize(
        spark, make_edge_case_documents(spark), "unused"
    )
    assert row_multiset(result_df.select("doc_id", "round_trip")) == Counter(
        (doc_id, True) for doc_id, _ in EDGE_CASE_ROWS
    )

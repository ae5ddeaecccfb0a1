"""Test sequence packing against a linear search, and the round trip back to documents."""

from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollbook.llm.packing import (
    as_matrix,
    best_fit_decreasing,
    pack_documents,
    write_packed,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    random_text,
)


@given(st.data(), st.integers(1, 40))
def test_best_fit_decreasing_matches_linear_search(data, length):
    sizes = data.draw(st.lists(st.integers(1, length), max_size=60))
    remaining_capacities = []
    for size in sorted(sizes, reverse=True):
        if candidates := [
            capacity for capacity in remaining_capacities if capacity >= size
        ]:
            remaining_capacities.remove(min(candidates))
        remaining_capacities.append(min(candidates, default=length) - size)
    sequences = best_fit_decreasing(sizes, length)
    assert sorted(sum(sequences, [])) == list(range(len(sizes)))
    assert sorted(
        length - sum(sizes[i] for i in sequence) for sequence in sequences
    ) == sorted(remaining_capacities)


def unpack_segments(packed_df, length: int, pad_token_id: int) -> Counter:
    """Check position ids and padding, then return each segment's (doc id, offset, token ids)."""
    table, segments = packed_df.toArrow(), Counter()
    assert len(set(table["sequence_id"])) == len(table)
    columns = (table[name].combine_chunks() for name in ("input_ids", "position_ids"))
    input_matrix, position_matrix = (
        as_matrix(column, length).tolist() for column in columns
    )
    for row, input_ids, position_ids in zip(
        table.to_pylist(), input_matrix, position_matrix, strict=True
    ):
        spans, pad_length = list(pairwise(row["cu_seqlens"])), length - row["n_tokens"]
        expected_positions = [n for start, end in spans for n in range(end - start)]
        assert position_ids == expected_positions + [0] * pad_length
        assert input_ids[row["n_tokens"] :] == [pad_token_id] * pad_length
        segment_tokens = (tuple(input_ids[start:end]) for start, end in spans)
        segments.update(
            zip(row["doc_ids"], row["doc_offsets"], segment_tokens, strict=True)
        )
    return segments


def expected_segments(rows, library, length: int) -> Counter:
    docs_with_eos = [
        (doc_id, [*library.encode_ordinary(text or ""), library.n_vocab])
        for doc_id, text in rows
    ]
    return Counter(
        (doc_id, offset, tuple(token_ids[offset : offset + length]))
        for doc_id, token_ids in docs_with_eos
        for offset in range(0, len(token_ids), length)
    )


def test_written_sequences_are_nearly_full_and_preserve_all_tokens(
    spark, codec, library, output
):
    rows = [(doc_id, random_text(doc_id, doc_id % 90)) for doc_id in range(900)]
    packed_df = write_packed(
        make_documents(spark, rows).coalesce(2), codec, output, length=128
    )
    assert unpack_segments(packed_df, 128, len(codec)) == expected_segments(
        rows, library, 128
    )
    assert packed_df.agg({"n_tokens": "avg"}).first()[0] > 0.98 * 128


def test_edge_case_rows(spark, codec, library):
    packed_df = pack_documents(make_edge_case_documents(spark), codec, length=70_000)
    assert unpack_segments(packed_df, 70_000, len(codec)) == expected_segments(
        EDGE_CASE_ROWS, library, 70_000
    )


def test_accepts_empty_input_and_rejects_zero_length(spark, codec, output):
    assert write_packed(make_documents(spark, []), codec, output).isEmpty()
    with pytest.raises(ValueError, match="at least one"):
        pack_documents(make_documents(spark, []), codec, length=0)

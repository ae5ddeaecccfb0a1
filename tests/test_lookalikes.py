"""Test each code path of the match candidate filters against brute-force pairwise comparison."""

from itertools import permutations
from random import Random

import pyarrow as pa
import pytest

from rollbook.operators import lookalikes
from tests.support import make_dataframe, collect_rows
from tests.test_similarity import edit_distance


@pytest.mark.parametrize("block_rows", [10_000, 8, 0])
def test_keeps_similar_strings_regardless_of_edit_position(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(lookalikes, "BLOCK_ROWS", block_rows)
    # The strings and their typos are synthetic.
    rng = Random(1)
    pairs = []
    for length in (
        1,
        2,
        3,
        8,
        *(lookalikes.PREFIX_LENGTH + offset for offset in (-1, 0, 1, 5)),
    ):
        for pos in range(length + 1):
            for replaced_chars in (0, 1):
                text = "".join(rng.choices("abé🌿\0", k=length))
                day = len(pairs) if length < 10 else -1
                pairs.append(
                    (day, text, text[:pos] + "x" + text[pos + replaced_chars :])
                )
    assert all(edit_distance(*texts) == 1 for _, *texts in pairs)
    similar_rows = {(day, text) for day, *texts in pairs for text in texts}
    unmatched_rows = {(-1, "stands alone"), (-1, "like no other"), (-2, "stands alone")}
    null_or_empty_rows = [(None, "a"), (-1, None), (-1, "")] * 2

    df = make_dataframe(
        spark,
        [*similar_rows, *unmatched_rows, *null_or_empty_rows],
        "day int, name string",
    )
    actual = set(collect_rows(lookalikes.spelled_alike(df, df.day, "name")))
    assert actual == (similar_rows if block_rows else similar_rows | unmatched_rows)


@pytest.mark.parametrize("batch_rows", [1, 2, 3, 5, 100])
def test_rebatching_does_not_split_blocks(batch_rows):
    blocks = [-3, -3, -1, 0, 0, 0, 0, 0, 0, 0, 4, 5, 5, 9]
    batches = pa.table({"_block": blocks}).to_batches(batch_rows)
    rebatched = [
        batch["_block"].to_pylist()
        for batch in lookalikes._rebatch_by_block(iter(batches))
    ]
    assert [block for batch in rebatched for block in batch] == blocks
    assert sum(len(set(batch)) for batch in rebatched) == len(set(blocks))


@pytest.mark.parametrize("any_of", [(), ("x", "y")])
@pytest.mark.parametrize("block_rows", [10_000, 3])
def test_keeps_rows_with_shared_blocking_key(spark, monkeypatch, block_rows, any_of):
    monkeypatch.setattr(lookalikes, "BLOCK_ROWS", block_rows)
    rng = Random(2)
    rows = [
        (n, *(rng.randrange(upper_bound) or None for upper_bound in (80, 4, 4)))
        for n in range(200)
    ]
    blocks = [row[1] for row in rows]
    expected = {row for row in rows if row[1] and blocks.count(row[1]) > block_rows}
    for left, right in permutations(rows, 2):
        _, same_block, same_x, same_y = (
            a is not None and a == b for a, b in zip(left, right)
        )
        if same_block and (same_x or same_y or not any_of):
            expected.add(left)

    df = make_dataframe(spark, rows, "id long, block int, x int, y int")
    actual = collect_rows(lookalikes.sharing_a_block(df, df.block, any_of))
    assert sorted(actual) == sorted(expected)

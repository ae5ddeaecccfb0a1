"""Test peak task memory and the memory retained by workers. The words are synthetic."""

import os
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa

from rollbook.llm.documents import map_texts
from rollbook.llm.merge_replay import MergeTable, replay_merges
from tests.llm.conftest import library_encoding
from tests.llm.corpus import make_documents
from tests.support import collect_rows

MIB = 2**20


def test_worker_releases_memory_after_task_finishes(spark):
    def read_rss_bytes(pid: int) -> int:
        status = Path(f"/proc/{pid}/status").read_text()
        return 1024 * int(re.search(r"RssAnon:\s+(\d+)", status)[1])

    def allocate_memory(texts: pa.Array) -> list:
        pid, arrays = os.getpid(), []
        baseline = read_rss_bytes(pid)
        while (peak := read_rss_bytes(pid)) < baseline + 200 * MIB:
            arrays += [np.full(2**13, peak), pa.repeat(peak, 2**13)]
        return [[pid], [baseline], arrays[-1][:1]]

    usage_df = map_texts(
        make_documents(spark, [(1, "a")]),
        allocate_memory,
        "worker long, before long, peak long",
    )
    [(pid, baseline, peak)] = collect_rows(usage_df.drop("doc_id"))
    assert read_rss_bytes(pid) - baseline < (peak - baseline) / 10


def test_replay_merges_stays_correct_with_bounded_memory_as_input_grows():
    tokens = [bytes([byte]) for byte in range(256)] + [
        b"ab" * 2**power for power in range(6)
    ]
    words = ["ab" * length for length in (31, 32, 33)]
    expected_ids = pa.array(
        map(library_encoding(tokens).encode_ordinary, words), pa.list_(pa.int32())
    )

    def measure_peak_bytes(input_bytes: int) -> int:
        indices = np.arange(input_bytes // 64) % len(words)
        input_words = pa.array(words, pa.binary()).take(indices)
        tracemalloc.start()
        try:
            assert replay_merges(MergeTable(tokens), input_words).equals(
                expected_ids.take(indices)
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(8 * MIB) < 1.5 * measure_peak_bytes(2 * MIB)

"""Pack tokenised documents into fixed-length training sequences using best-fit decreasing.

The method follows Ding et al., "Fewer truncations improve language modeling" (2024). Only
documents longer than a sequence are split. Segments are placed longest first, each in the sequence
with the smallest sufficient remaining capacity, which a segment tree finds in logarithmic time.

Each task packs its own partition in pools of a few thousand documents. This already fills the
sequences almost completely, so no shuffle is needed.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from rollbook.llm import ragged
from rollbook.llm.byte_bpe import REPLAY_BATCH_BYTES, BytePairCodec
from rollbook.llm.documents import slice_texts, sanitise_text
from rollbook.sources.tables import publish

SEQUENCE_LENGTH = 2048

_CELLS_PER_BATCH = 2**19
_COLUMNS = {
    "n_tokens": "int",
    "doc_ids": "array<long>",
    "doc_offsets": "array<long>",
    "cu_seqlens": "array<int>",
    "input_ids": "binary",
    "position_ids": "binary",
}


class _OpenSequences:
    """Partially filled sequences, indexed by remaining capacity with a max segment tree."""

    def __init__(self, length: int) -> None:
        self._leaves = 1 << length.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = {}

    def _set_leaf(self, capacity: int, value: int) -> None:
        tree = self._most_room
        node = self._leaves + capacity
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node = node // 2

    def add(self, sequence_id: int, capacity: int) -> None:
        self._with_room.setdefault(capacity, []).append(sequence_id)
        self._set_leaf(capacity, capacity)

    def take_tightest(self, min_capacity: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence and return its id and capacity, or None if nothing fits."""
        tree, node = self._most_room, 1
        if tree[node] < min_capacity:
            return None
        while node < self._leaves:
            node = 2 * node + (tree[2 * node] < min_capacity)
        capacity = node - self._leaves
        sequence_id = self._with_room[capacity].pop()
        if not self._with_room[capacity]:
            self._set_leaf(capacity, 0)
        return sequence_id, capacity


def best_fit_decreasing(sizes: Sequence[int], length: int) -> list[list[int]]:
    """Bin-pack segments and return each sequence as a list of indices into ``sizes``.

    Sizes must be between 1 and ``length``. Segments of equal size are placed in input order.
    """
    sequences: list[list[int]] = []
    open_sequences = _OpenSequences(length)
    for segment_id in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        sequence_id, capacity = open_sequences.take_tightest(sizes[segment_id]) or (
            len(sequences),
            length,
        )
        if sequence_id == len(sequences):
            sequences.append([])
        sequences[sequence_id].append(segment_id)
        if capacity > sizes[segment_id]:
            open_sequences.add(sequence_id, capacity - sizes[segment_id])
    return sequences


def pack_documents(
    docs: DataFrame, codec: BytePairCodec, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Encode all documents and pack them into sequences of ``length`` ids, one sequence per row.

    Each document is terminated by the end token id ``len(codec)``, which is also used for padding.

    - ``sequence_id`` is unique, and ``n_tokens`` is the number of non-padding tokens.
    - ``cu_seqlens`` holds the cumulative segment lengths, from 0 to ``n_tokens``.
    - ``doc_ids`` and ``doc_offsets`` give each segment's source document and starting token
      offset. Sorting segments by both reconstructs the documents.
    - ``input_ids`` and ``position_ids`` are binary matrix rows; decode them with ``as_matrix``.
      Positions restart at 0 in each segment and are 0 for padding.

    Null or empty text is encoded as a single end token. Rows with null or duplicate ids are packed
    normally, other columns are ignored, and empty input produces no sequences. Which documents
    share a sequence depends on the input partitioning.
    """
    if length < 1:
        raise ValueError("a sequence must hold at least one token")
    end_id = len(codec)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in slice_texts(batch["text"], REPLAY_BATCH_BYTES):
                documents = [
                    doc
                    for ids in codec.encode(texts)
                    for doc in _append_end_token(ids, end_id)
                ]
                yield from _pack_pool(
                    batch["doc_id"][row_offset:], documents, length, end_id
                )
                row_offset += len(texts)

    schema = ", ".join(map(" ".join, _COLUMNS.items()))
    packed = docs.select(col("doc_id").cast("long"), sanitise_text()).mapInArrow(
        pack_partition, schema
    )
    return packed.select(monotonically_increasing_id().alias("sequence_id"), "*")


def write_packed(
    docs: DataFrame, codec: BytePairCodec, path: str, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Atomically write the output of ``pack_documents`` as a table, and read it back."""
    return publish(pack_documents(docs, codec, length), path)


def as_matrix(rows: pa.BinaryArray, length: int = SEQUENCE_LENGTH) -> np.ndarray:
    """View ``input_ids`` or ``position_ids`` values as a matrix with one sequence per row.

    Elements are little-endian uint16 if all possible values fit, and uint32 otherwise.
    """
    data, _ = ragged.flat_bytes(rows)
    itemsize = len(data) // (len(rows) * length) if len(rows) else 2
    return data.view(f"<u{itemsize}").reshape(len(rows), length)


def _cell_dtype(max_value: int) -> str:
    return "<u2" if max_value < 2**16 else "<u4"


def _append_end_token(token_ids: pa.ListArray, end_id: int) -> list[np.ndarray]:
    """Return each document's token ids with ``end_id`` appended."""
    ids, offsets = ragged.flat_values(token_ids)
    ids = np.insert(ids.astype(_cell_dtype(end_id)), offsets[1:], end_id)
    return np.split(ids, offsets[1:-1] + np.arange(1, len(offsets) - 1))


def _pack_pool(
    doc_ids: pa.Array, documents: list[np.ndarray], length: int, pad_id: int
) -> Iterator[pa.RecordBatch]:
    segment_starts = [
        (row, pos)
        for row, ids in enumerate(documents)
        for pos in range(0, len(ids), length)
    ]
    segments = [documents[row][pos : pos + length] for row, pos in segment_starts]
    rows, doc_offsets = np.array(segment_starts).T
    sequences = best_fit_decreasing([len(segment) for segment in segments], length)
    position_range = np.arange(length, dtype=_cell_dtype(length - 1))

    batch_size = max(1, _CELLS_PER_BATCH // length)
    for batch_start in range(0, len(sequences), batch_size):
        batch = sequences[batch_start : batch_start + batch_size]
        ids = np.full((len(batch), length), pad_id, _cell_dtype(pad_id))
        position_ids = np.zeros(ids.shape, position_range.dtype)
        cu_seqlens = [[0] for _ in batch]
        for row, (segment_ids, ends) in enumerate(zip(batch, cu_seqlens)):
            for segment_id in segment_ids:
                start, size = ends[-1], len(segments[segment_id])
                ids[row, start : start + size] = segments[segment_id]
                position_ids[row, start : start + size] = position_range[:size]
                ends.append(start + size)
        segment_order = np.concatenate(batch)
        offsets = ragged.lengths_to_offsets([len(seq) for seq in batch])
        row_starts = np.arange(len(batch) + 1) * length
        columns = [
            pa.array([ends[-1] for ends in cu_seqlens], pa.int32()),
            ragged.list_array(doc_ids.take(rows[segment_order]), offsets),
            ragged.list_array(doc_offsets[segment_order], offsets),
            pa.array(cu_seqlens, pa.list_(pa.int32())),
            ragged.binary_array(ids.ravel(), row_starts),
            ragged.binary_array(position_ids.ravel(), row_starts),
        ]
        yield pa.record_batch(columns, list(_COLUMNS))

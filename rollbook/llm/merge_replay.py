"""Apply the merges of a BPE vocabulary to batches of words.

Each batch holds a few megabytes of words in a single linked list of tokens. An inverted index maps
each mergeable token pair to the positions where it occurs. Merges are replayed in rank order: each
is applied at all of its positions in one vectorised step, and only the adjacent pairs are
reindexed.
"""

import heapq
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rollbook.llm import ragged

# Input bytes per batch. The linked list and its index use many times this much memory.
_MERGE_BATCH_SIZE = 2 * 2**20


class MergeTable:
    """Lookup table of the token pair that forms each token in a ranked vocabulary.

    ``gap`` is a sentinel id (the highest id plus one) that marks the absence of a token.
    """

    def __init__(self, tokens: Sequence[bytes]) -> None:
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self.gap = len(tokens)
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.pairs = np.full((self.gap, 2), self.gap, np.int32)
        for token, rank in ranks.items():
            if len(parts := _last_merge(token, ranks)) == 2:
                self.pairs[rank] = [ranks[part] for part in parts]

        merge_ranks = np.flatnonzero(self.pairs[:, 0] != self.gap)
        keys = self._keys(*self.pairs[merge_ranks].T)
        self._sorted_keys = np.append(np.sort(keys), np.iinfo(np.int64).max)
        self._sorted_ranks = merge_ranks[np.argsort(keys)]
        parts = self.pairs[merge_ranks]
        self.enables_earlier = set(parts[parts > merge_ranks[:, None]].tolist())

    def _keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * np.int64(self.gap + 1) + right

    def find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the mergeable pairs and their merge ranks."""
        keys = self._keys(left, right)
        insertion_points = self._sorted_keys.searchsorted(keys)
        (matches,) = (self._sorted_keys[insertion_points] == keys).nonzero()
        return matches, self._sorted_ranks[insertion_points[matches]]


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Run BPE on a token's bytes until two parts remain or no merge applies.

    The token is formed from the same two parts in any word, because the merges that produce it
    never involve bytes outside it.
    """
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        merged_pairs = (left + right for left, right in pairwise(parts))
        candidates = [
            (ranks[merged], i, merged)
            for i, merged in enumerate(merged_pairs)
            if merged in ranks
        ]
        if not candidates:
            break
        _, i, merged = min(candidates)
        parts[i : i + 2] = [merged]
    return parts


def replay_merges(table: MergeTable, words: pa.BinaryArray) -> pa.ListArray:
    """Encode each word as token ids by repeatedly merging the leftmost pair of lowest rank."""
    batch_slices = ragged.row_slices(ragged.flat_bytes(words)[1], _MERGE_BATCH_SIZE)
    merged = [_merge_batch(table, words[batch_slice]) for batch_slice in batch_slices]
    return pa.chunked_array(merged, pa.list_(pa.int32())).combine_chunks()


def _merge_batch(table: MergeTable, words: pa.BinaryArray) -> pa.ListArray:
    state = _ReplayState(table, *ragged.flat_bytes(words))
    while state.ranks:
        state.apply_next()
    tokens, separators = state.tokens, state.gaps
    del state
    is_token = tokens != table.gap
    lengths = np.add.reduceat(is_token, separators, dtype=np.int32)[:-1]
    return ragged.list_array(tokens[is_token], ragged.lengths_to_offsets(lengths))


class _ReplayState:
    """A linked list of tokens with sentinels around each word, and an index of pending merges."""

    _INDEXED_AT_ONCE = 2**17

    def __init__(
        self, table: MergeTable, data: np.ndarray, offsets: np.ndarray
    ) -> None:
        self.table = table
        self.tokens = np.insert(table.byte_ids[data], offsets, table.gap)
        self.gaps = offsets + np.arange(len(offsets))
        size = len(self.tokens)
        self.after = np.arange(1, size + 1, dtype=np.int32)
        self.before = np.arange(-1, size - 1, dtype=np.int32)
        self.positions: dict[int, bytearray] = {}
        self.ranks: list[int] = []
        for start in range(0, size - 1, self._INDEXED_AT_ONCE):
            self._index(np.arange(start, min(start + self._INDEXED_AT_ONCE, size - 1)))

    def _index(self, starts: np.ndarray) -> None:
        """Index the mergeable pairs that begin at ``starts`` by merge rank."""
        matches, ranks = self.table.find(
            self.tokens.take(starts), self.tokens.take(self.after.take(starts))
        )
        if not len(matches):
            return
        entries = ranks << 32 | starts[matches]
        entries.sort()
        ranks = entries >> 32
        packed_positions = entries.astype(np.int32).tobytes()
        (run_starts,) = ragged.run_start_mask(ranks).nonzero()
        bounds = [*(4 * run_starts).tolist(), len(packed_positions)]
        for rank, start, end in zip(ranks[run_starts].tolist(), bounds, bounds[1:]):
            if rank not in self.positions:
                self.positions[rank] = bytearray()
                heapq.heappush(self.ranks, rank)
            self.positions[rank] += packed_positions[start:end]

    def apply_next(self) -> None:
        """Apply the pending merge with the lowest rank, skipping stale index entries."""
        rank = heapq.heappop(self.ranks)
        left, right = self.table.pairs[rank].tolist()
        starts = np.frombuffer(self.positions.pop(rank), np.int32).astype(np.intp)
        starts = starts[
            (self.tokens[starts] == left)
            & (self.tokens.take(self.after[starts]) == right)
        ]
        if not len(starts):
            return
        if rank in self.table.enables_earlier:
            starts = self._leftmost_in_each_word(np.unique(starts))
        elif left == right:
            starts = self._without_overlaps(np.unique(starts))

        right_positions = self.after[starts]
        next_positions = self.after.take(right_positions)
        self.tokens[starts] = rank
        self.tokens.put(right_positions, self.table.gap)
        self.after[starts] = next_positions
        self.before.put(next_positions, starts)
        self._index(np.concatenate([self.before[starts], starts]))

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of identical tokens, starting from the left."""
        indices = np.arange(len(starts))
        overlaps_previous = np.append(False, self.after[starts[:-1]] == starts[1:])
        return starts[
            (indices - np.maximum.accumulate(np.where(overlaps_previous, 0, indices)))
            % 2
            == 0
        ]

    def _leftmost_in_each_word(self, starts: np.ndarray) -> np.ndarray:
        """Return the leftmost position in each word and requeue the rest.

        The rest are deferred because a newly enabled lower-rank merge may consume their tokens.
        """
        is_leftmost = ragged.run_start_mask(self.gaps.searchsorted(starts))
        self._index(starts[~is_leftmost])
        return starts[is_leftmost]

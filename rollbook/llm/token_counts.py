"""Linear-time WordPiece token counting without materializing the tokens.

Uses the automaton from Song et al., "Fast WordPiece tokenization" (2021), which traverses a trie of
the vocabulary. When the next byte has no edge, greedy matching would emit some pieces and continue
with the remaining suffix. The node's failure link points directly to that suffix, and only the
number of emitted pieces is stored. Each byte is read only once.
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rollbook.llm import ragged
from rollbook.llm.documents import map_texts
from rollbook.llm.vocabularies import read_ranked_tokens

# Bytes of text per slice. Each distinct word is tokenized once per slice.
_SLICE_BYTES = 8 * 2**20

_WORD_START, _WITHIN_WORD, _NO_MATCH = 0, 1, -1


class PieceCounter:
    """Counts the WordPiece tokens in a word using greedy longest-match-first tokenization.

    A word's first piece comes from ``initial_pieces`` and the rest from ``suffix_pieces``.
    """

    def __init__(
        self, initial_pieces: Iterable[bytes], suffix_pieces: Iterable[bytes]
    ) -> None:
        self._edges: list[dict[int, int]] = [{}, {}]
        terminal_nodes = {self._insert(_WORD_START, piece) for piece in initial_pieces}
        terminal_nodes |= {self._insert(_WITHIN_WORD, piece) for piece in suffix_pieces}
        self._links = [_NO_MATCH] * len(self._edges)
        self._popped = [0] * len(self._edges)
        self._link_failures(terminal_nodes)

    @classmethod
    def from_piece_list(cls, path: str, marker: str = "##") -> "PieceCounter":
        """Load a vocabulary with one piece per line, where suffix pieces start with ``marker``."""
        pieces = Path(path).read_bytes().split()
        marker_bytes = marker.encode()
        return cls(
            (piece for piece in pieces if not piece.startswith(marker_bytes)),
            (
                piece.removeprefix(marker_bytes)
                for piece in pieces
                if piece.startswith(marker_bytes)
            ),
        )

    @classmethod
    def from_rank_file(cls, path: str | None = None) -> "PieceCounter":
        """Load a byte-level vocabulary, treating tokens with a leading space as initial pieces.

        Any single byte can also start a word, so no word is out of vocabulary.
        """
        tokens = read_ranked_tokens(path)
        return cls(
            (
                token.removeprefix(b" ")
                for token in tokens
                if token[:1] == b" " or len(token) == 1
            ),
            (token for token in tokens if token[:1] != b" "),
        )

    def _insert(self, node: int, piece: bytes) -> int:
        for byte in piece:
            if byte not in self._edges[node]:
                self._edges[node][byte] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][byte]
        return node

    def _link_failures(self, terminal_nodes: set[int]) -> None:
        edges = self._edges
        links = self._links
        pop_counts = self._popped
        queue = deque([_WORD_START, _WITHIN_WORD])
        while queue:
            parent = queue.popleft()
            for byte, node in edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    links[node], pop_counts[node] = _WITHIN_WORD, 1
                    continue
                fallback = links[parent]
                n_pieces = pop_counts[parent]
                while fallback != _NO_MATCH and byte not in edges[fallback]:
                    fallback, n_pieces = (
                        links[fallback],
                        n_pieces + pop_counts[fallback],
                    )
                if fallback != _NO_MATCH:
                    links[node], pop_counts[node] = edges[fallback][byte], n_pieces

    def count(self, word: bytes) -> int:
        """Return the number of pieces in ``word``, or 0 if greedy matching cannot tokenize it."""
        edges = self._edges
        links = self._links
        pop_counts = self._popped
        node, n_pieces = _WORD_START, 0
        for byte in word:
            while (child := edges[node].get(byte)) is None:
                n_pieces += pop_counts[node]
                if (node := links[node]) == _NO_MATCH:
                    return 0
            node = child
        while node != _WITHIN_WORD:
            n_pieces += pop_counts[node]
            if (node := links[node]) == _NO_MATCH:
                return 0
        return n_pieces


def count_tokens(docs: DataFrame, counter: PieceCounter) -> DataFrame:
    """Replace ``text`` with the counts ``n_words``, ``n_tokens`` and ``n_unknown``.

    Words are split on ASCII whitespace, are case-sensitive and have no length limit. A word that
    cannot be tokenized is unknown and counts as one token.

    All counts are 0 for a null or empty text. Rows are never merged or dropped. Other columns are
    passed through, except that those with an output name are overwritten.
    """

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.values.cast(pa.binary()).dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        piece_counts = np.fromiter(
            map(counter.count, unique_words), np.int32, len(unique_words)
        )
        # Leading or trailing whitespace produces an empty string, which must not count as a word.
        is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
        is_unknown = is_word & (piece_counts == 0)
        word_ids = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        per_word_counts = is_word, piece_counts + is_unknown, is_unknown
        return [
            ragged.row_sums(values.take(word_ids), offsets)
            for values in per_word_counts
        ]

    output_schema = "n_words long, n_tokens long, n_unknown long"
    return map_texts(docs, count_batch, output_schema, slice_bytes=_SLICE_BYTES)

"""Benchmark decontamination using approximate string matching with a pigeonhole filter.

An item that allows ``k`` edits is split into ``k + 1`` pieces, so any match contains at least one
piece unchanged. An Aho-Corasick automaton finds exact hits for all pieces, and the surrounding
text is verified with bit-parallel edit distance. No match within the edit limit is missed.

Most hits are false positives, so verification has two stages, as in Navarro and Baeza-Yates, "Very
fast and simple approximate string matching" (1999). Adjacent pieces are grouped to fit one machine
word. By the pigeonhole principle, some group of ``n`` pieces has fewer than ``n`` errors, which is
checked for thousands of hits at once. Only hits that pass are compared with the full item.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property, reduce
from itertools import islice, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    inline,
    lit,
    md5,
    pmod,
    struct,
    xxhash64,
)

from rollbook.llm import ragged
from rollbook.llm.documents import (
    document_key,
    select_keyed_texts,
    map_texts,
    exclude_documents,
)
from rollbook.llm.edit_distance import (
    WORD_BITS,
    substring_distance,
    substring_distances,
)
from rollbook.llm.words import normalise_words
from rollbook.operators.joins import skew_join
from rollbook.sources.workspace import materialize

ERROR_RATE = 0.1
MIN_PASSAGE_CHARS = 30
# Characters of benchmark text searched per pass over the documents. Each task holds one block.
BLOCK_CHARS = 2_000_000

_HITS_PER_BATCH = 4096


class _PieceMetadata(NamedTuple):
    """Each piece's item index, end offset within the item and first-stage verification group."""

    item: np.ndarray
    end: np.ndarray
    group_start: np.ndarray
    group_length: np.ndarray
    group_errors: np.ndarray


class PassageMatcher:
    """Approximate substring matcher for a set of distinct, non-empty items."""

    def __init__(self, items: Sequence[str], error_rate: float, min_chars: int) -> None:
        if not 0 <= error_rate < 1:
            raise ValueError("the error rate must be at least 0 and less than 1")
        self._items = items
        self._budgets = [math.floor(round(error_rate * len(item), 9)) for item in items]
        self._short = {item: i for i, item in enumerate(items) if len(item) < min_chars}

    @cached_property
    def _index(self) -> tuple[ahocorasick.Automaton, _PieceMetadata]:
        """The piece automaton and metadata, built lazily in each task.

        The automaton maps each distinct piece to its first metadata row and its row count.
        """
        rows_by_piece = defaultdict(list)
        for item_idx, item in enumerate(self._items):
            if item not in self._short:
                for piece, *metadata in _split_into_pieces(
                    item, self._budgets[item_idx]
                ):
                    rows_by_piece[piece].append((item_idx, *metadata))
        automaton, rows = ahocorasick.Automaton(), []
        for piece, piece_rows in rows_by_piece.items():
            automaton.add_word(piece, (len(rows), len(piece_rows)))
            rows += piece_rows
        automaton.make_automaton()
        return automaton, _PieceMetadata(
            *np.array(rows, np.int64).reshape(-1, len(_PieceMetadata._fields)).T
        )

    @cached_property
    def _item_symbols(self) -> tuple[np.ndarray, np.ndarray]:
        symbols = np.pad(_to_low_bytes("".join(self._items)), (0, WORD_BITS))
        starts = ragged.lengths_to_offsets([len(item) for item in self._items])
        return sliding_window_view(symbols, WORD_BITS), starts

    def search(self, texts: Sequence[str]) -> list[dict[int, int]]:
        """Return, for each text, a mapping from matched item index to minimum edit distance."""
        matches = [
            {self._short[text]: 0} if text in self._short else {} for text in texts
        ]
        candidates: dict[tuple[int, int], set[int]] = defaultdict(set)
        for row, item_idx, start in self._plausible_starts(texts):
            candidates[row, item_idx].add(start)
        for (row, item_idx), starts in candidates.items():
            item, max_edits = self._items[item_idx], self._budgets[item_idx]
            windows = list(
                _candidate_windows(texts[row], sorted(starts), len(item), max_edits)
            )
            if any(item in window for window in windows):
                matches[row][item_idx] = 0
                continue
            eligible = (
                window for window in windows if len(window) >= len(item) - max_edits
            )
            distance = min(
                (substring_distance(item, w) for w in eligible), default=math.inf
            )
            if distance <= max_edits:
                matches[row][item_idx] = distance
        return matches

    def _plausible_starts(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, estimated start) for hits that pass group verification."""
        automaton, pieces = self._index
        if not len(automaton):
            return
        joined = "".join(texts)
        offsets = ragged.lengths_to_offsets([len(text) for text in texts])
        max_errors = int(pieces.group_errors.max())
        window_size = WORD_BITS + 2 * max_errors
        windows = sliding_window_view(
            np.pad(_to_low_bytes(joined), window_size), window_size
        )
        item_symbols, item_starts = self._item_symbols
        hits = automaton.iter(joined)
        while batch := [
            (end, *row_range) for end, row_range in islice(hits, _HITS_PER_BATCH)
        ]:
            hit_ends, first_rows, counts = np.array(batch).T
            hit = _PieceMetadata(
                *(col[ragged.concat_ranges(first_rows, counts)] for col in pieces)
            )
            hit_ends = np.repeat(hit_ends, counts)
            starts = hit_ends + 1 - hit.end
            distances = substring_distances(
                item_symbols[item_starts[hit.item] + hit.group_start],
                hit.group_length,
                windows[window_size + starts + hit.group_start - max_errors],
            )
            rows = np.searchsorted(offsets, hit_ends, side="right") - 1
            candidates = np.column_stack([rows, hit.item, starts - offsets[rows]])
            yield from candidates[distances <= hit.group_errors].tolist()


def _to_low_bytes(text: str) -> np.ndarray:
    """Return the low byte of each code point. Collisions never cause false negatives."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint8)


def _split_into_pieces(
    item: str, max_edits: int
) -> Iterator[tuple[str, int, int, int, int]]:
    """Split ``item`` into ``max_edits + 1`` pieces of near-equal length.

    Yields ``(piece, end, group_start, group_length, group_errors)`` for each piece.
    """
    n_pieces = max_edits + 1
    offsets = [len(item) * i // n_pieces for i in range(n_pieces + 1)]
    n_groups = math.ceil(
        n_pieces / max(1, WORD_BITS // math.ceil(len(item) / n_pieces))
    )
    for first, last in pairwise(n_pieces * i // n_groups for i in range(n_groups + 1)):
        group = (
            offsets[first],
            min(WORD_BITS, offsets[last] - offsets[first]),
            last - first - 1,
        )
        for start, end in pairwise(offsets[first : last + 1]):
            yield item[start:end], end, *group


def _candidate_windows(
    text: str, starts: list[int], length: int, max_edits: int
) -> Iterator[str]:
    """Yield the text windows that could contain a match near ``starts``, merging nearby ones."""
    first = last = starts[0]
    for start in [*starts[1:], math.inf]:
        if start > last + length:
            yield text[max(0, first - max_edits) : last + length + max_edits]
            first = start
        last = start


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_chars: int = MIN_PASSAGE_CHARS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return ``doc_key``, ``item_id`` and edit ``distance`` for each item found in a document.

    Both sides are normalised to lowercase words without punctuation. An item matches if its edit
    distance to a substring of the document is at most ``error_rate`` times its length. Items
    shorter than ``min_chars`` would match by chance, so they must equal the entire document.
    To support any benchmark size, items are searched in blocks of about ``block_chars``
    characters, with one pass over the documents per block.

    Null or empty texts and items never match. Items with identical text all match. Null ids are
    treated like any other id, and duplicate rows on either side produce duplicate matches.
    """
    items = materialize(
        map_texts(benchmark.select("item_id", "text"), _normalise_texts, "item string")
        .filter(F.col("item") != "")
        .withColumn("item_key", md5("item"))
    )
    distinct_items = items.select("item_key", "item").distinct()
    n_blocks = math.ceil(
        (distinct_items.agg(F.sum(F.length("item"))).first()[0] or 1) / block_chars
    )

    def search_block(block: int) -> DataFrame:
        block_items = distinct_items.filter(
            pmod(xxhash64("item_key"), lit(n_blocks)) == block
        ).toArrow()
        keys = block_items["item_key"].to_pylist()
        matcher = PassageMatcher(block_items["item"].to_pylist(), error_rate, min_chars)

        def search(texts: pa.Array) -> list[list]:
            results = matcher.search(_normalise_texts(texts)[0].to_pylist())
            return [
                [
                    [(keys[i], distance) for i, distance in result.items()]
                    for result in results
                ]
            ]

        block_matches = map_texts(
            select_keyed_texts(docs),
            search,
            "found array<struct<item_key: string, distance: int>>",
        )
        return materialize(block_matches.select("doc_key", inline("found")))

    matches = reduce(lambda acc, df: acc.union(df), map(search_block, range(n_blocks)))
    return skew_join(matches, items.select("item_key", "item_id"), ["item_key"]).drop(
        "item_key"
    )


def _normalise_texts(texts: pa.Array) -> list[pa.Array]:
    return [pc.ascii_trim_whitespace(normalise_words(texts))]


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Flag whether each row is ``contaminated``, passing ``options`` to ``find_benchmark_matches``.

    ``n_items`` counts the distinct matched item ids. ``item_id`` and ``distance`` describe the
    closest match, with ties broken by lowest id, and are null for clean documents. Other columns
    are ignored. Empty input gives empty output, and an empty benchmark flags no documents.
    """
    match_stats = (
        find_benchmark_matches(docs, benchmark, **options)
        .groupBy("doc_key", "item_id")
        .agg(F.min("distance").alias("distance"))
        .groupBy("doc_key")
        .agg(
            count("*").alias("n_items"),
            F.min(struct("distance", "item_id")).alias("closest"),
        )
    )
    return skew_join(
        docs.select(document_key()), match_stats, ["doc_key"], "left"
    ).select(
        "doc_key.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "closest.item_id",
        "closest.distance",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows matched by ``find_benchmark_matches``, preserving all columns."""
    return exclude_documents(
        docs, materialize(find_benchmark_matches(docs, benchmark, **options))
    )

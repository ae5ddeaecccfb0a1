r"""Pre-tokenise texts into the words that byte-level BPE encodes independently.

The output is equivalent to matching the standard GPT-2 regex,

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but word boundaries are found by comparing adjacent character classes across a batch of texts.
This is about ten times as fast as regex matching and avoids allocating an object per word.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm import ragged

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Control characters that Arrow treats as whitespace but Unicode does not.
_INFORMATION_SEPARATORS = slice(0x1C, 0x20)


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class using Arrow's Unicode tables."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = pa.array(list(code_points.tobytes().decode("utf-32-le", "replace")))
    predicates = pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space
    masks = [
        predicate(characters).to_numpy(zero_copy_only=False) for predicate in predicates
    ]
    class_table = np.select(masks, [_LETTER, _NUMBER, _SPACE], _OTHER).astype(np.uint8)
    class_table[_INFORMATION_SEPARATORS] = _OTHER
    return class_table


def split_words(
    texts: pa.Array, class_table: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the words of all texts in order, and the offset of each text's first word."""
    data, byte_offsets = ragged.flat_bytes(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[np.searchsorted(char_offsets, byte_offsets)] = True

    char_classes = class_table.take(code_points)
    is_word_start = is_text_start.copy()
    is_last_space = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_start[1:-1]
    )
    is_leading_space = is_last_space & (code_points[:-1] == ord(" "))
    is_word_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & ~is_leading_space
    is_word_start[:-2] |= is_last_space
    _join_contractions(code_points, is_word_start, is_text_start)

    word_offsets = char_offsets.take(np.flatnonzero(is_word_start))
    return ragged.binary_array(data, word_offsets), np.searchsorted(
        word_offsets, byte_offsets
    )


def _join_contractions(
    code_points: np.ndarray, is_word_start: np.ndarray, is_text_start: np.ndarray
) -> None:
    """Join each word-initial apostrophe and any following contraction suffix into one word.

    Updates ``is_word_start`` in place.
    """
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True

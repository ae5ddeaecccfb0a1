"""Vectorised word splitting and hashing, without allocating a string per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm import ragged

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# BYTE_MASKS[n] keeps the first n bytes of a little-endian uint64.
BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)

_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"
_ASCII_SEPARATORS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to uint64 values."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def _with_trailing_space(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return ragged.flat_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )


def normalise_words(texts: pa.Array) -> pa.StringArray:
    """Normalise each text to lowercase alphanumeric words, each followed by a single space."""
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " "
    )
    data, offsets = _with_trailing_space(lowercased)
    data = np.frombuffer(data.tobytes().translate(_ASCII_SEPARATORS_TO_SPACE), np.uint8)
    is_extra_space = data == 32
    is_extra_space[1:] &= data[:-1] == 32
    offsets -= np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    return ragged.binary_array(data[~is_extra_space], offsets).view(pa.string())


@dataclass(frozen=True)
class Words:
    """Words of a text batch as byte spans of ``data``. ``offsets`` marks each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Lowercase ASCII letters and split on ASCII whitespace."""
        data, text_offsets = _with_trailing_space(pc.ascii_lower(texts))
        in_word = (data != 32) & ((data < 9) | (data > 13))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        return cls(
            padded,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_windows[starts] & BYTE_MASKS.take(lengths, mode="clip")

    def beginnings(self) -> np.ndarray:
        """Return the first eight bytes of each word as a zero-padded uint64."""
        return self._eight_bytes(self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(self.beginnings() + self.lengths.view(np.uint64) * GOLDEN_GAMMA)
        long_words = np.flatnonzero(self.lengths > 8)
        n_chunks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_chunks)
        byte_pos = 8 * ragged.concat_ranges(1, n_chunks)
        chunks = self._eight_bytes(
            self.starts[word_idx] + byte_pos, self.lengths[word_idx] - byte_pos
        )
        chunks = mix64(
            chunks + hashes[word_idx] + byte_pos.view(np.uint64) * GOLDEN_GAMMA
        )
        hashes[long_words] = np.add.reduceat(
            chunks, ragged.lengths_to_offsets(n_chunks)[:-1]
        )
        return hashes

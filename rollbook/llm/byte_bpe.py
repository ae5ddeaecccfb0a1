"""Byte-level BPE encoding (using corpus-level merge replay) and decoding.

Each task processes its partition in batches of several megabytes. It deduplicates the words in a
batch, replays the merges over all of them at once, and reassembles the documents from the encoded
words. A word's tokens do not depend on its context, so no shuffle is needed.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from rollbook.llm import ragged
from rollbook.llm.documents import (
    SLICE_BYTES,
    map_batches,
    release_memory,
    slice_texts,
    sanitise_text,
)
from rollbook.llm.merge_replay import MergeTable, replay_merges
from rollbook.llm.pretokenizer import character_classes, split_words
from rollbook.llm.vocabularies import read_ranked_tokens

# Bytes of text per batch. Larger batches are faster because words repeat, but use more memory.
REPLAY_BATCH_BYTES = 24 * 2**20


class BytePairCodec:
    """Byte-level BPE codec that uses ranks as token ids and has no special tokens."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        self._tokens = pa.array(tokens, pa.binary())
        self._merges = MergeTable(tokens)
        self._classes = character_classes()

    @classmethod
    def from_rank_file(cls, path: str | None = None) -> "BytePairCodec":
        """Create a codec from the vocabulary that ``read_ranked_tokens`` loads from ``path``."""
        return cls(read_ranked_tokens(path))

    def __len__(self) -> int:
        return len(self._tokens)

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield each text's token ids in chunks, encoding each distinct word once.

        ``texts`` must contain at least one element.
        """
        words, offsets = zip(
            *(split_words(chunk, self._classes) for chunk in slice_texts(texts))
        )
        dict_array = pa.chunked_array(words).dictionary_encode()
        del words
        dict_array = dict_array.combine_chunks()
        release_memory()
        encoded_words = self._encode_words(dict_array.dictionary)
        start = 0
        release_memory()
        for word_offsets in offsets:
            ids = encoded_words.take(dict_array.indices.slice(start, word_offsets[-1]))
            start += word_offsets[-1]
            yield ragged.list_array(ids.values, ids.offsets.to_numpy()[word_offsets])

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode words. An in-vocabulary word maps to one token, even if no merges produce it."""
        vocab_ids = pc.index_in(words, self._tokens)
        is_token = vocab_ids.is_valid().to_numpy(zero_copy_only=False)
        merged = replay_merges(self._merges, words.filter(~is_token))
        single_tokens = ragged.list_array(
            vocab_ids.drop_null(), np.arange(is_token.sum() + 1)
        )
        indices = (
            np.where(is_token, len(merged) + is_token.cumsum(), (~is_token).cumsum())
            - 1
        )
        return pa.concat_arrays([merged, single_tokens]).take(indices)

    def decode(self, token_ids: pa.ListArray) -> Iterator[pa.BinaryArray]:
        """Decode each list of token ids to bytes, yielding the results in chunks."""
        offsets = token_ids.offsets.to_numpy()
        for rows in ragged.row_slices(offsets - offsets[0], SLICE_BYTES):
            data, token_offsets = ragged.flat_bytes(
                self._tokens.take(token_ids[rows].flatten())
            )
            row_offsets = offsets[rows.start : rows.stop + 1] - offsets[rows.start]
            yield ragged.binary_array(data, token_offsets[row_offsets])


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, decode: bool = False
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, matching the output of tiktoken's ``encode_ordinary``.

    If ``decode`` is set, the ids are also decoded to a binary ``decoded`` column in the same pass.

    Null and empty texts produce no ids. Each input row gives exactly one output row. Other
    columns are passed through unless an output column has the same name.
    """

    def encode_batch(texts: pa.Array) -> Iterator[list[pa.Array]]:
        for chunk in slice_texts(texts, REPLAY_BATCH_BYTES):
            for ids in codec.encode(chunk):
                yield [ids, pa.concat_arrays(codec.decode(ids))] if decode else [ids]

    output_ddl = "token_ids array<int>" + (", decoded binary" if decode else "")
    return map_batches(
        docs.withColumn("text", sanitise_text()), ["text"], encode_batch, output_ddl
    )


def decode_tokens(rows: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Replace ``token_ids`` with a binary ``decoded`` column.

    Null lists and null ids decode to empty bytes. An out-of-vocabulary id raises an error.
    """
    ids = coalesce(col("token_ids").cast("array<int>"), array())
    return map_batches(
        rows.withColumn("token_ids", ids),
        ["token_ids"],
        lambda token_ids: ([decoded] for decoded in codec.decode(token_ids)),
        "decoded binary",
    )

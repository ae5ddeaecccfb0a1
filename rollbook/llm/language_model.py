"""Score documents with a GRU language model trained on the corpus itself.

Text is split into words on ASCII whitespace, with A-Z lowercased, and each document gets one end
token. The most frequent words have dedicated network units. All other words share units by shape
(a hash of the first two bytes and the last byte), and a shared unit's probability is divided among
its words by corpus frequency. Every token thus has a probability, so scores cover the full text.

Counts include every training word, and training makes a single pass over the tokens. In each
round, model replicas train on separate subsets of the documents and their weights are averaged.
Documents are assigned to replicas by hash, so the model is independent of the input partitioning.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    xxhash64,
)

from rollbook.llm import ragged
from rollbook.llm.documents import map_batches, map_texts, slice_texts, sanitise_text
from rollbook.llm.gru import END_UNIT, NUM_UNITS, Network
from rollbook.llm.words import GOLDEN_GAMMA, Words
from rollbook.operators.joins import skew_join
from rollbook.sources.workspace import materialize

HIDDEN_SIZE = 24
TRAINING_ROUNDS = 4
LEARNING_RATE = 0.03
# Target tokens per replica in each round. Once MAX_REPLICAS is reached, each replica gets more.
REPLICA_TOKENS, MAX_REPLICAS = 1_500_000, 20_000
# Maximum number of word counts each task keeps in memory. Rarer words are looked up with a join.
MAX_VOCABULARY_WORDS = 400_000

# Each token has a 64-bit key: a hash of the word, with its shape in the low bits.
_SHAPE_BITS = 10
_NUM_SHAPES = 2**_SHAPE_BITS
_NUM_WORD_UNITS = NUM_UNITS - _NUM_SHAPES
_END_KEY = 0
# Additive smoothing constant, applied to all counts including those of unseen words.
_SMOOTHING = 0.5
_COUNT_SLICE_BYTES = 16 * 2**20


def score_documents(
    docs: DataFrame,
    held_out: Column,
    hidden_size: int = HIDDEN_SIZE,
    rounds: int = TRAINING_ROUNDS,
    common_words: int = MAX_VOCABULARY_WORDS,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score all rows.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (total training tokens), and two log10 probabilities of the text:
    ``base_score`` from a unigram model with add-0.5 smoothing, and ``score`` from the network.

    Null or empty text is scored as a single end token. Duplicate rows all contribute to training
    and get identical scores. Ids may be null. Without training data, the untrained network is used.
    Other columns are ignored, and empty input produces empty output.
    """
    docs = docs.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), "text"
    )
    token_counts = materialize(_count_token_frequencies(docs.where(~col("held_out"))))
    vocabulary = _Vocabulary(token_counts, common_words)
    encoded = materialize(
        map_texts(docs, vocabulary.encode, _Vocabulary.ENCODED).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    network = _train(encoded.where(~col("held_out")), vocabulary, hidden_size, rounds)

    def score_batch(documents: pa.Array) -> Iterator[list]:
        data, offsets = ragged.flat_bytes(documents)
        yield [network.log_likelihoods(data.view("<u2"), offsets // 2) / math.log(10)]

    scored = map_batches(
        encoded.drop("rare"), ["units"], score_batch, "log_units double"
    )
    rare_tokens = encoded.select("row", explode("rare").alias("token"))
    rare_totals = (
        skew_join(rare_tokens.hint("merge"), token_counts, ["token"])
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("count") / _SMOOTHING + 1)).alias("log_rare"),
        )
    )
    log_counts = col("log_counts") + coalesce("log_rare", lit(0.0))
    log_total = math.log10(vocabulary.tokens + _SMOOTHING * (vocabulary.distinct + 1))
    return scored.join(rare_totals, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_common") + coalesce("n_rare", lit(0))).alias("n_known"),
        lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (col("log_units") + log_counts - col("log_unit_counts")).alias("score"),
    )


def _token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token keys, including each text's end token, and per-text offsets."""
    words = Words.of(texts)
    positions = (
        words.starts,
        words.starts + (words.lengths > 1),
        words.starts + words.lengths - 1,
    )
    first, second, last = (words.data.take(pos).astype(np.uint64) for pos in positions)
    shapes = ((first << 16 | second << 8 | last) * GOLDEN_GAMMA) >> (64 - _SHAPE_BITS)
    keys = (words.hashes() << _SHAPE_BITS | shapes).view(np.int64)
    return np.insert(keys, words.offsets[1:], _END_KEY), words.offsets + np.arange(
        len(texts) + 1
    )


def _count_token_frequencies(docs: DataFrame) -> DataFrame:
    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slice_texts(batch["text"], _COUNT_SLICE_BYTES):
                keys = np.concatenate(
                    [_token_keys(chunk)[0] for chunk in slice_texts(texts)]
                )
                yield pa.record_batch(
                    list(np.unique(keys, return_counts=True)), ["token", "count"]
                )

    partial_counts = docs.select(sanitise_text()).mapInArrow(
        count_batch_tokens, "token long, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


class _Vocabulary:
    """Corpus totals, plus the counts and network units of the most frequent tokens."""

    # ``log_counts`` treats ``rare`` tokens as unseen; a later join adds their actual counts.
    ENCODED = (
        "n_tokens long, n_common long, log_counts double, log_unit_counts double, "
        "units binary, rare array<long>"
    )

    def __init__(self, token_counts: DataFrame, common_words: int) -> None:
        by_shape = token_counts.groupBy(pmod("token", lit(_NUM_SHAPES))).agg(
            F.sum("count"), count("*")
        )
        n_tokens, n_distinct = np.zeros((2, _NUM_SHAPES), np.int64)
        for shape, *totals in by_shape.collect():
            n_tokens[shape], n_distinct[shape] = totals
        self.tokens = int(n_tokens.sum())
        self.distinct = int(n_distinct.sum())

        keys, counts = _most_common(token_counts, common_words)
        n_dedicated = min(len(keys), _NUM_WORD_UNITS)
        smoothed = counts + _SMOOTHING
        # Each shape unit covers that shape's words with no dedicated unit, plus one unseen word.
        self.unit_counts = np.full(NUM_UNITS, np.finfo(np.float32).eps, np.float64)
        self.unit_counts[:n_dedicated] = smoothed[:n_dedicated]
        dedicated_counts = np.bincount(
            keys[:n_dedicated] % _NUM_SHAPES,
            (smoothed * (counts > 0))[:n_dedicated],
            _NUM_SHAPES,
        )
        self.unit_counts[_NUM_WORD_UNITS:] = (
            n_tokens + _SMOOTHING * (n_distinct + 1) - dedicated_counts
        )
        self._keys = pd.Index(keys)
        self._log_counts = np.log10(np.append(smoothed, _SMOOTHING))

    def encode(self, texts: pa.Array) -> list:
        """Encode texts into the columns of the ``ENCODED`` schema."""
        keys, offsets = _token_keys(texts)
        ranks = self._keys.get_indexer(keys)
        is_rare = ranks < 0
        units = np.where(
            is_rare | (ranks >= _NUM_WORD_UNITS),
            _NUM_WORD_UNITS + (keys & _NUM_SHAPES - 1),
            ranks,
        )
        n_tokens = np.diff(offsets)
        n_rare = ragged.row_sums(is_rare, offsets)
        return [
            n_tokens,
            (n_tokens - n_rare) * (self.tokens > 0),
            ragged.row_sums(self._log_counts[ranks], offsets),
            ragged.row_sums(np.log10(self.unit_counts)[units], offsets),
            ragged.binary_array(units.astype("<u2"), offsets),
            ragged.list_array(keys[is_rare], ragged.lengths_to_offsets(n_rare)),
        ]


def _most_common(token_counts: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return keys and counts for the end token, then up to ``limit`` words by descending count."""
    is_end = col("token") == _END_KEY
    histogram = (
        token_counts.where(~is_end).groupBy("count").agg(count("*").alias("words"))
    )
    histogram = histogram.orderBy(desc("count")).limit(limit).toArrow()
    top_counts = histogram["count"].to_numpy()[
        histogram["words"].to_numpy().cumsum() <= limit
    ]
    is_frequent = col("count") >= int(top_counts[-1]) if len(top_counts) else lit(False)
    keys, counts = (
        column.to_numpy()
        for column in token_counts.where(is_frequent | is_end).toArrow().columns
    )
    order = np.lexsort((keys, -counts))
    word_order = order[keys[order] != _END_KEY]
    end_count = counts[keys == _END_KEY].sum()
    return np.insert(keys[word_order], END_UNIT, _END_KEY), np.insert(
        counts[word_order], END_UNIT, end_count
    )


def _train(
    encoded: DataFrame, vocabulary: _Vocabulary, hidden_size: int, rounds: int
) -> Network:
    network = Network.untrained(hidden_size, vocabulary.unit_counts)
    hashed_docs = encoded.select("units", xxhash64("doc_id", "units").alias("draw"))
    for round_index in range(rounds):
        round_docs = hashed_docs.where(
            pmod(shiftright("draw", 32), lit(rounds)) == round_index
        )
        lr_range = [
            LEARNING_RATE * (1 - step / rounds)
            for step in (round_index, round_index + 1)
        ]
        network = _train_round(
            round_docs, max(1, vocabulary.tokens / rounds), network, lr_range
        )
    return network


def _train_round(
    round_docs: DataFrame,
    estimated_tokens: float,
    network: Network,
    lr_range: list[float],
) -> Network:
    """Train replicas of ``network`` and average their parameters, weighted by token count.

    ``round_docs`` contains about ``estimated_tokens`` tokens, over which the learning rate decays
    linearly between the two values in ``lr_range``.
    """
    num_replicas = min(MAX_REPLICAS, math.ceil(estimated_tokens / REPLICA_TOKENS))

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica, tokens_seen = network, 0
        for batch in filter(len, batches):
            units = ragged.flat_bytes(batch["units"])[0].view("<u2")
            batch_lr_range = np.interp(
                [tokens_seen, tokens_seen + len(units)],
                [0, estimated_tokens / num_replicas],
                lr_range,
            )
            replica = replica.trained_on(units, batch_lr_range.tolist())
            tokens_seen = tokens_seen + len(units)
        if tokens_seen:
            yield pa.record_batch({"tokens": [tokens_seen], "weights": [replica.flat]})

    mean_weights = (
        round_docs.repartitionById(
            num_replicas, pmod("draw", lit(num_replicas)).cast("int")
        )
        .sortWithinPartitions("draw")
        .select("units")
        .mapInArrow(train_replica, "tokens long, weights array<float>")
        .select("tokens", posexplode("weights").alias("place", "weight"))
        .groupBy("place")
        .agg(F.sum(col("weight").cast("double") * col("tokens")) / F.sum("tokens"))
        .toArrow()
        .sort_by("place")
    )
    return (
        Network(network.hidden, mean_weights[1].to_numpy().astype(np.float32))
        if mean_weights
        else network
    )

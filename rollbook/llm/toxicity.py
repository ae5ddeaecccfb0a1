"""k-nearest-neighbour toxicity scoring using exact TF-IDF cosine similarity.

Toxicity often comes from a few words, which barely affect cosine similarity in a long text. As is
usual for kNN text classifiers (Yang and Pedersen, 1997), feature selection therefore restricts the
vectors to terms associated with the toxic label. Terms are words and their byte prefixes, which act
as language-independent stems.

The labelled examples form a size-bounded block-max index available to every task, so documents are
scored without a shuffle. Neighbour votes are weighted by similarity and calibrated to probabilities
by isotonic regression, fitted on the examples' leave-one-out votes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log,
    pmod,
    xxhash64,
)

from rollbook.llm import ragged
from rollbook.llm.block_max import BlockMaxIndex, SparseRows
from rollbook.llm.documents import (
    document_key,
    select_keyed_texts,
    map_batches,
    map_in_arrow,
    map_texts,
    slice_texts,
    sanitise_text,
    exclude_documents,
)
from rollbook.llm.words import BYTE_MASKS, Words, normalise_words
from rollbook.operators.joins import skew_join
from rollbook.sources.workspace import materialize

THRESHOLD = 0.3

_STEM_BYTES = (4, 5, 6, 7)
_COUNT_SLICE_BYTES = 8 * 2**20
_VOTE_BINS = 50
# Weight of a non-toxic pseudo-vote, which keeps the vote low when all neighbours are distant.
_VOTE_SMOOTHING = 0.1


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for the toxicity classifier.

    Training samples at most ``max_examples`` distinct labelled texts, and indexes a subsample with
    about ``max_postings`` postings. Both samples are selected by text hash. A term is selected if
    its G statistic is at least ``min_association`` and it multiplies the odds of toxicity by at
    least ``min_odds_ratio``, limited to the top ``max_terms``. The nearest ``neighbours`` examples
    vote, and the nearest ``evidence`` of them are reported.
    """

    max_examples: int = 200_000
    max_postings: int = 1_000_000
    max_terms: int = 100_000
    min_association: float = 18.0
    min_odds_ratio: float = 12.0
    neighbours: int = 15
    evidence: int = 3


def score_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Score every row with a classifier trained on the binary ``labels`` (doc_id, toxic).

    Returns ``doc_id``, ``score`` (the probability that the text is toxic), ``evidence`` (the id,
    label and similarity of the nearest examples) and ``doc_key``. Identical texts get identical
    scores. Document frequencies are computed over all rows.

    A text with no predictive terms, such as a null or empty one, has no evidence and is scored
    with the toxic rate of such examples, or 0 if there are no examples. Labels with a null id or
    value are ignored. Duplicate texts form one example, which is toxic if at least half of their
    labels are. Similarity ties are broken by text hash. Other columns are ignored, and empty input
    produces empty output.
    """
    examples = _sample_training_examples(docs, labels, settings)
    vocabulary = _select_predictive_terms(docs, examples, settings)
    term_counts = materialize(_with_term_counts(select_keyed_texts(docs), vocabulary))
    idf = _compute_idf(term_counts, len(vocabulary))
    indexed = _select_examples_to_index(term_counts, examples, settings)
    classifier = _NeighbourClassifier(
        indexed.where(F.size("terms") > 0).toArrow(), idf, settings
    )
    bin_votes, bin_probs = _fit_calibration(indexed, classifier)

    def score_batch(terms: pa.ListArray, counts: pa.ListArray) -> Iterator[list]:
        votes, evidence = classifier.vote(terms, counts)
        yield [np.interp(votes, bin_votes, bin_probs), evidence]

    output_schema = "score double, evidence array<struct<doc_id: long, toxic: int, similarity: double>>"
    scored = map_batches(term_counts, ["terms", "counts"], score_batch, output_schema)
    return scored.select("doc_key.doc_id", "score", "evidence", "doc_key")


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = THRESHOLD,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below ``threshold``, preserving all columns."""
    toxic_docs = score_toxicity(docs, labels, settings).where(col("score") >= threshold)
    return exclude_documents(docs, materialize(toxic_docs.select("doc_key")))


def _sample_rows(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    sample_hash = pmod(xxhash64(lit(seed), "doc_key.text_hash"), lit(2**52))
    return rows.where(sample_hash < fraction * 2**52)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample distinct labelled texts and return one ``doc_key`` and label for each."""
    mean_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(avg(col("toxic").cast("int")).alias("toxic"))
    )
    examples = materialize(
        skew_join(docs.select("doc_id", document_key()), mean_labels, ["doc_id"])
        .groupBy("doc_key.text_hash")
        .agg(
            F.min("doc_key").alias("doc_key"),
            (avg("toxic") >= 0.5).cast("int").alias("toxic"),
        )
        .select("doc_key", "toxic")
    )
    # Downsample first to keep the sort small. The limit makes the result safe to broadcast.
    sampled = _sample_rows(
        examples, 2 * settings.max_examples / max(1, examples.count()), seed=0
    )
    return materialize(
        sampled.orderBy("doc_key.text_hash").limit(settings.max_examples)
    )


def _join_example_labels(rows: DataFrame, examples: DataFrame) -> DataFrame:
    """Return one labelled row per example. The broadcast join avoids shuffling unmatched rows."""
    return rows.join(broadcast(examples), "doc_key").dropDuplicates(["doc_key"])


def _extract_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield 64-bit term keys and per-text offsets for whole words, then for each stem length."""
    words = Words.of(normalise_words(texts))
    yield words.hashes().view(np.int64), words.offsets
    prefixes = words.beginnings()
    for size in _STEM_BYTES:
        word_idx = np.flatnonzero(words.lengths >= size)
        yield (prefixes[word_idx] & BYTE_MASKS[size]).view(
            np.int64
        ), word_idx.searchsorted(words.offsets)


def _select_predictive_terms(
    docs: DataFrame, examples: DataFrame, settings: ToxicitySettings
) -> pd.Index:
    """Return the keys of the terms most strongly associated with toxicity."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                class_texts = batch["text"].filter(batch["toxic"].to_numpy() == label)
                for texts in slice_texts(class_texts, _COUNT_SLICE_BYTES):
                    groups = (
                        group
                        for chunk in slice_texts(texts)
                        for group in _extract_terms(chunk)
                    )
                    terms = np.concatenate(
                        [ragged.unique_per_row(*group)[0] for group in groups]
                    )
                    keys, doc_freqs = np.unique(terms, return_counts=True)
                    yield pa.record_batch(
                        {"term": keys, "all": doc_freqs, "toxic": doc_freqs * label}
                    )

    n_all, n_toxic = examples.agg(F.count("*"), count_if(col("toxic") == 1)).first()
    toxic = col("toxic")
    clean = col("all") - col("toxic")
    contingency_table = [toxic, clean], [n_toxic - toxic, n_all - n_toxic - clean]
    labelled = _join_example_labels(
        docs.select(document_key(), sanitise_text()), examples
    )
    top_terms = (
        map_in_arrow(labelled, count_doc_freqs, "term long, all long, toxic long")
        .groupBy("term")
        .agg(F.sum("all").alias("all"), F.sum("toxic").alias("toxic"))
        .withColumn("association", _g_statistic(*contingency_table))
        .where(col("association") >= settings.min_association)
        .where(toxic * (n_all - n_toxic) >= settings.min_odds_ratio * clean * n_toxic)
        .orderBy(desc("association"), "term")
        .limit(settings.max_terms)
    )
    return pd.Index(top_terms.select("term").toArrow()["term"].to_numpy())


def _g_statistic(top: list[Column], bottom: list[Column]) -> Column:
    """Compute the G-test statistic of independence for a 2x2 contingency table."""

    def sum_xlogx(*counts: Column) -> Column:
        return sum(count * log(greatest(count, lit(1))) for count in counts)

    marginals = sum(top), sum(bottom), top[0] + bottom[0], top[1] + bottom[1]
    return 2 * (sum_xlogx(*top, *bottom, sum(top + bottom)) - sum_xlogx(*marginals))


def _with_term_counts(docs: DataFrame, vocabulary: pd.Index) -> DataFrame:
    """Replace ``text`` with ``terms`` (vocabulary indices) and their ``counts``."""

    def count_terms(texts: pa.Array) -> list[pa.Array]:
        entries = []
        for keys, offsets in _extract_terms(texts):
            term_ids = vocabulary.get_indexer(keys)
            matched = np.flatnonzero(term_ids >= 0)
            entries.append(
                offsets[1:].searchsorted(matched, side="right") << 32
                | term_ids[matched]
            )
        distinct, counts = np.unique(np.concatenate(entries), return_counts=True)
        offsets = np.searchsorted(distinct >> 32, np.arange(len(texts) + 1))
        return [
            ragged.list_array(arr.astype(np.int32), offsets)
            for arr in (distinct, counts)
        ]

    return map_texts(docs, count_terms, "terms array<int>, counts array<int>")


def _compute_idf(term_counts: DataFrame, n_terms: int) -> np.ndarray:
    freq_table = (
        term_counts.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.bincount(
        freq_table["term"].to_numpy(), freq_table["count"].to_numpy(), n_terms
    )
    return 1 + np.log((1 + term_counts.count()) / (1 + doc_freqs))


def _select_examples_to_index(
    term_counts: DataFrame, examples: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    vectors = materialize(_join_example_labels(term_counts, examples))
    n_postings = vectors.agg(F.sum(F.size("terms"))).first()[0] or 1
    sample = _sample_rows(vectors, settings.max_postings / n_postings, seed=1)
    return sample.select(
        "doc_key.doc_id", "doc_key.text_hash", "toxic", "terms", "counts"
    )


def tf_idf(terms: pa.ListArray, counts: pa.ListArray, idf: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF vectors with term weights ``(1 + log count) * idf``."""
    term_ids, offsets = ragged.flat_values(terms)
    weights = (1 + np.log(ragged.flat_values(counts)[0])) * idf[term_ids]
    norms = np.sqrt(ragged.row_sums(weights**2, offsets))
    return SparseRows(term_ids, weights / np.repeat(norms, np.diff(offsets)), offsets)


class _NeighbourClassifier:
    """Similarity-weighted kNN classifier over the indexed examples with at least one term."""

    def __init__(
        self, examples: pa.Table, idf: np.ndarray, settings: ToxicitySettings
    ) -> None:
        examples = examples.sort_by("text_hash")
        terms, counts = (
            examples[name].combine_chunks() for name in ("terms", "counts")
        )
        self._index = BlockMaxIndex(tf_idf(terms, counts, idf), len(idf))
        self._ids, self._hashes, self._labels = (
            examples[name].to_numpy() for name in ("doc_id", "text_hash", "toxic")
        )
        self._idf, self._settings = idf, settings

    def vote(
        self,
        terms: pa.ListArray,
        counts: pa.ListArray,
        barred: np.ndarray | None = None,
    ) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return each vector's weighted fraction of toxic votes and its nearest examples.

        ``barred`` holds one text hash per vector to exclude from voting, for leave-one-out scoring.
        """
        vectors = tf_idf(terms, counts, self._idf)
        k = self._settings.neighbours
        votes = np.zeros(len(terms))
        evidence = [[] for _ in range(len(terms))]
        for row in np.flatnonzero(np.diff(vectors.offsets)):
            span = slice(*vectors.offsets[row : row + 2])
            neighbours, similarity = self._index.nearest(
                vectors.terms[span], vectors.weights[span], k + 1
            )
            if barred is not None:
                allowed = self._hashes[neighbours] != barred[row]
                neighbours = neighbours[allowed]
                similarity = similarity[allowed]
            weights = similarity[:k] ** 2
            votes[row] = (
                weights
                @ self._labels[neighbours[:k]]
                / (weights.sum() + _VOTE_SMOOTHING)
            )
            evidence_idx = neighbours[: self._settings.evidence]
            evidence[row] = list(
                zip(self._ids[evidence_idx], self._labels[evidence_idx], similarity)
            )
        return votes, evidence


def _fit_calibration(
    examples: DataFrame, classifier: _NeighbourClassifier
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a calibration curve, returning sorted votes and their probabilities for interpolation."""

    def vote_leave_one_out(
        terms: pa.ListArray, counts: pa.ListArray, hashes: pa.Array
    ) -> Iterator[list]:
        yield [classifier.vote(terms, counts, barred=hashes.to_numpy())[0]]

    bins = (
        map_batches(
            examples,
            ["terms", "counts", "text_hash"],
            vote_leave_one_out,
            "vote double",
        )
        .groupBy(ceil(col("vote") * _VOTE_BINS))
        .agg(avg("vote"), F.sum("toxic"), F.count("*"))
        .collect()
    )
    observed = {0.0: (0, 0), 1.0: (0, 0)} | {vote: totals for _, vote, *totals in bins}
    votes = np.array(sorted(observed))
    toxic_counts, counts = np.array([observed[vote] for vote in votes]).T
    # Smooth sparse bins by adding one pseudo-example per bin, with the bin's vote as its label.
    return votes, isotonic_regression((toxic_counts + votes) / (counts + 1), counts + 1)


def isotonic_regression(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit the closest non-decreasing sequence to ``values`` by pooling adjacent violators."""
    pools: list[tuple[float, float, int]] = []
    for mean, weight in zip(values, weights, strict=True):
        size = 1
        while pools and pools[-1][0] > mean:
            last_mean, last_weight, last_size = pools.pop()
            mean = (mean * weight + last_mean * last_weight) / (weight + last_weight)
            weight, size = weight + last_weight, size + last_size
        pools.append((mean, weight, size))
    return np.array([mean for mean, _, size in pools for _ in range(size)])

"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash.

Each stage splits the groups from the previous stage, and documents in singleton groups are marked
unique. Only the candidates remaining after both cheap stages are re-read and hashed in full. Text
is never shuffled, and counts are partially aggregated before the shuffle, so large groups do not
cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from rollbook.llm.documents import (
    document_key,
    build_doc_id_prefilter,
    sanitise_text,
    drop_duplicate_documents,
)
from rollbook.operators.joins import skew_join
from rollbook.sources.workspace import materialize

PREFIX_CHARS = 128

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE = r"\s(?:\s+|(?<! ))"
_FINGERPRINT_COLUMNS = ["length", "prefix_hash"]


def normalised_text() -> Column:
    """Return the text used for comparison, with runs of ASCII whitespace collapsed to one space."""
    return regexp_replace(sanitise_text(), _IRREGULAR_WHITESPACE, " ")


def find_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Group documents with identical normalised text, compared by SHA-256.

    Returns one row per input row with ``doc_id``, ``keep_id`` (the smallest id in the group),
    ``group_size`` (the group's row count), a ``kept`` flag and ``doc_key``. ``prefix_chars``
    affects performance only.

    Null and empty texts form one group. A null id is kept only if its group has no non-null id.
    Identical rows all count towards ``group_size`` and get the same ``kept`` value. Other columns
    are ignored, and empty input produces empty output.
    """
    fingerprints = materialize(_fingerprint_documents(docs, prefix_chars).drop("text"))
    same_length = skew_join(
        fingerprints, _find_duplicate_keys(fingerprints, ["length"]), ["length"], "semi"
    )
    duplicate_keys = materialize(
        _find_duplicate_keys(same_length, _FINGERPRINT_COLUMNS)
    )
    candidate_ids = skew_join(
        fingerprints, duplicate_keys, _FINGERPRINT_COLUMNS, "semi"
    ).select("doc_key.doc_id")

    prefiltered = _fingerprint_documents(
        docs.filter(build_doc_id_prefilter(materialize(candidate_ids))), prefix_chars
    )
    hashed = materialize(
        prefiltered.select(
            "doc_key", *_FINGERPRINT_COLUMNS, unhex(sha2("text", 256)).alias("digest")
        )
    )
    candidates = skew_join(hashed, duplicate_keys, _FINGERPRINT_COLUMNS, "semi")
    groups = candidates.groupBy("digest").agg(
        F.min("doc_key").alias("keeper"), count("*").alias("group_size")
    )
    unique = skew_join(
        fingerprints, duplicate_keys, _FINGERPRINT_COLUMNS, "anti"
    ).select(
        "doc_key",
        col("doc_key").alias("keeper"),
        lit(1).cast("long").alias("group_size"),
    )
    return unique.union(
        skew_join(candidates, groups, ["digest"]).select(*unique.columns)
    ).select(
        "doc_key.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("doc_key") == col("keeper")).alias("kept"),
        "doc_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Keep one row per ``find_exact_duplicates`` group, preserving all columns.

    Fully identical rows are deduplicated as well.
    """
    duplicates = find_exact_duplicates(docs, prefix_chars).filter(col("group_size") > 1)
    return drop_duplicate_documents(
        docs, materialize(duplicates.select("doc_key", "kept"))
    )


def _fingerprint_documents(docs: DataFrame, prefix_chars: int) -> DataFrame:
    return docs.select(document_key(), normalised_text().alias("text")).withColumns(
        {
            "length": octet_length("text"),
            "prefix_hash": xxhash64(substring("text", 1, prefix_chars)),
        }
    )


def _find_duplicate_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).count().filter(col("count") > 1).drop("count")

"""Job entry points that run each corpus operator on the full tables in a data directory.

The tables are ``documents`` (doc_id, text), ``pages`` (page_id, url, html), ``labels`` (doc_id,
toxic) and ``benchmark`` (item_id, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, crc32, lit, sha2, size

from rollbook.llm.byte_bpe import BytePairCodec, encode_texts
from rollbook.llm.decontamination import flag_contaminated
from rollbook.llm.documents import document_key, read_corpus_table
from rollbook.llm.exact_dedup import find_exact_duplicates, normalised_text
from rollbook.llm.html_extraction import extract_main_text
from rollbook.llm.language_model import score_documents
from rollbook.llm.near_dedup import find_near_duplicates
from rollbook.llm.packing import SEQUENCE_LENGTH, write_packed
from rollbook.llm.sharding import DEFAULT_NUM_SHARDS, assign_shards
from rollbook.llm.token_counts import PieceCounter, count_tokens
from rollbook.llm.toxicity import THRESHOLD, score_toxicity
from rollbook.operators.joins import skew_join
from rollbook.sources import files
from rollbook.sources.origins import reserve_output


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in ``fold``, using a deterministic hash of its id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page and add its length in characters."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy and add a checksum of its normalised text."""
    docs = _read_documents(spark, data_dir)
    checksums = docs.select(
        document_key(), sha2(normalised_text(), 256).alias("text_sha256")
    )
    return skew_join(
        find_exact_duplicates(docs), checksums.distinct(), ["doc_key"]
    ).drop("doc_key")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near duplicates."""
    return find_near_duplicates(_read_documents(spark, data_dir)).drop("doc_key")


def shard_manifest(
    spark: SparkSession, data_dir: str, shards: int = DEFAULT_NUM_SHARDS
) -> DataFrame:
    """Return each document's shard and slot, with a checksum of its text after sharding.

    ``law`` records the sharding strategy: balancing by bytes. Changing the shard count requires
    a full reshard under this strategy, so ``grown_shard`` is always null.
    """
    return assign_shards(_read_documents(spark, data_dir), shards).select(
        "doc_id",
        "size",
        coalesce(crc32("text"), lit(0)).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on 80% of the documents."""
    return score_documents(_read_documents(spark, data_dir), held_out=_in_fold(1, 5))


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each document's toxicity score and evidence, training on 75% of the labels."""
    held_out = _in_fold(2, 4)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    return score_toxicity(_read_documents(spark, data_dir), train_labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        "evidence",
    )


def encoding_checksums(
    spark: SparkSession, data_dir: str, ranks: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and checksums of its token ids and decoded text."""
    codec = BytePairCodec.from_rank_file(ranks)
    serialised_ids = concat_ws(",", col("token_ids").cast("array<string>"))
    return encode_texts(_read_documents(spark, data_dir), codec, decode=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialised_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, ranks: str | None = None
) -> DataFrame:
    """Count the words and greedily matched word pieces in each document."""
    return count_tokens(
        _read_documents(spark, data_dir), PieceCounter.from_rank_file(ranks)
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ranks: str | None = None,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack all documents for training, write the ``sequences`` table, and read it back."""
    job = "packed_sequences"
    table = "sequences"
    options = {"ranks": ranks, "length": length}
    job_dir = reserve_output(
        spark, data_dir, output_dir, job, ["documents"], [table], **options
    )
    codec = BytePairCodec.from_rank_file(ranks)
    return write_packed(
        _read_documents(spark, data_dir), codec, files.join(job_dir, table), length
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, and report the closest match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(_read_documents(spark, data_dir), benchmark)

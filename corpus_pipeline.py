"""Convert raw documents to token ids: filter, deduplicate, decontaminate and tokenize.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

The data directory contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage
consumes the previous stage's output, and all but the last preserve the ``documents`` schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from rollbook.llm.byte_bpe import BytePairCodec, encode_texts
from rollbook.llm.decontamination import drop_contaminated
from rollbook.llm.documents import read_corpus_table, sanitise_text
from rollbook.llm.exact_dedup import drop_exact_duplicates
from rollbook.llm.near_dedup import drop_near_duplicates
from rollbook.llm.toxicity import drop_toxic
from rollbook.session import build_session
from rollbook.sources.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic, using all labels as training data.

    Null and empty texts are treated like any text with no informative terms. Duplicate rows are
    kept or dropped together. If there are no labels, all rows are kept.
    """
    return drop_toxic(docs, read_corpus_table(spark, sf_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping one row with the smallest id.

    Null and empty texts are duplicates of each other. Null ids sort last.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each connected component of near-duplicates.

    Texts with no words never match and are always kept. Null ids sort last.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or approximate match of a benchmark item.

    Null and empty texts are kept, and null and empty items never match. Duplicate rows are kept
    or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and a ``round_trip`` check for each row.

    Null and empty texts produce no tokens. All other columns are dropped.
    """
    input_df = docs.select(
        "doc_id", "text", sha2(sanitise_text(), 256).alias("checksum")
    )
    return encode_texts(input_df, BytePairCodec.from_rank_file(), decode=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (sha2("decoded", 256) == col("checksum")).alias("round_trip"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply STAGES to ``documents``, materializing each intermediate result as Parquet.

    Intermediate tables are written to ``spark.checkpoint.dir``. Empty input gives empty output.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("output_dir", help="new folder for the table of token ids")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()

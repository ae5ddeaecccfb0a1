"""Small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_dataframe

# Names that the operators use for their output and intermediate columns.
CLASHING_NAMES = (
    "doc_key row kept size count length digest node component score toxic label sort_key part "
    "shard slot token_ids n_tokens units held_out item_id word bits checksum _route"
).split()


def random_text(seed: int, num_words: int) -> str:
    """Generate random words, so that texts with different seeds share no phrases."""
    rng = Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ru",
        "te",
        "vos",
        "an",
        "der",
        "é",
        "sch",
        "qu",
        "y",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )


LONG_TEXT = random_text(0, 150_000)

# Null and empty texts, null and duplicate ids, a duplicate row, and a very long duplicated text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, random_text(1, 30)),
    (4, random_text(1, 30)),
    (4, random_text(2, 30)),
    (None, random_text(1, 30)),
    (None, random_text(3, 30)),
    (5, LONG_TEXT),
    (6, LONG_TEXT),
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_dataframe(spark, rows, "doc_id long, text string")


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return EDGE_CASE_ROWS as a DataFrame, with extra columns to expose name collisions."""
    extra_columns = {name: lit("extra") for name in [*CLASHING_NAMES, "dotted.name"]}
    return make_documents(spark, EDGE_CASE_ROWS).withColumns(extra_columns)


def make_text_array(*texts: str) -> pa.Array:
    """Return the texts as a slice of a larger Arrow array, which is how tasks receive them."""
    return pa.array(["before", *texts, "after"], pa.string())[1:-1]

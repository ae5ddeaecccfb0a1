"""Exact similarity self-join on strings within an edit distance of 1.

Comparing all strings in a block is quadratic, and blocks on keys like birth date grow with the data.
A single edit leaves either the first or the second half of a string unchanged, so only strings that
share a half can match. Small groups are compared pairwise. Skewed groups are matched by deleting
each position of the other half in turn and joining on the resulting deletion variants.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    least,
    left,
    lit,
    nullif,
    right,
    sequence,
    shiftright,
    struct,
    substr,
    when,
    xxhash64,
)

from rollbook.functions.text import is_within_one_edit
from rollbook.operators.crowding import route_by_skew
from rollbook.operators.expansion import explode_range
from rollbook.operators.joins import join_without_broadcast, skew_join
from rollbook.sources.workspace import materialize

_ENTRY_COLUMNS = ("member", "block", "text")


def find_pairs_within_one_edit(
    rows: DataFrame, id_col: str, block_col: str, text_col: str
) -> DataFrame:
    """Return ID pairs ``a`` < ``b`` with strings in the same block at edit ``distance`` 0 or 1.

    An edit inserts, deletes or substitutes one code point. IDs with several strings get their
    minimum distance. Rows with a null blocking key or a null or empty string never match.
    """
    entries = (
        rows.select(id_col, block_col, text_col)
        .toDF(*_ENTRY_COLUMNS)
        .filter(col("block").isNotNull())
    )
    halves = explode_text_halves(materialize(entries.distinct()))
    candidates = route_by_skew(
        [halves], "half", _pairs_sharing_a_half, _pairs_by_deletion
    )

    # Candidates were matched on hashes, so verify them against the actual values.
    return (
        candidates.filter(col("member") != col("other_member"))
        .filter(col("block") == col("other_block"))
        .filter(is_within_one_edit(col("text"), col("other_text")))
        .groupBy(
            least("member", "other_member").alias("a"),
            greatest("member", "other_member").alias("b"),
        )
        .agg(F.min((col("text") != col("other_text")).cast("int")).alias("distance"))
    )


def explode_text_halves(entries: DataFrame) -> DataFrame:
    """Explode each entry into one row per hashed ``half`` (prefix or suffix) of its text.

    Entries need ``block`` and ``text`` columns. ``kept`` is the half's length, negated for suffixes.
    Pairs match on the halves of the shorter string, so each entry also emits the halves that a
    string one code point shorter would have.
    """
    length = nullif(char_length("text"), lit(0))
    half_lengths = sequence(shiftright(length - 1, 1), shiftright(length, 1))
    signed_length = col("kept")
    half = when(signed_length > 0, left("text", signed_length)).otherwise(
        right("text", -signed_length)
    )
    return (
        entries.withColumn("kept", explode(half_lengths))
        .withColumn("kept", explode(array(signed_length, -signed_length)))
        .withColumn("half", xxhash64("block", signed_length, half))
    )


def _add_other_prefix(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.withColumnsRenamed({name: f"other_{name}" for name in columns})


def _pairs_sharing_a_half(halves: DataFrame) -> DataFrame:
    """Pair each entry with the preceding entries that share its half. Meant for small groups."""
    preceding_window = (
        Window.partitionBy("half")
        .orderBy("member")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    other_entry = struct(*[col(name).alias(f"other_{name}") for name in _ENTRY_COLUMNS])
    with_preceding = halves.withColumn(
        "others", collect_list(other_entry).over(preceding_window)
    )
    return with_preceding.select(*_ENTRY_COLUMNS, inline("others"))


def _pairs_by_deletion(halves: DataFrame) -> DataFrame:
    """Match distinct strings on their deletion variants, then join back to get member pairs."""
    halves = materialize(halves.drop("half").distinct())
    entries = (
        halves.select(*_ENTRY_COLUMNS)
        .distinct()
        .withColumn("spelling", xxhash64("block", "text"))
    )
    exact_matches = entries.select("spelling", col("spelling").alias("other_spelling"))
    hash_pairs = _match_deletion_variants(halves).union(exact_matches).distinct()
    other_entries = _add_other_prefix(entries, *entries.columns)
    pairs = skew_join(
        other_entries, skew_join(entries, hash_pairs, ["spelling"]), ["other_spelling"]
    )
    return pairs.drop("spelling", "other_spelling")


def _match_deletion_variants(halves: DataFrame) -> DataFrame:
    """Return hash pairs for strings that differ by one insertion or one substitution."""
    signed_length = col("kept")
    length = char_length("text")
    position = col("position")
    distinct_texts = halves.select("block", "text", "kept").distinct()
    # The position just past the other half is a sentinel for "no deletion".
    start = greatest(signed_length, lit(0)) + 1
    end = length + least(signed_length, lit(0)) + 1
    shortened = concat(left("text", position - 1), substr("text", position + 1))
    variant = when(position < end, shortened).otherwise(col("text"))
    variants = explode_range(distinct_texts, start, end, "position").select(
        xxhash64("block", "text").alias("spelling"),
        when(position < end, position).otherwise(0).alias("deleted"),
        xxhash64("block", variant).alias("rest"),
    )
    is_insertion = (col("deleted") > 0) & (col("other_deleted") == 0)
    is_substitution = (col("deleted") == col("other_deleted")) & (
        col("spelling") < col("other_spelling")
    )
    return (
        join_without_broadcast(
            variants, _add_other_prefix(variants, "spelling", "deleted"), ["rest"]
        )
        .filter(is_insertion | is_substitution)
        .select("spelling", "other_spelling")
    )

"""Unsupervised record linkage to identify student numbers that belong to the same person.

Implements the model of Fellegi and Sunter, "A theory for record linkage" (1969). Each record pair
has an agreement level per field. Level rates among non-matches (u-probabilities) are computed from
value frequencies or estimated from random pairs. Rates among matches (m-probabilities) are
estimated by expectation maximisation, which needs only the number of candidate pairs for each
agreement pattern.

Records are compared as profiles (distinct combinations of normalised values), so comparisons are
independent of student numbers. There is a blocking key for every combination of fields on which
likely duplicates can agree. Within a block, each profile is compared with one representative (hub)
per null pattern. It agrees with such a hub at least as well as with any profile that shares no
finer block with it, so its best match and its cluster are found without generating all pairs.

Records that share no block with another record produce no candidate pairs. They contribute to the
u-probabilities, but are filtered out before the remaining records are exploded into blocks.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import prod

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from rollbook.functions.text import normalise_name, is_within_one_edit
from rollbook.operators.components import connected_components
from rollbook.operators.joins import skew_join
from rollbook.operators.lookalikes import sharing_a_block, spelled_alike
from rollbook.operators.similarity import find_pairs_within_one_edit
from rollbook.plans.school.design import PLACEHOLDER_BIRTH_DATE, normalized_email
from rollbook.sources.inputs import read_table
from rollbook.sources.origins import reserve_output
from rollbook.sources.tables import publish_all
from rollbook.sources.workspace import materialize, sparing_disk

# Agreement levels for each field. A missing value is not evidence for or against a match.
COMPARISON_LEVELS = {
    "name": ("same", "one_edit", "different"),
    "email": ("same", "same_mailbox", "different"),
    "birth_date": ("same", "different"),
}
MISSING = "missing"

# Profiles are compared if they match exactly on any of these keys.
BLOCKING_KEYS = (
    ("address",),
    ("address", "name"),
    ("address", "birth_date"),
    ("mailbox", "name"),
    ("mailbox", "birth_date"),
    ("mailbox", "name", "birth_date"),
    ("name", "birth_date"),
)
# Profiles are also compared if they match on any of these keys and their names are one edit apart.
FUZZY_BLOCKING_KEYS = (
    ("birth_date",),
    ("address",),
    ("address", "birth_date"),
    ("mailbox", "birth_date"),
)
FIELDS = ("name", "address", "mailbox", "birth_date")
# Columns that are cheaper to recompute than to store or shuffle.
DERIVED_COLUMNS = ("mailbox", "profile")

# Default minimum match probability for assigning student numbers to the same cluster.
MATCH_THRESHOLD = 0.5

# Columns where non-matches agree too rarely to estimate by sampling, mapped to (field, level).
RARE_LEVELS = {
    "name": ("name", "same"),
    "address": ("email", "same"),
    "mailbox": ("email", "same_mailbox"),
}

SMOOTHING = 0.5
ITERATIONS = 100

AgreementPattern = tuple[str, ...]
LevelRates = dict[tuple[str, str], float]


@dataclass(frozen=True)
class MatchModel:
    """Agreement level rates among matches (``same_person``) and non-matches (``strangers``)."""

    same_person: LevelRates
    strangers: LevelRates
    prior_odds: float

    def probability(self, pattern: AgreementPattern) -> float:
        """Return the match probability for a record pair with this agreement pattern."""
        evidence = [
            key
            for key in zip(COMPARISON_LEVELS, pattern, strict=True)
            if key[1] != MISSING
        ]
        likelihood_ratios = [
            self.same_person[key] / self.strangers[key] for key in evidence
        ]
        odds = self.prior_odds * prod(likelihood_ratios)
        return odds / (1 + odds)

    def rates(self) -> pa.Table:
        """Return the m- and u-probabilities, with one row per field and level."""
        fields, levels = zip(*self.same_person, strict=True)
        return pa.table(
            {
                "field": fields,
                "level": levels,
                "same_person": list(self.same_person.values()),
                "strangers": [self.strangers[key] for key in self.same_person],
            }
        )

    @classmethod
    def fit(
        cls,
        pattern_counts: Mapping[AgreementPattern, int],
        strangers: LevelRates,
        record_count: int,
    ) -> "MatchModel":
        """Fit by expectation maximisation, initially treating every candidate pair as a match."""
        total_pairs = record_count * (record_count - 1) / 2
        expected_matches = dict(pattern_counts)
        for _ in range(ITERATIONS):
            total_matches = sum(expected_matches.values())
            model = cls(
                _level_rates(expected_matches),
                strangers,
                total_matches / max(total_pairs - total_matches, 1),
            )
            expected_matches = {
                pattern: count * model.probability(pattern)
                for pattern, count in pattern_counts.items()
            }
        return model


def _level_rates(pairs: Mapping[AgreementPattern, float]) -> LevelRates:
    level_counts = Counter(
        {
            (field, level): SMOOTHING
            for field in COMPARISON_LEVELS
            for level in COMPARISON_LEVELS[field]
        }
    )
    for pattern, count in pairs.items():
        level_counts.update(
            dict.fromkeys(zip(COMPARISON_LEVELS, pattern, strict=True), count)
        )
    return {
        (field, level): level_counts[field, level]
        / sum(level_counts[field, other] for other in levels)
        for field, levels in COMPARISON_LEVELS.items()
        for level in levels
    }


def student_match_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    likely: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Find the best match and the cluster for each student number.

    ``partner_no`` is returned with its match probability and the agreement levels of the closest
    record pair; all are null if no other student number shares a block. ``cluster_no`` is the
    lowest student number reachable through matches with a probability of at least ``likely``.
    The fitted rates are written to ``agreement_rates``.
    """
    job_name = "student_match_model"
    table_names = ["matches", "agreement_rates"]
    output_path = reserve_output(
        spark, data_dir, output_dir, job_name, ["students"], table_names, likely=likely
    )
    students = read_table(spark, data_dir, "students")
    # The steps run sequentially, so only one step's shuffle files are on disk at a time.
    with sparing_disk(spark):
        records = _normalise_records(students)
        record_count = records.count()
        random_counts = _count_patterns(
            _compare_pairs(_random_pairs(records, record_count))
        )
        shared_email_records = _stored(
            sharing_a_block(records.drop(*DERIVED_COLUMNS), _email_match_key())
        )
        non_match_rates = _level_rates(random_counts) | _rare_level_rates(
            records, shared_email_records
        )
        candidate_records = _filter_candidate_records(records, shared_email_records)
        comparisons = _compare_pairs(_candidate_pairs(candidate_records))
        candidate_pairs = materialize(
            comparisons.withColumns(
                {side: col(side).dropFields(*FIELDS) for side in ("one", "other")}
            )
        )
        pattern_counts = _count_patterns(candidate_pairs)
        model = MatchModel.fit(pattern_counts, non_match_rates, record_count)

        probability = lit(None).cast("double")
        for pattern in pattern_counts:
            is_pattern = array(*COMPARISON_LEVELS) == lit(list(pattern))
            probability = when(is_pattern, model.probability(pattern)).otherwise(
                probability
            )
        scored_pairs = _symmetrise_pairs(
            candidate_pairs.withColumn("match_probability", probability)
        )
        clusters = _cluster_matches(
            candidate_records, scored_pairs.filter(col("match_probability") >= likely)
        )
        best_matches = materialize(
            _find_best_matches(candidate_records, scored_pairs).join(
                clusters, "student_no", "left"
            )
        )
    matches = _include_unmatched_students(students, best_matches)
    rates = spark.createDataFrame(model.rates()).coalesce(1)
    return publish_all(
        output_path, dict(zip(table_names, (matches, rates), strict=True))
    )["matches"]


def _include_unmatched_students(
    students: DataFrame, best_matches: DataFrame
) -> DataFrame:
    """Return one row per student number. Those without a likely match form singleton clusters."""
    best_matches = best_matches.withColumnRenamed("student_no", "found_no")
    return (
        students.select("student_no")
        .distinct()
        .join(best_matches, col("student_no").eqNullSafe(col("found_no")), "left")
        .drop("found_no")
        .withColumn("cluster_no", coalesce("cluster_no", "student_no"))
    )


def _symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    swapped = pairs.withColumns({"one": col("other"), "other": col("one")})
    return pairs.union(swapped.filter(col("one.profile") != col("other.profile")))


def _find_best_matches(records: DataFrame, scored_pairs: DataFrame) -> DataFrame:
    """Return the highest-scoring match for each student number across all its profiles."""
    agreement_cols = [
        col(field).alias(f"{field}_agreement") for field in COMPARISON_LEVELS
    ]
    candidate = struct(
        "match_probability", *agreement_cols, "other.lowest", "other.highest"
    )
    best_per_profile = scored_pairs.groupBy("one.profile").agg(
        F.max(candidate).alias("offer")
    )
    partner_no = coalesce(nullif(col("lowest"), col("student_no")), "highest")
    detail_cols = [
        "match_probability",
        *(f"{field}_agreement" for field in COMPARISON_LEVELS),
    ]
    return (
        skew_join(
            records, best_per_profile.select("profile", "offer.*"), ["profile"], "left"
        )
        .groupBy("student_no")
        .agg(F.max(struct(*detail_cols, partner_no.alias("partner_no"))).alias("best"))
        .select(
            "student_no", "best.partner_no", *(f"best.{name}" for name in detail_cols)
        )
    )


def _cluster_matches(records: DataFrame, matches: DataFrame) -> DataFrame:
    """Cluster student numbers using connected components.

    Edges link the lowest student number of each matched profile to that profile's other numbers
    and to the lowest number of every profile it matches.
    """
    matched_profiles = matches.select("one.profile", "one.lowest").distinct()
    intra_profile_edges = skew_join(records, matched_profiles, ["profile"]).select(
        "lowest", "student_no"
    )
    edges = intra_profile_edges.union(matches.select("one.lowest", "other.lowest"))
    return connected_components(edges).toDF("student_no", "cluster_no")


def _normalise_records(students: DataFrame) -> DataFrame:
    """Normalise and deduplicate student records. Equal field values share a ``profile`` hash."""
    normalised = students.select(
        "student_no",
        nullif(normalise_name("student_name"), lit("")).alias("name"),
        normalized_email(),
        nullif(col("birth_date"), lit(PLACEHOLDER_BIRTH_DATE)).alias("birth_date"),
    )
    # The given and family name at the start of an email address, without a plus tag or the domain.
    mailbox = regexp_extract("address", r"^[^.@+]*(\.[^.@+]*)?", 0)
    return _stored(
        normalised.distinct().withColumn("mailbox_length", char_length(mailbox))
    )


def _stored(records: DataFrame) -> DataFrame:
    """Materialize records and add DERIVED_COLUMNS, which are computed on read."""
    with_mailbox = materialize(records).withColumn("mailbox", _mailbox())
    return with_mailbox.withColumn("profile", _hash_fields(*FIELDS))


def _mailbox() -> Column:
    return when(col("mailbox_length") > 0, F.left("address", "mailbox_length"))


def _email_match_key() -> Column:
    """Return a key that two records share if and only if their addresses or mailboxes are equal."""
    return coalesce(_mailbox(), "address")


def _filter_candidate_records(
    records: DataFrame, shared_email_records: DataFrame
) -> DataFrame:
    """Return records that may form a candidate pair, with ``by_mail`` flagging email candidates.

    Every key in BLOCKING_KEYS and FUZZY_BLOCKING_KEYS requires the same address, the same mailbox
    and one other field, or the same birth date and names within one edit. Records with the same
    profile are therefore kept or dropped together.
    """
    secondary_fields = ["address", "name", "birth_date"]
    email_candidates = materialize(
        sharing_a_block(
            shared_email_records.drop(*DERIVED_COLUMNS),
            _email_match_key(),
            any_of=secondary_fields,
        )
    )
    birth_date_candidates = materialize(
        spelled_alike(records.drop(*DERIVED_COLUMNS), col("birth_date"), "name")
    )
    return _stored(
        email_candidates.withColumn("by_mail", lit(True))
        .union(birth_date_candidates.withColumn("by_mail", lit(False)))
        .groupBy(*email_candidates.columns)
        .agg(F.max("by_mail").alias("by_mail"))
    )


def _hash_fields(*fields: str) -> Column:
    """Hash field names together with their values to distinguish different sets of fields."""
    return xxhash64(*(part for field in fields for part in (lit(field), col(field))))


def _assign_blocks(
    profiles: DataFrame, blocking_keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Explode profiles into one row per eligible ``block``; ``gaps`` hashes the null pattern."""

    def build_block_id(fields: Sequence[str]) -> Column:
        is_complete = concat(
            *[col(field).cast("string") for field in fields]
        ).isNotNull()
        uses_email = "address" in fields or "mailbox" in fields
        return when(
            col("by_mail") & is_complete if uses_email else is_complete,
            _hash_fields(*fields),
        )

    null_pattern = F.hash(*[col(field).isNull() for field in FIELDS]).alias("gaps")
    block_id = explode(array(*map(build_block_id, blocking_keys))).alias("block")
    return profiles.select("profile", "name", null_pattern, block_id).filter(
        col("block").isNotNull()
    )


def _candidate_pairs(records: DataFrame) -> DataFrame:
    """Generate profile pairs, including self-pairs for profiles with multiple student numbers."""
    profiles = materialize(
        records.groupBy("profile", *FIELDS, "by_mail").agg(
            F.min("student_no").alias("lowest"),
            F.max("student_no").alias("highest"),
            F.count("*").alias("numbers"),
        )
    )
    exact_members = _assign_blocks(profiles, BLOCKING_KEYS)
    representatives = (
        exact_members.groupBy("block", "gaps")
        .agg(F.min("profile").alias("hub"), F.count("*").alias("profiles"))
        .withColumn("profiles", F.sum("profiles").over(Window.partitionBy("block")))
        .filter(col("profiles") > 1)
    )
    exact_pairs = skew_join(
        exact_members, representatives.select("block", "hub"), ["block"]
    ).select("profile", "hub")
    fuzzy_members = _assign_blocks(profiles, FUZZY_BLOCKING_KEYS)
    variant_hash = xxhash64("name", "gaps")
    fuzzy_blocks = fuzzy_members.groupBy("block").agg(
        (F.min(variant_hash) < F.max(variant_hash)).alias("varied")
    )
    name_variants = (
        skew_join(fuzzy_members, fuzzy_blocks.filter("varied"), ["block"], "left_semi")
        .groupBy("block", "name", "gaps")
        .agg(F.min("profile").alias("profile"))
    )
    fuzzy_pairs = find_pairs_within_one_edit(name_variants, "profile", "block", "name")
    shared_profiles = _assign_blocks(profiles.filter(col("numbers") > 1), BLOCKING_KEYS)
    pairs = (
        materialize(fuzzy_pairs.select("a", "b"))
        .union(materialize(exact_pairs.filter(col("profile") != col("hub")).distinct()))
        .union(shared_profiles.select("profile", "profile"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
    for join_key, side in (("a", "one"), ("b", "other")):
        profile_lookup = profiles.select(
            col("profile").alias(join_key), struct("*").alias(side)
        )
        pairs = skew_join(pairs, profile_lookup, [join_key])
    weight = when(col("a") == col("b"), col("one.numbers") - 1).otherwise(1)
    has_multiple_numbers = least("one.lowest", "other.lowest") < greatest(
        "one.highest", "other.highest"
    )
    return pairs.filter(has_multiple_numbers).select(
        "one", "other", weight.alias("weight")
    )


def _random_pairs(records: DataFrame, record_count: int) -> DataFrame:
    """Sample pairs by hashing profiles into buckets of about two and pairing each min and max.

    These pairs only need to show whether emails differ, so a hash of the email match key replaces
    the address and mailbox.
    """
    email_hash = when(col("address").isNotNull(), xxhash64(_email_match_key()))
    profile_struct = struct(
        "profile", "name", email_hash.alias("address"), "birth_date"
    )
    side_cols = [
        col(side).withField("mailbox", col(f"{side}.address"))
        for side in ("one", "other")
    ]
    return (
        records.groupBy(pmod("profile", lit(record_count // 2 + 1)))
        .agg(F.min(profile_struct).alias("one"), F.max(profile_struct).alias("other"))
        .filter(col("one.profile") < col("other.profile"))
        .select(*side_cols, lit(1))
        .toDF("one", "other", "weight")
    )


def _rare_level_rates(
    records: DataFrame, shared_email_records: DataFrame
) -> LevelRates:
    """Compute agreement rates for RARE_LEVELS from value frequencies, without generating pairs."""
    n = col("count").cast("double")

    def count_agreeing_pairs(column: str) -> float:
        source_df = records if column == "name" else shared_email_records
        value_counts = (
            source_df.filter(col(column).isNotNull()).groupBy(xxhash64(column)).count()
        )
        return value_counts.agg(F.sum(n * (n - 1) / 2)).first()[0] or 0

    non_null_counts = records.agg(*map(F.count, RARE_LEVELS)).first()
    return {
        level: (count_agreeing_pairs(column) + SMOOTHING)
        / (count * (count - 1) / 2 + 2 * SMOOTHING)
        for (column, level), count in zip(
            RARE_LEVELS.items(), non_null_counts, strict=True
        )
        if count
    }


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    """Compute per-field agreement levels for each pair, preserving its frequency ``weight``."""
    left, right = col("one"), col("other")

    def compare_field(field: str, **partial_levels: Column) -> Column:
        level_expr = when(left[field] == right[field], "same")
        for level, condition in partial_levels.items():
            level_expr = level_expr.when(condition, level)
        return level_expr.when(left[field] != right[field], "different").otherwise(
            MISSING
        )

    return pairs.select(
        "one",
        "other",
        "weight",
        compare_field(
            "name", one_edit=is_within_one_edit(left["name"], right["name"])
        ).alias("name"),
        compare_field(
            "address", same_mailbox=left["mailbox"] == right["mailbox"]
        ).alias("email"),
        compare_field("birth_date").alias("birth_date"),
    )


def _count_patterns(comparisons: DataFrame) -> dict[AgreementPattern, int]:
    """Collect weighted pair counts per agreement pattern. There are only a few dozen patterns."""
    rows = comparisons.groupBy(*COMPARISON_LEVELS).sum("weight").collect()
    return {tuple(pattern): count for *pattern, count in sorted(rows)}

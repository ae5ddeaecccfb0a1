"""Selection of top-ranked rows, globally or per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rollbook.functions import ColumnOrName, as_column


def filter_max_score(rows: DataFrame, score_col: ColumnOrName) -> DataFrame:
    """Return all rows tied for the maximum ``score_col``. Null scores are excluded."""
    max_score = rows.select(as_column(score_col).alias("_score")).agg(F.max("_score"))
    return rows.filter(as_column(score_col) == max_score.scalar())


def filter_max_score_per_group(rows: DataFrame, key: str, score_col: str) -> DataFrame:
    """Return all rows tied for their group's maximum ``score_col``; null keys form one group.

    Aggregating the maxima first keeps groups distributed across partitions, however many rows tie.
    """
    max_scores = rows.groupBy(col(key).alias("_key")).agg(
        F.max(score_col).alias("_highest")
    )
    is_group_max = col(key).eqNullSafe(col("_key")) & (
        col(score_col) == col("_highest")
    )
    return rows.join(max_scores, is_group_max, "left_semi")


def nth_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return row number ``n`` (1-based) of each group that has at least ``n`` rows.

    Spark pushes the filter down as a group limit before the shuffle, so each task emits at most
    ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_place", row_number).filter(col("_place") == n).drop("_place")
    )

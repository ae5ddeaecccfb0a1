"""Tables range-partitioned by the year of a date column."""

from bisect import bisect_right
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rollbook.functions.dates import in_year
from rollbook.sources.tables import publish

PARTITION = "partition_name"


@dataclass(frozen=True)
class YearRanges:
    """Range partitioning by year, where ``bounds[i]`` is the exclusive upper bound of ``p<i>``.

    A final partition holds all remaining years. Rows with a null date go to ``p0``.
    """

    column: str
    bounds: tuple[int, ...]

    def __post_init__(self) -> None:
        if list(self.bounds) != sorted(set(self.bounds)):
            raise ValueError(
                f"partition bounds must be strictly ascending: {self.bounds}"
            )

    @property
    def names(self) -> list[str]:
        """All partition names, oldest range first."""
        return [f"p{index}" for index in range(len(self.bounds) + 1)]

    def name_of_year(self, year: int) -> str:
        """Return the name of the partition that covers ``year``."""
        return self.names[bisect_right(self.bounds, year)]

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add a column with each row's partition name."""
        partition_expr = when(col(self.column).isNull(), self.names[0])
        for bound, name in zip(self.bounds, self.names[:-1], strict=True):
            partition_expr = partition_expr.when(F.year(self.column) < bound, name)
        return rows.withColumn(PARTITION, partition_expr.otherwise(self.names[-1]))

    def publish(self, rows: DataFrame, path: str) -> DataFrame:
        """Write ``rows`` partitioned by year range and read them back with their partition name.

        Each task writes its own file per partition. Repartitioning by the partition column first
        would send each range through a single task.
        """
        return publish(self.assign(rows), path, [PARTITION])

    def scan(self, stored_df: DataFrame, *names: str) -> DataFrame:
        """Return the rows in the named partitions. Partition pruning skips all other files."""
        if unknown_names := set(names) - set(self.names):
            raise ValueError(
                f"unknown partitions {sorted(unknown_names)}; there are {self.names}"
            )
        return stored_df.filter(col(PARTITION).isin(*names)).drop(PARTITION)

    def scan_year(self, stored_df: DataFrame, year: int) -> DataFrame:
        """Return the rows dated in ``year``, scanning only the partition that covers it."""
        return self.scan(stored_df, self.name_of_year(year)).filter(
            in_year(self.column, year)
        )

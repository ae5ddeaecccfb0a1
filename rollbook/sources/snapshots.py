"""Date-partitioned snapshot tables that support backfilling any date range."""

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.functions.dates import in_period
from rollbook.sources import files
from rollbook.sources.revisions import RevisedFolder
from rollbook.sources.tables import empty_dataframe


@dataclass(frozen=True)
class SnapshotTable:
    """A Parquet table partitioned by ``date_column``, with one snapshot per date."""

    spark: SparkSession
    path: str
    schema: StructType
    date_column: str

    def _dates(self, path: str) -> list[str]:
        return files.partition_values(self.spark, path, self.date_column)

    def replace(
        self,
        rows: DataFrame,
        start_date: date,
        end_date: date,
        once_as: str | None = None,
    ) -> None:
        """Overwrite the partitions from ``start_date`` to ``end_date`` inclusive with ``rows``.

        Partitions in the range with no new rows are dropped. ``once_as`` is an idempotency key:
        the call is a no-op if a revision with that name has already been applied.
        """
        folder = RevisedFolder.open(self.spark, self.path)
        revision_name = once_as or uuid.uuid4().hex
        if folder.note(revision_name) is not None:
            return
        with folder.revise(
            revision_name, {"first": str(start_date), "last": str(end_date)}
        ) as revision:
            for day in self._dates(self.path):
                if start_date <= date.fromisoformat(day) <= end_date:
                    revision.retire(f"{self.date_column}={day}")
            staged_path = files.join(revision.staging, "written")
            in_range_df = rows.filter(in_period(self.date_column, start_date, end_date))
            rebalanced_df = in_range_df.hint("rebalance", self.date_column)
            rebalanced_df.write.parquet(staged_path, partitionBy=self.date_column)
            for partition in (
                f"{self.date_column}={day}" for day in self._dates(staged_path)
            ):
                files.rename(
                    self.spark,
                    files.join(staged_path, partition),
                    revision.add(partition),
                )

    def read(self) -> DataFrame:
        """Read all snapshots."""
        RevisedFolder.open(self.spark, self.path)
        if not self._dates(self.path):
            return empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

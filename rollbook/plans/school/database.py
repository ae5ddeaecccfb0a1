"""The school database: a directory of tables and their constraints, modified by named steps.

Tables are partitioned by load, as ``<table>/load=<name>``, starting with ``initial``. An append
adds a load named after its step, and an overwrite replaces all existing loads with that one.
``refused_<input>`` holds the input rows that a step rejected. ``_design.json`` records the
constraints that every step must enforce and the lookup tables that it must keep up to date.

Steps are atomic and idempotent. A step's name is recorded with its job and input, so rerunning it
is a no-op, and reusing the name for anything else raises an error.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from rollbook.operators.constraints import REASON, conform_to_schema
from rollbook.plans.school.design import BIRTH_RANGES, LOOKUPS, DatabaseDesign
from rollbook.sources import files
from rollbook.sources.inputs import read_table, table_bytes
from rollbook.sources.lookup import choose_bucket_count
from rollbook.sources.origins import build_provenance, validate_provenance
from rollbook.sources.revisions import RevisedFolder, Revision
from rollbook.sources.schemas import TABLES, TEXT
from rollbook.sources.tables import (
    FIRST_LOAD,
    LOAD,
    check_load_name,
    run_concurrently,
    load_folder_path,
    publish_split,
    read_loads,
)
from rollbook.sources.workspace import output_folder
from rollbook.sources.year_ranges import PARTITION

_DESIGN_FILE = "_design.json"


@dataclass(frozen=True)
class SchoolDatabase:
    """The tables stored in ``folder``. Reads fall back to the input for tables not yet written."""

    spark: SparkSession
    data_dir: str
    folder: RevisedFolder

    @classmethod
    def at(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None
    ) -> "SchoolDatabase":
        """Open the database in a job's output directory."""
        path = output_folder(spark, data_dir, output_dir)
        return cls(spark, data_dir, RevisedFolder.open(spark, path))

    @property
    def design(self) -> DatabaseDesign:
        """The currently stored constraints and layout."""
        return DatabaseDesign(
            **files.read_json(self.spark, self.path(_DESIGN_FILE)) or {}
        )

    def path(self, relative_path: str) -> str:
        """Return the full path of a table or lookup."""
        return files.join(self.folder.path, relative_path)

    def given(self, table: str) -> DataFrame:
        """Read an input table."""
        return read_table(self.spark, self.data_dir, table)

    def read(self, table: str) -> DataFrame:
        """Read a table, falling back to the input if it is not stored yet."""
        if table not in self.design.tables:
            return self.given(table)
        return self.read_loads(table).drop(LOAD, PARTITION)

    def loads(self, table: str) -> list[str]:
        """List the load names of a stored table."""
        return files.partition_values(self.spark, self.path(table), LOAD)

    def read_loads(self, table: str) -> DataFrame:
        """Read a stored table, including each row's ``load`` and ``partition_name``, if any."""
        schema = StructType([*TABLES[table], StructField(PARTITION, TEXT)])
        return read_loads(self.spark, self.path(table), schema).select(
            *schema.names, LOAD
        )

    def written(self, name: str, step_name: str) -> DataFrame:
        """Read what a step wrote to a table or side output, regardless of later changes."""
        schema = self.folder.note(step_name)["schemas"][name]
        stored = self.spark.read.schema(schema).parquet(
            self.folder.find(load_folder_path(name, step_name))
        )
        return stored.drop(PARTITION)

    def apply(
        self,
        name: str,
        job: str,
        input_tables: Sequence[str],
        step_fn: Callable[["Step"], object],
        **parameters: object,
    ) -> None:
        """Run ``step_fn`` as the step ``name``, unless the same ``job`` has already applied it.

        A run counts as the same only if its ``input_tables`` and ``parameters`` also match.
        """
        check_load_name(name)
        provenance = build_provenance(
            self.spark, self.data_dir, job, input_tables, **parameters
        )
        if commit_metadata := self.folder.note(name):
            description = f"the load {name!r} of {self.folder.path}"
            validate_provenance(
                commit_metadata["origin"],
                provenance,
                description,
                "use another load name or output folder",
            )
            return
        schemas: dict[str, str] = {}
        with self.folder.revise(
            name, {"origin": provenance, "schemas": schemas}
        ) as revision:
            step_fn(step := Step(self, name, revision, self.design, schemas))
            files.write_json(
                self.spark, revision.replace(_DESIGN_FILE), asdict(step.design)
            )


@dataclass(frozen=True)
class Step:
    """An atomic change to the database. Reads see the previous state until the step commits.

    Changes to ``design`` are committed with the step.
    """

    school: SchoolDatabase
    name: str
    revision: Revision
    design: DatabaseDesign
    schemas: dict[str, str]

    def create(self, table: str, validated: DataFrame) -> DataFrame:
        """Create and return a table of the rows with no ``reason``, and quarantine the rest."""
        folders = map(self.revision.add, [table, f"refused_{table}"])
        paths = [load_folder_path(folder, FIRST_LOAD) for folder in folders]
        self.design.tables.append(table)
        if self._is_partitioned(table):
            return publish_split(
                BIRTH_RANGES.assign(validated), REASON, *paths, [PARTITION]
            )
        return publish_split(validated, REASON, *paths)

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows using the table's schema and partitioning, and update its lookups."""
        if self.name == FIRST_LOAD:
            raise ValueError(
                f"the load name {FIRST_LOAD!r} belongs to the table's first rows"
            )
        conformed = conform_to_schema(rows, TABLES[table])
        if table not in self.design.tables:
            folder = self.revision.add(table)
            write_new_rows = partial(
                self._write, table, conformed, load_folder_path(folder, self.name)
            )
            run_concurrently(
                self.school.spark,
                write_new_rows,
                partial(self._copy_given, table, folder),
            )
            return
        appended = self._write(
            table, conformed, self.revision.add(load_folder_path(table, self.name))
        )
        for name in self.design.lookups_of(table):
            layout = LOOKUPS[name].layout
            num_buckets = layout.bucket_count(self.school.spark, self.school.path(name))
            load_path = layout.load_folder(name, num_buckets, self.name)
            layout.write_load(appended, self.revision.add(load_path), num_buckets)

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, rebuild its lookups, and return the written rows.

        Columns outside the table's schema are also stored, but only ``written`` exposes them.
        """
        if table in self.design.tables:
            self.revision.retire(table)
        else:
            self.design.tables.append(table)
        folder = self.revision.add(table)
        stored = self._write(table, rows, load_folder_path(folder, self.name))
        for name in self.design.lookups_of(table):
            num_buckets = choose_bucket_count(files.size(self.school.spark, folder))
            LOOKUPS[name].layout.create(
                stored, self.revision.replace(name), num_buckets
            )
        return stored

    def add_lookup(self, name: str) -> None:
        """Build a lookup table defined in LOOKUPS. All later steps keep it up to date."""
        db, (table, layout) = self.school, LOOKUPS[name]
        is_stored = table in self.design.tables
        source_dir = db.folder.path if is_stored else db.data_dir
        num_buckets = choose_bucket_count(table_bytes(db.spark, source_dir, table))
        writes = [
            partial(layout.create, db.read(table), self.revision.add(name), num_buckets)
        ]
        if not is_stored:
            writes.append(partial(self._copy_given, table, self.revision.add(table)))
        run_concurrently(db.spark, *writes)
        self.design.lookups.append(name)

    def keep(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` unchanged as a side output of this step, and return the written rows."""
        return self._write(
            name, rows, self.revision.add(load_folder_path(name, self.name))
        )

    def _is_partitioned(self, table: str) -> bool:
        return table == "students" and self.design.birth_ranges

    def _copy_given(self, table: str, folder: str) -> None:
        self.school.given(table).write.parquet(load_folder_path(folder, FIRST_LOAD))
        self.design.tables.append(table)

    def _write(self, name: str, rows: DataFrame, path: str) -> DataFrame:
        self.schemas[name] = ", ".join(map(" ".join, rows.dtypes))
        if self._is_partitioned(name):
            BIRTH_RANGES.assign(rows).write.parquet(path, partitionBy=PARTITION)
        else:
            rows.write.parquet(path)
        return self.school.spark.read.schema(rows.schema).parquet(path).drop(PARTITION)

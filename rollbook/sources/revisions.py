"""Crash-safe, all-or-nothing updates to multiple parts of a directory.

A revision stages its new parts and commits with a single rename to ``_pending``. The parts are then
renamed into place; if that is interrupted, the next ``open`` rolls the revision forward. Finally,
the revision is archived in ``_history`` along with the parts it replaced. Nothing is deleted.

Parquet readers ignore underscore-prefixed paths, so they see only the current parts. Concurrent
writers are not supported, and a reader can miss a part while the renames are in progress.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from rollbook.sources import files

_MANIFEST_FILE = "revision.json"


@dataclass(frozen=True)
class Revision:
    """An uncommitted set of changes. Parts are files or directories identified by relative path."""

    folder: "RevisedFolder"
    staging: str
    added: list[str] = field(default_factory=list)
    retired: list[str] = field(default_factory=list)

    def retire(self, part: str) -> None:
        """Mark a part for removal if it exists."""
        if self.folder.has(part):
            self.retired.append(part)

    def add(self, part: str) -> str:
        """Register a part and return its staging path. It must be new or marked for removal."""
        if part not in self.retired and self.folder.has(part):
            raise FileExistsError(
                f"{self.folder.path} already holds {part} from other work"
            )
        self.added.append(part)
        return files.join(self.staging, "new", part)

    def replace(self, part: str) -> str:
        """Register a part, replacing any with the same name, and return its staging path."""
        self.retire(part)
        return self.add(part)


@dataclass(frozen=True)
class RevisedFolder:
    """A directory updated through named revisions."""

    spark: SparkSession
    path: str

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "RevisedFolder":
        """Open the directory at ``path``, rolling forward any interrupted revision."""
        folder = cls(spark, path)
        folder._finish_pending()
        return folder

    def has(self, part: str) -> bool:
        """Return whether the part currently exists."""
        return files.exists(self.spark, files.join(self.path, part))

    def note(self, name: str) -> dict | None:
        """Return the metadata stored with a revision, or None if the revision does not exist."""
        manifest = files.read_json(
            self.spark, files.join(self._history(name), _MANIFEST_FILE)
        )
        return manifest and manifest["note"]

    def find(self, part: str) -> str:
        """Return the current or archived path of a part. Assumes only one revision added it."""
        revision_names = files.partition_values(
            self.spark, files.join(self.path, "_history"), "revision"
        )
        for search_dir in [
            self.path,
            *(files.join(self._history(name), "replaced") for name in revision_names),
        ]:
            if files.exists(self.spark, files.join(search_dir, part)):
                return files.join(search_dir, part)
        raise FileNotFoundError(f"{part} is neither in {self.path} nor in its history")

    @contextmanager
    def revise(self, name: str, note: dict | None = None) -> Iterator[Revision]:
        """Yield a new revision and commit it if the block succeeds. ``name`` must be unique."""
        if self.note(name) is not None:
            raise FileExistsError(f"{self.path} has had a revision named {name!r}")
        with files.staged(self.spark, files.join(self.path, "_pending")) as staging:
            yield (revision := Revision(self, staging))
            changes = {"added": revision.added, "retired": revision.retired}
            manifest = {"name": name, "note": note or {}, **changes}
            files.write_json(self.spark, files.join(staging, _MANIFEST_FILE), manifest)
        self._finish_pending()
        if self.note(name) is None:
            raise RuntimeError(f"another writer revised {self.path} at the same time")

    def _history(self, name: str) -> str:
        return files.join(self.path, "_history", f"revision={name}")

    def _finish_pending(self) -> None:
        spark = self.spark
        pending_dir = files.join(self.path, "_pending")
        if not (
            manifest := files.read_json(spark, files.join(pending_dir, _MANIFEST_FILE))
        ):
            return
        for part in manifest["retired"]:
            if not files.exists(
                spark, archive_path := files.join(pending_dir, "replaced", part)
            ):
                files.rename(spark, files.join(self.path, part), archive_path)
        for part in manifest["added"]:
            if files.exists(spark, staged_path := files.join(pending_dir, "new", part)):
                files.rename(spark, staged_path, files.join(self.path, part))
        files.rename(spark, pending_dir, self._history(manifest["name"]))

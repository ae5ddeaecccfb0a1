"""Provenance tracking that prevents a job from reusing output from an incompatible run."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from rollbook.sources import files
from rollbook.sources.inputs import table_path
from rollbook.sources.workspace import output_folder


class OtherOrigin(ValueError):
    """Raised when existing output was produced by a different job, parameters or inputs."""


def build_provenance(
    spark: SparkSession,
    data_dir: str,
    job: str,
    input_tables: Sequence[str],
    **parameters: object,
) -> dict[str, str]:
    """Build a run's provenance record, which changes whenever one of its input tables changes."""
    input_versions = {
        table: files.version(spark, table_path(spark, data_dir, table))
        for table in input_tables
    }
    return {
        "job": job,
        **input_versions,
        **{name: str(value) for name, value in parameters.items()},
    }


def validate_provenance(
    stored: dict[str, str], expected: dict[str, str], output_name: str, hint: str
) -> None:
    """Raise OtherOrigin if the ``stored`` provenance differs from ``expected``."""
    if mismatched_keys := [
        key for key in expected | stored if stored.get(key) != expected.get(key)
    ]:
        key = mismatched_keys[0]
        raise OtherOrigin(
            f"{output_name} was made with {key} = {stored.get(key)}, not {expected.get(key)}; {hint}"
        )


def reserve_output(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    job: str,
    input_tables: Sequence[str],
    output_tables: Sequence[str],
    **parameters: object,
) -> str:
    """Reserve ``output_tables`` for this run and return the job's ``output_folder``.

    A rerun with identical provenance may skip tables that already exist. Any other run raises
    OtherOrigin.
    """
    resolved_dir = output_folder(spark, data_dir, output_dir)
    if not output_dir:
        return resolved_dir
    provenance = build_provenance(spark, data_dir, job, input_tables, **parameters)
    for table in output_tables:
        path = files.join(resolved_dir, table)
        provenance_path = files.join(resolved_dir, "_origins", f"{table}.json")
        if stored_provenance := files.read_json(spark, provenance_path):
            validate_provenance(
                stored_provenance, provenance, path, "use another output folder"
            )
        elif files.exists(spark, path):
            raise OtherOrigin(
                f"{path} was not made by {job}; use another output folder"
            )
        else:
            with files.staged(spark, provenance_path) as staging:
                files.write_json(spark, staging, provenance)
    return resolved_dir

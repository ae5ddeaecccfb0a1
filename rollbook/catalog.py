"""Job discovery and lookup of each job's reference SQL."""

import inspect
from collections.abc import Callable, Sequence
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from rollbook.models import attrition, next_salary, pay_tenure, student_match
from rollbook.plans.school import (
    build,
    changes,
    checks,
    duplicates,
    enrolments,
    intake,
    lifecycles,
    storage,
)
from rollbook.plans.workforce import (
    departments,
    estimates,
    integrity,
    listings,
    managers,
    pay,
    pay_comparison,
    pay_history,
    payroll,
    payroll_changes,
    report_run,
    staff,
)
from rollbook.streaming import school as school_streams
from rollbook.streaming import workforce as workforce_streams

Job = Callable[..., DataFrame]

JOB_MODULES = (
    report_run,
    pay,
    pay_comparison,
    payroll,
    payroll_changes,
    pay_history,
    departments,
    managers,
    staff,
    integrity,
    estimates,
    listings,
    build,
    intake,
    changes,
    lifecycles,
    checks,
    duplicates,
    storage,
    enrolments,
    workforce_streams,
    school_streams,
    pay_tenure,
    next_salary,
    attrition,
    student_match,
)


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the modules' public functions that take ``(spark, data_dir, ...)``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def read_result_sql(job: Job) -> str | None:
    """Return the DuckDB query for the job's default result, or None if it has no SQL equivalent.

    The query is stored next to the job's module in ``sql/<job>.sql``. It reads the input tables as
    views and is deliberately simple, so it serves as both a specification and a test oracle.
    """
    sql_path = (
        resources.files(job.__module__.rpartition(".")[0])
        / "sql"
        / f"{job.__name__}.sql"
    )
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None

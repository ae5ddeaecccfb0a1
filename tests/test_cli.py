"""Test the command-line interface."""

from datetime import date

import pytest

from rollbook.catalog import discover_jobs
from rollbook.cli import main
from rollbook.plans.workforce.payroll import payroll_within_budget
from tests.support import row_multiset


def test_passes_options_to_job_and_saves_result(spark, sample, output):
    options = ["--as-of", "2001-02-03", "--budget", "20000", "--save", output]
    main(["payroll_within_budget", sample, *options])
    expected = row_multiset(
        payroll_within_budget(spark, sample, date(2001, 2, 3), 20_000)
    )
    assert expected and row_multiset(spark.read.parquet(output)) == expected


def test_prints_result_when_not_saved(spark, sample, capsys):
    main(["first_teachers", sample, "--n", "2"])
    assert "teacher_name" in capsys.readouterr().out


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())

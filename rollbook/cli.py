"""Run a job from the command line. Options are derived from the job function's parameters."""

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from datetime import date

from rollbook.catalog import Job, discover_jobs
from rollbook.session import build_session

OPTION_HELP = {
    "output_dir": "folder for the job's tables; a new one in spark.checkpoint.dir if not given",
    "every": "keep running and look for new files at this interval, such as '1 minute'",
    "batch_bytes": "input per micro-batch; default: %(default)s",
    "load": "a name for this change, under which it is made once; default: %(default)s",
    "task_rows": "the most dependent rows that one task settles; default: %(default)s",
}


def iso_date(text: str) -> date:
    """Parse a date in YYYY-MM-DD format."""
    return date.fromisoformat(text)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=iso_date if param_type is date else param_type,
        default=parameter.default,
        help=OPTION_HELP.get(parameter.name, "default: %(default)s"),
    )


def build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="rollbook", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in offered.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="folder with one <table>.parquet per input table"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", help="write the result to this new folder, not the screen"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run the job named in ``argv``, then preview its result or save it in full as Parquet."""
    args = vars(build_parser(offered or discover_jobs()).parse_args(argv))
    job = args.pop("job")
    output_path = args.pop("save")
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    result = job(build_session(f"rollbook {job.__name__}"), **args)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)

"""Run a job from the command line: ``python -m rentscope JOB --data-dir FOLDER``."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from rentscope.jobs import JOBS
from rentscope.session import build_session
from rentscope.sources.csv_files import write_csv
from rentscope.sources.store import TableStore


def _read_sql_files(folder: str) -> dict[str, str]:
    """Return the contents of the ``.sql`` files in a local folder, keyed by file stem."""
    return {
        file.stem: file.read_text("utf-8")
        for file in sorted(Path(folder).glob("*.sql"))
    }


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Expose each optional job parameter as a CLI option with the same name and type."""
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        option = "--" + name.replace("_", "-")
        default = parameter.default
        param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        if param_type is bool:
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=default
            )
        elif typing.get_origin(param_type) is Mapping:
            parser.add_argument(
                option, type=_read_sql_files, help="folder of .sql files"
            )
        else:
            show_default = default is not None and "\n" not in str(default)
            help_text = f"default: {default}" if show_default else None
            parser.add_argument(
                option, type=param_type, default=default, help=help_text
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--data-dir", required=True, help="folder of the input tables")
    common.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    common.add_argument(
        "--save-to", help="folder to store the result in, under the job's name"
    )
    common.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    common.add_argument(
        "--order-by", nargs="+", metavar="COLUMN", help="sort the result"
    )
    common.add_argument(
        "--show", type=int, default=20, help="rows to print if nothing is stored"
    )

    parser = argparse.ArgumentParser(
        prog="rentscope", description="Run one of the jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_options(job_parser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``, then save or print its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rentscope").setLevel(logging.INFO)

    job = JOBS[args.job]
    spark = build_session(args.master)
    param_names = list(inspect.signature(job).parameters)[1:]
    result = job(spark, **{name: getattr(args, name) for name in param_names})
    if args.order_by:
        result = result.orderBy(*args.order_by)
    if args.save_to is None:
        result.show(args.show, truncate=False)
    elif args.format == "csv":
        write_csv(result, TableStore(spark, args.save_to).path(args.job))
    else:
        TableStore(spark, args.save_to).write(args.job, result)

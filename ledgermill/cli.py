"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from ledgermill.catalog import discover_jobs
from ledgermill.session import build_session
from ledgermill.sources.tables import overwrite_table

_ARGUMENT_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgermill", description="Payment analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        job_parser = subparsers.add_parser(
            name, help=job.summary.replace("%", "%%"), description=job.summary
        )
        job_parser.add_argument(
            "data_dir", help="folder with the input tables, each named <table>.parquet"
        )
        job_parser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result as Parquet instead of showing it",
        )
        for option in job.options:
            is_required = option.default is inspect.Parameter.empty
            job_parser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=_ARGUMENT_PARSERS.get(option.annotation, str),
                required=is_required,
                default=None if is_required else option.default,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job_name = args.pop("job")
    save_path = args.pop("save")
    result_df = discover_jobs()[job_name].run(
        build_session(f"ledgermill {job_name}"), **args
    )
    if save_path:
        overwrite_table(result_df, save_path)
    else:
        result_df.show(truncate=False)

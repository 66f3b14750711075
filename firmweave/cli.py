"""Command-line interface to list jobs, run a job on a directory of tables, or fuse three CSV exports."""

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from firmweave.errors import FirmweaveError
from firmweave.jobs import accepts_option, all_jobs, get_job_summary
from firmweave.plans.publishing import fuse_exports
from firmweave.sources.catalog import SOURCE_NAMES
from firmweave.workspace import store

# Options of the "run" command that only some jobs accept, mapped to a description of those jobs.
_JOB_SPECIFIC_OPTIONS = {
    "every": "a streaming job",
    "as_of": "a job that looks back in time",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command. Spark configuration comes from ``spark-submit`` or Spark's defaults."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    for name, job_type in _JOB_SPECIFIC_OPTIONS.items():
        if getattr(options, name, None) and not accepts_option(
            all_jobs()[options.job], name
        ):
            parser.error(
                f"{options.job} is not {job_type}, so --{name.replace('_', '-')} does not apply."
            )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("firmweave").setLevel(logging.INFO)
    try:
        options.command(options)
    except FirmweaveError as error:
        parser.exit(1, f"{error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="firmweave", description="Fuse company records from several sources."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", help="run a job on a folder of Parquet tables"
    )
    run_parser.add_argument(
        "job", choices=all_jobs(), metavar="JOB", help="a name that 'list' shows"
    )
    run_parser.add_argument(
        "--data", required=True, help="the folder that holds <table>.parquet"
    )
    run_parser.add_argument(
        "--output",
        required=True,
        help="the folder for the table 'result' and the job's own tables",
    )
    run_parser.add_argument(
        "--every",
        help="keep a streaming job running at an interval such as '5 minutes'",
    )
    run_parser.add_argument(
        "--as-of",
        type=_parse_timestamp,
        help="the time to look back to, in ISO format; UTC unless it says",
    )
    run_parser.set_defaults(command=_run_job)

    fuse_parser = subparsers.add_parser(
        "fuse", help="fuse three CSV exports into one ranked CSV file"
    )
    for source in SOURCE_NAMES:
        fuse_parser.add_argument(
            f"--{source}",
            required=True,
            help=f"the {source} export: a file or a folder of files",
        )
    fuse_parser.add_argument(
        "--result", required=True, help="the folder that the result replaces"
    )
    fuse_parser.add_argument(
        "--parts",
        action="store_true",
        help="write many ordered files in parallel instead of one",
    )
    fuse_parser.set_defaults(command=_run_fuse)
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    width = max(map(len, all_jobs()))
    for name, job in all_jobs().items():
        print(f"{name:{width}}  {get_job_summary(job)}")


def _run_job(options: argparse.Namespace) -> None:
    job = all_jobs()[options.job]
    available_kwargs = {"output_dir": options.output} | {
        name: getattr(options, name) for name in _JOB_SPECIFIC_OPTIONS
    }
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if accepts_option(job, name)
    }
    store(
        job(_get_spark_session(options.job), options.data, **job_kwargs),
        f"{options.output}/result",
    ).show()


def _run_fuse(options: argparse.Namespace) -> None:
    export_paths = (getattr(options, source) for source in SOURCE_NAMES)
    fuse_exports(
        _get_spark_session("fuse"),
        *export_paths,
        options.result,
        single_file=not options.parts,
    )


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _get_spark_session(job_name: str) -> SparkSession:
    return SparkSession.builder.appName(f"firmweave {job_name}").getOrCreate()

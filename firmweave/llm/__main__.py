"""CLI for the corpus jobs: ``python -m firmweave.llm JOB --data FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from firmweave.errors import FirmweaveError
from firmweave.jobs import accepts_option, get_module_jobs, get_job_summary
from firmweave.llm import jobs
from firmweave.workspace import store


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the job. Spark configuration comes from ``spark-submit`` or Spark's defaults."""
    jobs_by_name = get_module_jobs(jobs)
    parser = argparse.ArgumentParser(
        prog="firmweave.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs_by_name.items():
        job_parser = subparsers.add_parser(name, help=get_job_summary(job))
        job_parser.add_argument(
            "--data", required=True, help="the folder that holds <table>.parquet"
        )
        job_parser.add_argument(
            "--output",
            required=True,
            help="the folder for the table 'result' and any archives",
        )
    options = parser.parse_args(argv)
    job = jobs_by_name[options.job]
    spark = SparkSession.builder.appName(f"firmweave {options.job}").getOrCreate()
    job_kwargs = (
        {"output_dir": options.output} if accepts_option(job, "output_dir") else {}
    )
    try:
        store(job(spark, options.data, **job_kwargs), f"{options.output}/result").show()
    except FirmweaveError as error:
        parser.exit(1, f"{error}\n")


if __name__ == "__main__":
    main()

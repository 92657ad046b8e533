"""Run a single corpus job on the tables in a data folder."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from brimwatch.llm import jobs
from brimwatch.session import session_builder

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
    and "data_dir" in inspect.signature(job).parameters
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m brimwatch.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, dest="job", metavar="job")
    for name, job in JOBS.items():
        job_parser = commands.add_parser(
            name, help=inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        )
        job_parser.add_argument("data_dir", help="the folder with the input tables")
        job_parser.add_argument(
            "--save",
            metavar="PATH",
            help="a new Parquet folder for the result; default: show it",
        )
        if "output_dir" in inspect.signature(job).parameters:
            job_parser.add_argument(
                "--output",
                dest="output_dir",
                metavar="DIR",
                help="the folder for the job's files",
            )
    options = vars(parser.parse_args(argv))
    job = JOBS[options.pop("job")]
    path = options.pop("save")
    result_df = job(
        SparkSession.getActiveSession() or session_builder().getOrCreate(), **options
    )
    if path:
        result_df.write.parquet(path)
    else:
        result_df.show()


if __name__ == "__main__":
    main()

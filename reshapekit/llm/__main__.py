"""Run a job on a corpus directory and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reshapekit.llm import jobs
from reshapekit.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    jobs_by_name = {
        name: job
        for name, job in inspect.getmembers(jobs, inspect.isfunction)
        if "data_dir" in inspect.signature(job).parameters
        and not name.startswith("read_")
    }
    parser = argparse.ArgumentParser(prog="reshapekit.llm", description=__doc__)
    commands = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs_by_name.items():
        command = commands.add_parser(name, help=inspect.getdoc(job).partition("\n")[0])
        command.add_argument(
            "--input", dest="data_dir", required=True, help="the corpus folder"
        )
        command.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        for option in list(inspect.signature(job).parameters)[2:]:
            command.add_argument(f"--{option}")

    options = vars(parser.parse_args(argv))
    name, output = options.pop("job"), options.pop("output")
    spark = SparkSession.getActiveSession() or build_session(f"reshapekit {name}")
    jobs_by_name[name](spark, **options).write.parquet(output)


if __name__ == "__main__":
    main()

"""Command-line interface: ``python -m curbflow.llm JOB DATA RESULT`` runs a corpus job and writes its result."""

import argparse
import inspect
from collections.abc import Sequence

from curbflow.llm.jobs import JOBS
from curbflow.session import get_or_create_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="curbflow.llm", description="Prepare training data for language models."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        command = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        command.add_argument(
            "data_dir", help="the folder that holds the tables, each as <name>.parquet"
        )
        command.add_argument("result", help="a new Parquet folder for the result")
        command.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(get_or_create_session(options.master), options.data_dir).write.parquet(
        options.result
    )


if __name__ == "__main__":
    main()

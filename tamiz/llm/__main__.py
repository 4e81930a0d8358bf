"""Command-line interface for the corpus jobs: ``python -m tamiz.llm JOB --input FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from tamiz.llm.jobs import JOBS
from tamiz.session import build_session
from tamiz.sources.outputs import JobOutput


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result to a table named after the job."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="tamiz.llm",
        description="\n".join(
            f"{name:26}{inspect.getdoc(job)}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "--input",
        nargs="+",
        required=True,
        help="data folders in which to look for each table",
    )
    parser.add_argument(
        "--output", required=True, help="the folder in which to store the result"
    )
    arguments = parser.parse_args(argv)
    spark = build_session()
    JobOutput(spark, arguments.job, arguments.output).write(
        arguments.job, jobs[arguments.job](spark, arguments.input)
    )


if __name__ == "__main__":
    main()

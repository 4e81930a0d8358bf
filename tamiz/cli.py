"""Command-line interface to list jobs, run a job, or import a table from CSV files, workbooks or directories."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from tamiz import plans
from tamiz.plans.intake.folders import source_folder_intake
from tamiz.plans.tables import SOURCE_FILES, TABLES
from tamiz.session import build_session
from tamiz.sources.outputs import JobOutput
from tamiz.sources.sheets import table_from_csv, table_from_workbooks

READERS = {"csv": table_from_csv, "xlsx": table_from_workbooks}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs exported by the subpackages of ``tamiz.plans``, keyed by name."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    packages = [import_module(module.name) for module in modules if module.ispkg]
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="tamiz", description="Run data preparation and modelling jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="say what each job does").set_defaults(
        command=_list_jobs
    )

    import_parser = subparsers.add_parser(
        "import",
        help="store CSV files, workbooks or folders of files as an input table",
    )
    import_parser.add_argument("table", choices=TABLES)
    import_parser.add_argument("--format", choices=[*READERS, "folders"], required=True)
    import_parser.add_argument(
        "--input",
        nargs="+",
        required=True,
        help="files or folders; the first that exists is read",
    )
    import_parser.add_argument(
        "--output", required=True, help="the data folder in which to store the table"
    )
    import_parser.set_defaults(command=_import_table)

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=find_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--input",
        nargs="+",
        required=True,
        help="data folders in which to look for each table, in order",
    )
    run_parser.add_argument(
        "--output",
        help="folder for the job's tables and its 'result'; without it, rows are shown",
    )
    run_parser.set_defaults(command=_run_job)

    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tamiz").setLevel(logging.INFO)
    arguments.command(arguments)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in find_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _import_table(arguments: argparse.Namespace) -> None:
    spark = build_session()
    table = TABLES[arguments.table]
    if (table is SOURCE_FILES) != (arguments.format == "folders"):
        raise SystemExit(
            f"The format 'folders' and the table {SOURCE_FILES.name} go only with each other"
        )
    if table is SOURCE_FILES:
        source_folder_intake(spark, arguments.input, arguments.output)
        return
    df = READERS[arguments.format](spark, table, arguments.input)
    JobOutput(spark, "import", arguments.output).write(f"{table.name}.parquet", df)


def _run_job(arguments: argparse.Namespace) -> None:
    spark = build_session()
    job = find_jobs()[arguments.job]
    job_kwargs = (
        {"output_dir": arguments.output}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    result_df = job(spark, arguments.input, **job_kwargs)
    if arguments.output:
        JobOutput(spark, arguments.job, arguments.output).write("result", result_df)
    else:
        result_df.show(50)

"""Command-line interface for listing jobs, running a job and importing source files into a raw table."""

from __future__ import annotations

import argparse
import inspect
import itertools
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from panelsmith.plans import jobs
from panelsmith.plans.ingestion import READERS, import_deliveries
from panelsmith.session import build_session
from panelsmith.sources.tables import TableFolder


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI with ``argv``, defaulting to the process's command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="panelsmith",
        description="From messy daily reports to a checked warehouse.",
    )
    add_command = parser.add_subparsers(required=True).add_parser
    add_job_commands(add_command, jobs())

    import_parser = add_command(
        "import", help="write daily_panel.parquet from CSV files or workbooks"
    )
    import_parser.add_argument("data_dir", help="folder to write to")
    for extension in READERS:
        import_parser.add_argument(
            f"--{extension}", help=f"a .{extension} file, or a folder of them"
        )
    import_parser.set_defaults(command=_import_files)
    run_cli(parser, argv)


def add_job_commands(
    add_command: Callable[..., argparse.ArgumentParser],
    available_jobs: Mapping[str, Callable[..., DataFrame]],
) -> None:
    """Register the ``list`` and ``run`` subcommands for ``available_jobs``."""
    add_command("list", help="say what each job does").set_defaults(
        command=_list_jobs, jobs=available_jobs
    )

    run_parser = add_command("run", help="run one job and show the start of its result")
    run_parser.add_argument("job", choices=available_jobs, metavar="JOB")
    run_parser.add_argument("data_dir", help="folder of <table>.parquet inputs")
    run_parser.add_argument(
        "--output-dir",
        help="folder for the job's files, and for its result as <job>.parquet",
    )
    if any(
        "policy" in inspect.signature(job).parameters for job in available_jobs.values()
    ):
        run_parser.add_argument(
            "--policy",
            choices=["fail", "drop"],
            help="what a load does about rows that lack a key",
        )
    run_parser.set_defaults(command=_run_job, jobs=available_jobs, policy=None)


def run_cli(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Parse arguments, enable INFO logging for the package and run the selected subcommand."""
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelsmith").setLevel(logging.INFO)
    options.command(options, parser)


def _list_jobs(options: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    lines = []
    for module, module_jobs in itertools.groupby(
        options.jobs.values(), key=lambda job: job.__module__
    ):
        lines += [
            module,
            *[
                f"  {job.__name__:<28}{inspect.getdoc(job).splitlines()[0]}"
                for job in module_jobs
            ],
        ]
    print("\n".join(lines))


def _run_job(options: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    job = options.jobs[options.job]
    job_params = inspect.signature(job).parameters
    if options.policy and "policy" not in job_params:
        parser.error(f"{options.job} has no orphan policy")
    job_kwargs = {
        name: getattr(options, name)
        for name in ("output_dir", "policy")
        if name in job_params
    }
    spark = build_session()
    result_df = job(
        spark,
        options.data_dir,
        **{name: value for name, value in job_kwargs.items() if value},
    )
    if options.output_dir:
        result_df = TableFolder(spark, options.output_dir).store(options.job, result_df)
    result_df.show(truncate=60)


def _import_files(options: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    input_paths = {
        extension: getattr(options, extension)
        for extension in READERS
        if getattr(options, extension)
    }
    if not input_paths:
        parser.error("name the deliveries with --csv or --xlsx")
    panel_df = import_deliveries(
        input_paths, TableFolder(build_session(), options.data_dir)
    )
    print(f"Imported {panel_df.count()} records")

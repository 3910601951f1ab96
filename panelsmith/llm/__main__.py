"""CLI for the corpus jobs. Run ``python -m panelsmith.llm`` or pass this file to spark-submit."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from panelsmith.cli import add_job_commands, run_cli
from panelsmith.llm import queries
from panelsmith.plans import discover_jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI with ``argv``, defaulting to the process's command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="panelsmith.llm", description="Prepare a text corpus for training."
    )
    add_job_commands(
        parser.add_subparsers(required=True).add_parser, discover_jobs(queries)
    )
    run_cli(parser, argv)


if __name__ == "__main__":
    main()

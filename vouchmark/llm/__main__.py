"""Command-line interface for the corpus jobs: ``python -m vouchmark.llm JOB INPUT OUTPUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from vouchmark.llm import jobs
from vouchmark.session import build_session
from vouchmark.sources.sinks import publish_parquet
from vouchmark.workspace import scratch_scope


@scratch_scope()
def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet to ``OUTPUT/<job>``."""
    parser = argparse.ArgumentParser(
        prog="vouchmark.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="name", metavar="JOB", required=True)
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ == jobs.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=inspect.getdoc(job).splitlines()[0].replace("``", "")
            )
            subparser.add_argument("input", help="folder of the input tables")
            subparser.add_argument(
                "output", help="folder in which the job makes its own subfolders"
            )
    arguments = parser.parse_args(argv)
    job = getattr(jobs, arguments.name)
    settings = (
        {"output_dir": arguments.output}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    publish_parquet(
        job(build_session(), arguments.input, **settings),
        f"{arguments.output}/{arguments.name}",
    ).show()


if __name__ == "__main__":
    main()

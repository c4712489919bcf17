"""Command-line interface: ``python -m vouchmark JOB INPUT OUTPUT [options]``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence

from vouchmark.catalog import STREAM_JOBS, discover_batch_jobs
from vouchmark.plans.audit.options import OPTION_CHOICES
from vouchmark.session import build_session
from vouchmark.sources.sinks import publish_csv, publish_parquet
from vouchmark.sources.tables import SourceError
from vouchmark.workspace import scratch_scope

_PUBLISHERS = {"parquet": publish_parquet, "csv": publish_csv}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. On invalid input, exit with an error message and a non-zero status."""
    try:
        _run_job(_build_parser().parse_args(argv))
    except SourceError as error:
        raise SystemExit(f"vouchmark: {error}") from error


@scratch_scope()
def _run_job(arguments: argparse.Namespace) -> None:
    job = arguments.job
    settings = _get_settings(arguments)
    spark = build_session()
    if arguments.name in STREAM_JOBS:
        stream_job = job(spark, f"{arguments.output}/{arguments.name}", **settings)
        stream_job.start(
            *stream_job.arrivals(arguments.input), every=arguments.every
        ).awaitTermination()
    elif "output_dir" in inspect.signature(job).parameters:
        job(spark, arguments.input, output_dir=arguments.output, **settings).show()
    else:
        publish = _PUBLISHERS[arguments.format]
        publish(
            job(spark, arguments.input, **settings),
            f"{arguments.output}/{arguments.name}",
        ).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vouchmark", description="Audit the rewards of a member-referral scheme."
    )
    subparsers = parser.add_subparsers(dest="name", metavar="JOB", required=True)
    for name, job in {**discover_batch_jobs(), **STREAM_JOBS}.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "input",
            help="folder of the input tables or, for a stream, the one where files land",
        )
        subparser.add_argument(
            "output", help="folder in which the job makes its own subfolders"
        )
        parameters = inspect.signature(job).parameters
        if name in STREAM_JOBS:
            subparser.add_argument(
                "--every",
                help="keep running, with a batch this often, such as '1 minute'",
            )
            if "source" in parameters:
                subparser.add_argument(
                    "--source",
                    required=True,
                    help="folder of the tables that don't stream",
                )
        elif "output_dir" not in parameters:
            subparser.add_argument("--format", choices=_PUBLISHERS, default="parquet")
        if "months" in parameters:
            subparser.add_argument("--months", nargs="+", metavar="YYYY-MM")
        _add_options(
            subparser.add_argument,
            {option: parameter.default for option, parameter in parameters.items()},
        )
    return parser


def _add_options(
    add_argument: Callable[..., object], defaults: dict[str, object]
) -> None:
    """Add a CLI option of the same name and type for each setting with a scalar default, recursing into dataclasses."""
    for name, default in defaults.items():
        flag = "--" + name.replace("_", "-")
        if dataclasses.is_dataclass(default):
            _add_options(add_argument, dataclasses.asdict(default))
        elif isinstance(default, bool):
            add_argument(flag, action="store_true")
        elif isinstance(default, int | float | str):
            add_argument(
                flag,
                type=type(default),
                default=default,
                choices=OPTION_CHOICES.get(name),
                help="default: %(default)s",
            )


def _get_settings(arguments: argparse.Namespace) -> dict[str, object]:
    arg_values = vars(arguments)
    parameters = inspect.signature(arguments.job).parameters
    settings = {name: arg_values[name] for name in parameters if name in arg_values}
    for name, parameter in parameters.items():
        if dataclasses.is_dataclass(default := parameter.default):
            settings[name] = dataclasses.replace(
                default,
                **{field: arg_values[field] for field in dataclasses.asdict(default)},
            )
    return settings

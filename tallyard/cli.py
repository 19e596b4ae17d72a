"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from types import NoneType
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql.streaming import StreamingQuery

from tallyard.jobs import get_all_jobs
from tallyard.session import build_session, discarding_intermediates
from tallyard.streaming.lateness import await_end

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``15m``, ``24h`` or ``7d``."""
    match = re.fullmatch(r"([0-9]+)([smhd])", text)
    if not match:
        raise ValueError(f"{text!r} is not a duration")
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


class _KeyValueAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes KEY=VALUE pairs")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, derived from the job's signature and docstring."""
    parser = argparse.ArgumentParser(
        prog="tallyard", description="Product analytics and experimentation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in (jobs or get_all_jobs()).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.set_defaults(job=job)
        hints = get_type_hints(job)
        for param in _get_job_parameters(job):
            is_required = param.default is inspect.Parameter.empty
            optional_kwargs = {"default": param.default, "help": "default: %(default)s"}
            kwargs = {"required": True} if is_required else optional_kwargs
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                **kwargs,
                **_get_argparse_options(hints[param.name]),
            )
        if hints["return"] is not StreamingQuery:
            subparser.add_argument(
                "--save",
                metavar="FOLDER",
                help="write the result to this new Parquet folder",
            )
            subparser.add_argument(
                "--show",
                metavar="ROWS",
                type=int,
                default=20,
                help="otherwise print this many rows",
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the selected job from ``jobs`` (default: the built-in jobs). Cluster settings come from ``spark-submit``."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    with discarding_intermediates(spark):
        result = args.job(
            spark,
            **{
                param.name: getattr(args, param.name)
                for param in _get_job_parameters(args.job)
            },
        )
        if isinstance(result, StreamingQuery):
            await_end(result)
        elif args.save:
            result.write.parquet(args.save)
        else:
            result.show(args.show, truncate=False)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.name != "spark"
    ]


def _get_argparse_options(hint: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for parsing a value with the given type hint."""
    origin = get_origin(hint)
    type_args = get_args(hint)
    if NoneType in type_args:
        return _get_argparse_options(type_args[0])
    if origin is Literal:
        return {"choices": type_args}
    if origin is Mapping:
        return {"nargs": "+", "action": _KeyValueAction, "metavar": "KEY=VALUE"}
    if origin in (Sequence, tuple):
        return {
            **_get_argparse_options(type_args[0]),
            "nargs": "+" if origin is Sequence else len(type_args),
        }
    converters = {
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        timedelta: duration,
    }
    return {"type": converters.get(hint) or getattr(hint, "parse", hint)}

"""CLI for listing jobs, running a job, or continuously ingesting topics."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from tapehouse.categories import TICKS
from tapehouse.operators.dimensions import UNIT_SECONDS
from tapehouse.plans import discover_jobs
from tapehouse.runtime import build_session
from tapehouse.streaming.ingest import ingest_topics


def interval(text: str) -> tuple[int, str]:
    """Parse a candle interval such as ``5_minute``."""
    value, unit = text.split("_")
    if unit not in UNIT_SECONDS:
        raise ValueError(text)
    return int(value), unit


def json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


# argparse settings for job parameters, keyed by type annotation. Unlisted types are read as strings.
_OPTION_TYPES = {
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "float": {"type": float},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Intervals": {"type": interval, "nargs": "+", "metavar": "VALUE_UNIT"},
}


def _add_job_subcommand(
    subparsers: argparse._SubParsersAction, name: str, job: Callable
) -> None:
    """Register a subcommand for a job, exposing its parameters as options."""
    description = inspect.getdoc(job)
    job_parser = subparsers.add_parser(
        name, help=description.partition("\n")[0], description=description
    )
    job_parser.add_argument("data_dir", help="folder that holds the raw tables")
    job_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        option = f"--{parameter.name.replace('_', '-')}"
        option_kwargs = _OPTION_TYPES.get(parameter.annotation, {})
        job_parser.add_argument(
            option,
            default=parameter.default,
            help="default: %(default)s",
            **option_kwargs,
        )
    job_parser.set_defaults(job=job)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tapehouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    ingest = subparsers.add_parser(
        "ingest", help="Keep decoding category topics into their tables, until stopped."
    )
    ingest.add_argument(
        "buffer", help="kafka://host:port, or a folder of buffer records"
    )
    ingest.add_argument("target", help="folder for the tables and the checkpoint")
    ingest.add_argument("--topics", nargs="+", default=[TICKS.topic])
    ingest.add_argument(
        "--start",
        default="earliest",
        help="earliest, latest or a position, for a new target",
    )
    ingest.add_argument(
        "--interval",
        default="1 second",
        help="time between batches; empty to drain and stop",
    )
    ingest.add_argument(
        "--mirror",
        metavar="CATALOG.DATABASE",
        help="also append to the topics' tables there",
    )
    ingest.add_argument(
        "--schemas",
        type=json_file,
        help="JSON file with, per topic, its Avro schemas by id",
    )
    ingest.set_defaults(job=None)
    for name, job in discover_jobs().items():
        _add_job_subcommand(subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig()
    logging.getLogger("tapehouse").setLevel(logging.INFO)
    spark, job = build_session(), options.pop("job")
    if job:
        num_rows = options.pop("show")
        job(spark, **options).show(num_rows, truncate=False)
    else:
        ingest, query = ingest_topics(spark, **options)
        query.awaitTermination()
        for topic in options["topics"]:
            ingest.check_not_empty(topic, strict=True)


if __name__ == "__main__":
    main()

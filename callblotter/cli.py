"""Command-line interface. Each job is a subcommand, and its parameters are exposed as options."""

import argparse
import inspect
import logging
import signal
import threading
import typing
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from callblotter.catalog import JOBS, Job
from callblotter.session import build_session
from callblotter.sources.topics import open_topic
from callblotter.streaming.settings import (
    DEFAULT_CAP,
    DEFAULT_TRIGGER_SECONDS,
    DEFAULT_WATERMARK,
    StreamSettings,
)
from callblotter.streaming.sinks import Sink, console_sink, topic_sink


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the job specified in `argv`, then print or save its result."""
    options = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("callblotter").setLevel(logging.INFO)
    result = _run(build_session(dict(options.conf)), jobs[options.job], options)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.show, truncate=False)


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="callblotter", description="Analytics for police calls for service."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        _add_common_options(subparser)
        for parameter in _get_job_parameters(job):
            if parameter.annotation is StreamSettings:
                _add_stream_options(subparser)
            else:
                _add_job_option(subparser, parameter)
    return parser


def build_stream_settings(
    spark: SparkSession,
    options: argparse.Namespace,
    stop_request: threading.Event | None = None,
) -> StreamSettings:
    """Build a streaming job's settings from its command-line options."""
    default_cap = None if options.catch_up and not options.console else DEFAULT_CAP
    return StreamSettings(
        cap=default_cap if options.cap is None else options.cap,
        trigger_seconds=None if options.catch_up else options.trigger_seconds,
        time_limit_seconds=options.time_limit_seconds,
        watermark=options.watermark,
        close_windows=options.close_windows,
        shuffle_partitions=options.shuffle_partitions,
        source=options.source,
        state_dir=options.state_dir,
        sink=_build_sink(spark, options),
        stop_request=stop_request,
    )


def _run(spark: SparkSession, job: Job, options: argparse.Namespace) -> DataFrame:
    parameter_names = [parameter.name for parameter in _get_job_parameters(job)]
    job_kwargs = {
        name: getattr(options, name) for name in parameter_names if name != "settings"
    }
    if "settings" not in parameter_names:
        return job(spark, options.data, **job_kwargs)
    with _stop_on_signal() as stop_request:
        return job(
            spark,
            options.data,
            settings=build_stream_settings(spark, options, stop_request),
            **job_kwargs,
        )


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    """Yield an event that is set on Ctrl-C or a scheduler's SIGTERM, so the query can shut down gracefully."""
    stop_request = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_request.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_request
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _build_sink(spark: SparkSession, options: argparse.Namespace) -> Sink | None:
    if options.console:
        return console_sink
    return (
        topic_sink(open_topic(spark, options.publish_to))
        if options.publish_to
        else None
    )


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading Spark session and data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--data",
        default=".",
        metavar="DIR",
        help="folder with the input tables (default: .)",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="a Spark setting; repeatable",
    )
    output_group = parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to print (default: 20)",
    )
    output_group.add_argument(
        "--save",
        metavar="DIR",
        help="write the whole result to this new Parquet folder",
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("stream options")
    group.add_argument(
        "--source",
        metavar="TOPIC",
        help="kafka://host:port/name or a Parquet folder of messages",
    )
    group.add_argument(
        "--state-dir",
        metavar="DIR",
        help="keep position, state and output here, and resume from it",
    )
    group.add_argument(
        "--cap",
        type=int,
        help=f"most messages per micro-batch (default: {DEFAULT_CAP})",
    )
    trigger_group = group.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--trigger-seconds",
        type=float,
        default=DEFAULT_TRIGGER_SECONDS,
        help="default: %(default)s",
    )
    trigger_group.add_argument(
        "--catch-up",
        action="store_true",
        help="read what is waiting, without pauses or default cap",
    )
    group.add_argument(
        "--time-limit-seconds", type=float, help="stop the query after this long"
    )
    group.add_argument(
        "--watermark", default=DEFAULT_WATERMARK, help="default: %(default)s"
    )
    group.add_argument(
        "--close-windows",
        action="store_true",
        help="forget windows that the watermark has passed",
    )
    group.add_argument(
        "--shuffle-partitions", type=int, help="width of shuffles and state"
    )
    sink_group = group.add_mutually_exclusive_group()
    sink_group.add_argument(
        "--console",
        action="store_true",
        help="also print each micro-batch; keeps the default cap",
    )
    sink_group.add_argument(
        "--publish-to", metavar="TOPIC", help="also send the rows as JSON messages"
    )


def _add_job_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation_types = _get_annotation_types(parameter.annotation)
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=next(
            (
                numeric_type
                for numeric_type in (int, float)
                if numeric_type in annotation_types
            ),
            str,
        ),
        nargs="+" if Sequence in annotation_types else None,
        default=parameter.default,
        help=None if parameter.default in (None, ()) else "default: %(default)s",
    )


def _get_annotation_types(annotation: object) -> set[object]:
    """Recursively collect the types in an annotation such as `Sequence[date | str] | None`."""
    return {typing.get_origin(annotation) or annotation}.union(
        *map(_get_annotation_types, typing.get_args(annotation))
    )


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value

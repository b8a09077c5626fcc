"""Command-line interface for running batch jobs on an archive and loading or streaming files."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from types import UnionType
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reshapekit.functions.csv_fields import DEFAULT_DIALECT, CsvDialect
from reshapekit.operators.file_records import extract_file_records
from reshapekit.operators.json_flatten import flatten_json
from reshapekit.plans import all_jobs, all_streams
from reshapekit.plans.people import read_priced_people
from reshapekit.session import build_session
from reshapekit.sinks.files import sink_csv, sink_csv_single, sink_json, sink_parquet
from reshapekit.sources.csv_files import scan_csv_by_header, scan_csv_descriptor
from reshapekit.sources.json_files import scan_json_inferred, scan_json_sample
from reshapekit.sources.whole_files import scan_whole_text
from reshapekit.streaming.streams import DEFAULT_INTERVAL

_OUTPUT_WRITERS = {
    "parquet": sink_parquet,
    "json": sink_json,
    "csv": sink_csv,
    "one-csv": sink_csv_single,
}
_LIST_COMMANDS = {"jobs": all_jobs, "streams": all_streams}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command in _LIST_COMMANDS:
        for name, function in sorted(_LIST_COMMANDS[args.command]().items()):
            print(f"{name:28} {_get_doc_summary(function)}")
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("reshapekit").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"reshapekit {args.command}"
    )
    try:
        if args.command == "follow":
            _follow(spark, args)
        else:
            _write_or_show(args.read(spark, args), args)
    except (AnalysisException, OSError, LookupError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a batch job on a feed archive."""
    return _call_with_settings(all_jobs()[args.job], [spark, args.input], args.set)


def _load_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load CSV files using a schema descriptor."""
    scan = scan_csv_by_header if args.by_header else scan_csv_descriptor
    dialect = CsvDialect(args.delimiter, args.date_format, args.null_token)
    return scan(spark, args.input, args.descriptor, dialect)


def _load_json(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load JSON Lines with a schema built from a sample's keys or inferred from the data."""
    if args.sample:
        return scan_json_sample(spark, args.input, args.sample)
    return scan_json_inferred(spark, args.input)


def _load_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load each message file under a directory as one record."""
    return extract_file_records(scan_whole_text(spark, args.input, args.folders))


def _extract_price(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load person records from JSON Lines and extract one USD amount from each price string."""
    return read_priced_people(spark, args.input, args.index)


def _flatten_json(spark: SparkSession, args: Arguments) -> DataFrame:
    """Flatten each document in JSON Lines files by one level."""
    return flatten_json(spark.read.text(args.input), "value")


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        _OUTPUT_WRITERS[args.format](df, args.output)
    else:
        df.show(args.rows, truncate=60)


def _follow(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update a table from new files in a landing directory."""
    stream = _call_with_settings(
        all_streams()[args.stream], [spark, args.input, args.output], args.set
    )
    stream.run(None if args.once else args.interval, args.state_partitions)


def _call_with_settings(function: Callable, positional_args: list, settings: list[str]):
    """Call a job or stream with ``NAME=VALUE`` settings. Non-string values are parsed as JSON."""
    parameters = dict(
        list(inspect.signature(function).parameters.items())[len(positional_args) :]
    )
    kwargs = {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in parameters:
            raise ValueError(
                f"There is no setting {name!r}; there are only {list(parameters)}."
            )
        kwargs[name] = _parse_setting(raw_value, parameters[name].annotation)
    for name, parameter in parameters.items():
        if parameter.default is parameter.empty and name not in kwargs:
            raise ValueError(f"Add --set {name}=VALUE.")
    return function(*positional_args, **kwargs)


def _parse_setting(raw_value: str, annotation: type):
    """Parse a setting by its annotation. Dataclasses, such as dialects, take a JSON object."""
    allowed_types = (
        get_args(annotation) if isinstance(annotation, UnionType) else [annotation]
    )
    dataclass_type = next(filter(is_dataclass, allowed_types), None)
    if str in allowed_types and not (dataclass_type and raw_value.startswith("{")):
        return raw_value
    value = json.loads(raw_value)
    try:
        return dataclass_type(**value) if dataclass_type else value
    except TypeError as error:
        raise ValueError(
            f"{raw_value} does not describe a {dataclass_type.__name__}: {error}"
        ) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reshapekit", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    commands.add_parser("jobs", help="List the jobs that run over a feed archive.")
    commands.add_parser("streams", help="List the streams that follow live deliveries.")

    def add_batch_command(
        name: str,
        handler: Callable,
        input_help: str = "a file, a folder or a glob pattern",
    ):
        command = commands.add_parser(name, help=_get_doc_summary(handler))
        command.add_argument("--input", required=True, help=input_help)
        command.add_argument(
            "--output", help="a folder for the result; without it, show a preview"
        )
        command.add_argument("--format", choices=_OUTPUT_WRITERS, default="parquet")
        command.add_argument(
            "--rows", type=int, default=20, help="the length of the preview"
        )
        command.set_defaults(read=handler)
        return command

    run = add_batch_command("run", _run, "the archive's folder")
    run.add_argument("job", choices=sorted(all_jobs()), metavar="job")
    load_csv = add_batch_command("load-csv", _load_csv)
    load_csv.add_argument("--descriptor", required=True)
    load_csv.add_argument(
        "--by-header", action="store_true", help="each file has its own header"
    )
    load_csv.add_argument("--delimiter", default=DEFAULT_DIALECT.delimiter)
    load_csv.add_argument("--date-format", default=DEFAULT_DIALECT.date_format)
    load_csv.add_argument("--null-token", default=DEFAULT_DIALECT.null_token)
    add_batch_command("load-json", _load_json).add_argument("--sample")
    load_files = add_batch_command("load-files", _load_files, "the top folder")
    load_files.add_argument(
        "--folders", default="", help="a glob pattern for folders within it"
    )
    extract_price = add_batch_command("extract-price", _extract_price)
    extract_price.add_argument(
        "--index", type=int, default=2, help="which amount, counted from 0"
    )
    add_batch_command("flatten-json", _flatten_json)

    follow = commands.add_parser("follow", help=_get_doc_summary(_follow))
    follow.add_argument("stream", choices=sorted(all_streams()), metavar="stream")
    follow.add_argument("--input", required=True, help="the folder where files land")
    follow.add_argument(
        "--output", required=True, help="the table's folder; reuse it to resume"
    )
    follow.add_argument(
        "--interval", default=DEFAULT_INTERVAL, help="how often to look for files"
    )
    follow.add_argument(
        "--once", action="store_true", help="take the waiting files and stop"
    )
    follow.add_argument(
        "--state-partitions", type=int, help="fixed by a stream's first run"
    )

    for command in (run, follow):
        command.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="set a parameter",
        )
    return parser


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]

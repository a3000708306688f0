"""Command-line interface. See ``python -m placemill --help``."""

import argparse
import inspect
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from placemill.catalog import JOBS, SERVICE_JOBS, STREAM_JOBS, TABLES
from placemill.plans.run import Run
from placemill.services.calls import Service
from placemill.services.http import Endpoint
from placemill.session import build_session
from placemill.sources.csv_files import LOSSLESS_CSV
from placemill.sources.intake import read_list_files, read_source
from placemill.sources.store import Store
from placemill.sources.tables import INPUT_TABLES, TAXONOMY
from placemill.streaming.inbox import Inbox

_INPUTS = {table.name: table for table in INPUT_TABLES}


def main(argv: list[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(map(_describe_job, sorted(JOBS))))
        return
    if args.command == "run":
        known = _options(args.job)
        if unknown := sorted(dict(args.set).keys() - known):
            parser.error(
                f"{args.job} has no option {unknown[0]}; it takes {known or 'none'}"
            )
    result = args.handler(build_session(dict(args.conf)), args)
    if result is None:
        return
    if not args.save:
        result.show(args.rows, truncate=40)
    elif args.save.endswith(".csv"):
        _serialize_nested_columns(result).write.options(**LOSSLESS_CSV).csv(args.save)
    else:
        result.write.parquet(args.save)


def _options(job_name: str) -> list[str]:
    return list(inspect.signature(JOBS[job_name]).parameters)[3:]


def _describe_job(job_name: str) -> str:
    summary = inspect.getdoc(JOBS[job_name]).splitlines()[0]
    return f"{job_name}({', '.join(_options(job_name))})\n    {summary}"


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = {name: _parse_json_or_text(value) for name, value in args.set}
    return JOBS[args.job](spark, args.data, args.out, **options)


def _read_output_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return Store(spark, args.out).read(TABLES[args.table], args.route)


def _run_service_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job, *other_methods, last_method = SERVICE_JOBS[args.service]
    # The URL and secret headers apply only to the job's last service; no other receives them.
    endpoint = Endpoint(args.url, dict(args.secret_header), model=args.model)
    senders = [
        *(getattr(Endpoint("", {}), name) for name in other_methods),
        getattr(endpoint, last_method),
    ]
    settings = (
        args.calls_per_second,
        args.workers,
        args.attempts,
        args.retry_pause,
        args.slice_rows,
    )
    options = {name: _parse_json_or_text(value) for name, value in args.set}
    services = (Service(send, *settings) for send in senders)
    return job(Run(spark, args.data, args.out), *services, **options)


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    trigger = {"processingTime": args.every} if args.every else {}
    inbox = Inbox(spark, args.inbox, args.max_bytes_per_batch)
    STREAM_JOBS[args.job].start(
        Run(spark, args.data, args.out), inbox, **trigger
    ).awaitTermination()


def _import_table(spark: SparkSession, args: argparse.Namespace) -> None:
    table = _INPUTS[args.table]
    source_df = read_source(spark, args.file, table, args.require)
    source_df.write.parquet(f"{args.data}/{table.file_name}")


def _import_lists(spark: SparkSession, args: argparse.Namespace) -> None:
    read_list_files(spark, dict(args.files)).write.parquet(
        f"{args.data}/{TAXONOMY.file_name}"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="placemill", description="Business directory jobs on Spark"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show all jobs and reports with their options")
    key_value_kwargs = {"type": _parse_key_value, "action": "append", "default": []}

    def add_command(name: str, handler, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(handler=handler)
        subparser.add_argument(
            "--conf", metavar="KEY=VALUE", help="a Spark setting", **key_value_kwargs
        )
        return subparser

    run_parser = add_command("run", _run_job, "run a job or report")
    run_parser.add_argument("job", choices=sorted(JOBS), metavar="job")
    run_parser.add_argument(
        "--out", help="output folder; the same one again resumes the job"
    )
    run_parser.add_argument(
        "--set",
        metavar="OPTION=VALUE",
        help="a job option, as JSON or text",
        **key_value_kwargs,
    )

    show_parser = add_command(
        "show", _read_output_table, "show or export a table of an output folder"
    )
    show_parser.add_argument("table", choices=sorted(TABLES), metavar="table")
    show_parser.add_argument(
        "--route", help="one route of the table, such as success or failed"
    )

    call_parser = add_command(
        "call", _run_service_job, "call an outside service for the pending work"
    )
    call_parser.add_argument("service", choices=SERVICE_JOBS)
    call_parser.add_argument(
        "--set",
        metavar="OPTION=VALUE",
        help="such as sort_by=newest",
        **key_value_kwargs,
    )
    call_parser.add_argument(
        "--attempts", type=int, help="by default 10 for feed pages, else 3"
    )
    call_parser.add_argument("--retry-pause", type=float, default=Service.retry_pause)
    call_parser.add_argument("--slice-rows", type=int, default=Service.slice_rows)
    call_parser.add_argument(
        "--url", default="", help="the service's address; pages bring their own"
    )
    call_parser.add_argument(
        "--secret-header", metavar="HEADER=VARIABLE", **key_value_kwargs
    )
    call_parser.add_argument("--model", help="the language model to ask for")
    call_parser.add_argument(
        "--calls-per-second", type=float, default=Service.calls_per_second
    )
    call_parser.add_argument("--workers", type=int, default=Service.workers)

    follow_parser = add_command(
        "follow", _follow, "run a streaming job on the files that arrive in an inbox"
    )
    follow_parser.add_argument("job", choices=STREAM_JOBS)
    follow_parser.add_argument(
        "--inbox", required=True, help="folder with subfolders <table>.parquet"
    )
    follow_parser.add_argument(
        "--every", help="such as '5 minutes'; without it, stop once caught up"
    )
    follow_parser.add_argument("--max-bytes-per-batch", type=int)

    for subparser in (show_parser, call_parser, follow_parser):
        subparser.add_argument("--out", required=True, help="output folder")
    for subparser in (run_parser, show_parser, call_parser):
        subparser.add_argument(
            "--save", help="write the result to this new .parquet or .csv folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to show without --save"
        )

    import_parser = add_command(
        "import", _import_table, "make an input table from a CSV or Parquet file"
    )
    import_parser.add_argument("table", choices=_INPUTS)
    import_parser.add_argument("file")
    import_parser.add_argument(
        "--require", nargs="+", default=[], help="columns that the file must have"
    )

    lists_parser = add_command(
        "import-lists", _import_lists, "make the taxonomy from one CSV file per list"
    )
    lists_parser.add_argument(
        "files", nargs="+", type=_parse_key_value, metavar="LIST=FILE"
    )

    for subparser in (
        run_parser,
        call_parser,
        follow_parser,
        import_parser,
        lists_parser,
    ):
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
    return parser


def _serialize_nested_columns(rows: DataFrame) -> DataFrame:
    """Serialize array, map and struct columns to JSON, since CSV does not support them."""
    nested_cols = [
        name
        for name, dtype in rows.dtypes
        if dtype.startswith(("array", "map", "struct"))
    ]
    return rows.withColumns({name: to_json(name) for name in nested_cols})


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_json_or_text(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return text

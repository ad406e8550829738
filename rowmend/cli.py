"""The command line: one sub-command per job, each taking its inputs and outputs as URIs."""

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rowmend.functions.mojibake import DEFAULT_RULES, UNSHADOWED_RULES
from rowmend.jobs import (
    books,
    landing,
    quarantine,
    ratings,
    raw_files,
    refresh,
    transfer,
    trips,
    users,
    warehouse,
)
from rowmend.jobs.result import log
from rowmend.plans.books import validate_books
from rowmend.plans.trips import MIN_FARE, validate_trips
from rowmend.queries import all_queries
from rowmend.session import build_session
from rowmend.sources.csv_input import Layout
from rowmend.sources.files import read_parquet, write_parquet
from rowmend.sources.scratch import released_scratch
from rowmend.sources.storage import (
    require_disjoint_paths,
    storage_access,
    storage_options,
)
from rowmend.sources.tables import DATASETS, SCHEMAS, Dataset
from rowmend.steps import StepFailed
from rowmend.streaming.books import append_clean_books, monitor_quality
from rowmend.streaming.deliveries import ingest_files
from rowmend.streaming.ratings import keep_book_scores
from rowmend.streaming.runner import read_parquet_stream
from rowmend.streaming.trips import keep_hourly_totals
from rowmend.streaming.users import upsert_users

Command = Callable[[SparkSession, Namespace], None]

_RULE_SETS = {"default": DEFAULT_RULES, "unshadowed": UNSHADOWED_RULES}
_VALIDATORS = {"books": validate_books, "trips": validate_trips}
# Per stream: the table whose schema its input has, its job, and whether that takes a base table.
_STREAMS = {
    "ingest": ("landed_files", ingest_files, False),
    "books": ("book_updates", append_clean_books, False),
    "quality": ("book_updates", monitor_quality, False),
    "users": ("user_updates", upsert_users, True),
    "trips": ("taxi_trips", keep_hourly_totals, False),
    "ratings": ("raw_ratings", keep_book_scores, True),
}


def _books(spark: SparkSession, args: Namespace) -> None:
    """Profile and clean the catalogue CSV, and export it as CSV."""
    books.export_clean_books(
        spark,
        args.input,
        args.output,
        plain=args.plain,
        strict=args.strict,
        realign=args.realign,
        rules=_RULE_SETS[args.rules],
        layout=args.layout,
        fused_uri=args.fused,
    )


def _users(spark: SparkSession, args: Namespace) -> None:
    """Measure and clean the reader CSV, and export it as CSV."""
    users.export_clean_users(
        spark, args.input, args.output, args.strict, True, args.layout, args.quarantine
    )


def _ratings(spark: SparkSession, args: Namespace) -> None:
    """Validate the ratings CSV, and export one rating per reader and book as CSV."""
    ratings.export_clean_ratings(
        spark, args.input, args.output, args.quarantine, args.layout
    )


def _trips_sample(spark: SparkSession, args: Namespace) -> None:
    """Export a few trips above a fare, with their pickup month, as one CSV file."""
    trips.export_sample(
        spark, args.input, args.output, args.min_fare, args.rows, args.order_by
    )


def _trips_top_fares(spark: SparkSession, args: Namespace) -> None:
    """Export the trips with the highest fares as one Parquet file."""
    trips.export_top_fares(
        spark, args.input, args.output, args.min_fare, args.rows
    ).show(args.rows)


def _trips_by_month(spark: SparkSession, args: Namespace) -> None:
    """Export all trips above a fare as Parquet, one folder per pickup month."""
    trips.export_by_month(spark, args.input, args.output, args.min_fare)


def _trips_load(spark: SparkSession, args: Namespace) -> None:
    """Add whole monthly trip files to a table that is stored by pickup month."""
    trips.load_monthly_files(_read_parquet_input(spark, args), args.output)


def _trips_conform(spark: SparkSession, args: Namespace) -> None:
    """Load Parquet trip files whose column names, types and order differ into one table."""
    trips.load_mixed_files(spark, args.inputs, args.output)


def _warehouse(spark: SparkSession, args: Namespace) -> None:
    """Clean books, readers and ratings, and merge them into a star of three tables with lasting keys."""
    require_disjoint_paths(spark, args.root, args.books, args.users, args.ratings)
    sources = [
        _read_typed_input(spark, DATASETS[name], getattr(args, name))
        for name in ("books", "users", "ratings")
    ]
    warehouse.load_warehouse(*sources, args.root)


def _book_reports(spark: SparkSession, args: Namespace) -> None:
    """Write the recent books and the books per author as two CSV reports."""
    books.write_reports(_read_input(spark, args), args.output, args.after_year)


def _books_dedupe(spark: SparkSession, args: Namespace) -> None:
    """Export the best catalogue row of each ISBN as Parquet."""
    books.export_deduplicated(_read_input(spark, args), args.output)


def _books_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of catalogue updates into a stored catalogue, which --base fills the first time."""
    require_disjoint_paths(spark, args.base, args.output)
    catalogue = books.get_or_create_catalogue_table(
        landing.read_source(spark, args.base), args.output
    )
    books.merge_updates(catalogue, _read_parquet_input(spark, args))


def _audit_files(spark: SparkSession, args: Namespace) -> None:
    """Check landed CSV files for repeats and for short and long records, which are quarantined."""
    require_disjoint_paths(spark, args.input, args.output, args.quarantine)
    write_parquet(
        quarantine.audit_landed_files(read_parquet(spark, args.input), args.quarantine),
        args.output,
    )


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Split books or trips into accepted and quarantined rows."""
    quarantine.write_validated(
        _VALIDATORS[args.dataset](_read_input(spark, args)), args.output, args.strict
    )


def _convert(spark: SparkSession, args: Namespace) -> None:
    """Rewrite backslash-escaped CSV in the fully quoted dialect."""
    landing.convert_to_quoted(spark, args.input, args.output)


def _copy(spark: SparkSession, args: Namespace) -> None:
    """Copy a Parquet or CSV table to another place or store as Parquet, and verify the copy."""
    transfer.copy_table(spark, args.input, args.output, args.infer_types)


def _land(spark: SparkSession, args: Namespace) -> None:
    """Copy tables into the raw zone as CSV, values unchanged."""
    for name, uri in landing.land_tables(
        spark, dict(args.tables), args.root, args.strict_quotes
    ).items():
        log.info("landed %s at %s", name, uri)


def _land_files(spark: SparkSession, args: Namespace) -> None:
    """Store delivered files in the raw zone byte for byte, and show their sizes and digests."""
    read = raw_files.read_deliveries if args.from_files else read_parquet
    raw_files.land_files(read(spark, args.input), args.root, args.keyfile).show(
        truncate=False
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Land tables, then rebuild the cleaned ones from the raw zone."""
    refresh.refresh_dataset(
        spark, dict(args.tables), args.root, args.jobs, args.profile, args.strict_quotes
    ).show()


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a stored table current from Parquet files that arrive in a folder."""
    table, build, takes_base = _STREAMS[args.name]
    if takes_base != bool(args.base):
        raise ValueError(
            f"the {args.name} stream {'needs' if takes_base else 'does not take'} --base"
        )
    require_disjoint_paths(spark, args.input, args.output)
    base = [read_parquet(spark, args.base)] if takes_base else []
    job = build(
        read_parquet_stream(spark, args.input, SCHEMAS[table], args.max_files),
        *base,
        args.output,
    )
    job.start(args.interval).awaitTermination()
    job.read().show()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of raw tables, and show or store its result."""
    if args.output:
        require_disjoint_paths(spark, args.data, args.output)
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        write_parquet(result, args.output)
    else:
        result.show(args.rows, truncate=60)


def _read_input(spark: SparkSession, args: Namespace) -> DataFrame:
    require_disjoint_paths(spark, args.input, args.output)
    return landing.read_source(spark, args.input)


def _read_typed_input(spark: SparkSession, dataset: Dataset, uri: str) -> DataFrame:
    table = landing.read_source(spark, uri)
    return table.select(
        *[table[name].try_cast(data_type) for name, _, data_type in dataset.fields]
    )


def _read_parquet_input(spark: SparkSession, args: Namespace) -> DataFrame:
    require_disjoint_paths(spark, args.input, args.output)
    return read_parquet(spark, args.input)


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not name or not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    common.add_argument(
        "--keyfile", help="service-account key for gs:// URIs, readable on every node"
    )
    for flag, meaning in (
        ("--conf", "a Spark setting"),
        ("--storage-option", "a Hadoop storage setting"),
    ):
        common.add_argument(
            flag,
            type=_pair,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help=meaning,
        )

    parser = argparse.ArgumentParser(
        prog="rowmend", description="Profile, repair and export messy tables."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the named queries.")

    def command(run: Command, *uris: str) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name, parents=[common], help=run.__doc__, description=run.__doc__
        )
        for uri in uris:
            sub.add_argument(f"--{uri}", required=True, metavar="URI")
        sub.set_defaults(run=run)
        return sub

    clean_books = command(_books, "input", "output")
    clean_users = command(_users, "input", "output")
    for sub in (
        clean_books,
        clean_users,
        command(_ratings, "input", "output", "quarantine"),
    ):
        meaning = "any files; landed ones, of a moderate size and with LF; or lines, if no field holds a line break"
        sub.add_argument(
            "--layout",
            type=Layout,
            choices=list(Layout),
            default=Layout.ANY,
            help=meaning,
        )
    clean_users.add_argument(
        "--quarantine", metavar="URI", help="where to keep records that do not parse"
    )
    clean_books.add_argument(
        "--fused", metavar="URI", help="also write all rows with a fused title here"
    )
    clean_books.add_argument(
        "--plain", action="store_true", help="quote fields only where needed"
    )
    clean_books.add_argument(
        "--realign", action="store_true", help="also put the cover addresses back"
    )
    clean_books.add_argument(
        "--rules",
        choices=_RULE_SETS,
        default="default",
        help="order of the encoding rules",
    )

    sample = command(_trips_sample, "input", "output")
    top = command(_trips_top_fares, "input", "output")
    for sub in (sample, top, command(_trips_by_month, "input", "output")):
        sub.add_argument(
            "--min-fare", type=float, default=MIN_FARE, help="keep fares above this"
        )
    sample.add_argument(
        "--order-by",
        nargs="+",
        metavar="COLUMN",
        help="take the first rows in this order",
    )
    command(_trips_load, "input", "output")
    command(_trips_conform, "output").add_argument(
        "inputs", nargs="+", metavar="URI", help="a delivery"
    )
    command(_warehouse, "books", "users", "ratings", "root")
    meaning = "the input is the files themselves, not a Parquet table of their bodies"
    command(_land_files, "input", "root").add_argument(
        "--from-files", action="store_true", help=meaning
    )
    command(_book_reports, "input", "output").add_argument(
        "--after-year", type=int, default=2000
    )
    command(_books_dedupe, "input", "output")
    command(_books_merge, "base", "input", "output")
    command(_audit_files, "input", "output", "quarantine")
    command(_convert, "input", "output")
    meaning = "give each CSV column the narrowest type that holds all its values"
    command(_copy, "input", "output").add_argument(
        "--infer-types", action="store_true", help=meaning
    )

    validate = command(_validate, "input", "output")
    validate.add_argument("dataset", choices=_VALIDATORS)
    for sub in (clean_books, clean_users, validate):
        sub.add_argument(
            "--strict",
            action="store_true",
            help="fail on a bad row instead of carrying on",
        )

    table = {
        "dest": "tables",
        "type": _pair,
        "action": "append",
        "default": [],
        "metavar": "NAME=URI",
    }
    land = command(_land, "root")
    flow = command(_refresh, "root")
    for sub in (land, flow):
        meaning = "fail on a quote without a partner in a CSV file; without, such a quote is data"
        sub.add_argument(
            "--strict-quotes",
            action=argparse.BooleanOptionalAction,
            default=True,
            help=meaning,
        )
    land.add_argument("--table", required=True, help="a table to land", **table)
    flow.add_argument("--table", help="a table to land first", **table)
    flow.add_argument(
        "--jobs", nargs="*", choices=refresh.JOBS, default=refresh.DEFAULT_JOBS
    )
    flow.add_argument(
        "--profile", action="store_true", help="also report previews and distinct ISBNs"
    )

    stream = command(_stream, "input", "output")
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--base", metavar="URI", help="the raw readers (users) or catalogue (ratings)"
    )
    stream.add_argument(
        "--interval", help='keep running at this pace, such as "1 minute"'
    )
    stream.add_argument("--max-files", type=int, help="files per batch")

    query = command(_query, "data")
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="see `rowmend list`"
    )
    query.add_argument(
        "--output", metavar="URI", help="write the whole result here as Parquet"
    )
    for sub in (sample, top, query):
        sub.add_argument(
            "--rows", type=int, default=10, help="how many rows to export or show"
        )
    return parser


def build_spark_conf(args: Namespace) -> dict[str, str]:
    """The Spark settings that the URIs, key file and options of a command call for."""
    names = (
        "input",
        "output",
        "quarantine",
        "fused",
        "root",
        "base",
        "data",
        "books",
        "users",
        "ratings",
    )
    uris = [getattr(args, name, None) for name in names] + getattr(args, "inputs", [])
    uris += [uri for _, uri in (*getattr(args, "tables", ()), *args.conf)]
    settings: dict[str, str] = {}
    for uri in filter(None, uris):
        settings |= storage_options(uri, args.keyfile, dict(args.storage_option))
    return settings | dict(args.conf)


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """The parsed command line; exits with a usage message if it is wrong."""
    return _build_parser().parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = parse_arguments(argv)
    if args.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:28} {inspect.getdoc(query)}")
        return 0

    logging.basicConfig(stream=sys.stdout, format="%(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = build_session(
            f"rowmend {args.command}", args.master, build_spark_conf(args)
        )
        with storage_access(
            spark, "", extra=dict(args.storage_option)
        ), released_scratch(spark):
            args.run(spark, args)
    except (AnalysisException, StepFailed, ValueError) as error:
        cause = f": {error.__cause__}" if error.__cause__ else ""
        print(f"rowmend {args.command}: {error}{cause}", file=sys.stderr)
        return 1
    return 0

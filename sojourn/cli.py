"""Run the tourism jobs, streams and queries on Spark."""

import argparse
import datetime
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from sojourn.operators.quality import profile_table
from sojourn.plans import catalog
from sojourn.plans.refresh import jobs as refresh
from sojourn.plans.runs import Run
from sojourn.session import create_session
from sojourn.sources import csv_files, files
from sojourn.sources.tables import Table
from sojourn.streaming import jobs as streams

log = logging.getLogger(__name__)

STREAMS = {
    "reservations": streams.stream_reservations,
    "booking_summaries": streams.stream_booking_summaries,
    "current_bookings": streams.stream_current_bookings,
    "reservation_months": streams.stream_reservation_months,
    "review_sentiment": streams.stream_review_sentiment,
    "deliveries_weather": streams.stream_deliveries_weather,
    "landing_monitor": streams.stream_landing_monitor,
}


def _parse_timestamp(text: str) -> datetime.datetime:
    timestamp = datetime.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=datetime.UTC)


# Job and query parameters with these names are exposed as command-line options.
_OPTIONS = {
    "as_of": {
        "type": datetime.date.fromisoformat,
        "help": "use the bookings made by this day",
    },
    "cut": {
        "type": _parse_timestamp,
        "help": "where the second load starts, in UTC unless stated",
    },
    "first_day": {"type": datetime.date.fromisoformat, "help": "earliest travel date"},
    "fitted_at": {"type": _parse_timestamp, "help": "fit on what had landed by then"},
    "k": {"type": int, "help": "number of segments"},
    "last_day": {"type": datetime.date.fromisoformat, "help": "latest travel date"},
    "late_after_days": {
        "type": int,
        "help": "days from booking to landing that are not late",
    },
    "linear": {"action": "store_true", "help": "fit a straight trend"},
    "min_months": {"type": int, "help": "shortest history that is forecast"},
    "min_reviews": {"type": int, "help": "fewest reviews that must use a word"},
    "min_shift": {"type": float, "help": "smallest shift of the mean rating, in stars"},
    "moment": {
        "type": _parse_timestamp,
        "help": "the moment at which to read the books",
    },
    "n_loads": {"type": int, "help": "number of successive loads"},
    "periods": {"type": int, "help": "months to forecast"},
    "repeatable": {
        "action": "store_true",
        "help": "fit the same segments on any cluster",
    },
    "rows": {"type": int, "help": "number of rows to make"},
    "scorer": {
        "type": pkgutil.resolve_name,
        "help": "module:function from text to polarity",
    },
    "seed": {"type": int, "help": "seed of the draws"},
    "single_file": {"action": "store_true", "help": "write one file, from one task"},
    "through": {"type": datetime.date.fromisoformat, "help": "leave out later months"},
    "top": {"type": int, "help": "suggestions per client"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sojourn").setLevel(logging.INFO)
    return options.handler(spark or create_session(), options) or 0


def _build_parser() -> argparse.ArgumentParser:
    run_parser = argparse.ArgumentParser(add_help=False)
    run_parser.add_argument(
        "--landing", required=True, help="folder of the landed feeds"
    )
    run_parser.add_argument(
        "--curated", required=True, help="folder of the published tables"
    )
    run_parser.add_argument(
        "--run-id", default="", help="label of this run; repeat it to resume"
    )

    stream_parser = argparse.ArgumentParser(add_help=False, parents=[run_parser])
    stream_parser.add_argument(
        "--every", help="keep running and look for files this often: '5 minutes'"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="most files in one batch"
    )

    query_parser = argparse.ArgumentParser(add_help=False)
    query_parser.add_argument(
        "--data", required=True, help="a landing folder or a curated folder"
    )
    query_parser.add_argument(
        "--output", help="new folder for the whole result; otherwise it is shown"
    )
    query_parser.add_argument(
        "--csv", action="store_true", help="write CSV and not Parquet"
    )

    parser = argparse.ArgumentParser(prog="sojourn", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    pipeline_commands = {
        "refresh": refresh.refresh_curated,
        "rebuild": refresh.rebuild_all_outputs,
    }
    _add_subcommands(subparsers, pipeline_commands, run_parser, _run_outputs)
    for name, functions, parent, handler in (
        ("job", catalog.JOBS, run_parser, _run_job),
        ("stream", STREAMS, stream_parser, _run_stream),
        ("query", catalog.QUERIES, query_parser, _run_query),
    ):
        group_parser = subparsers.add_parser(name, help=_get_help_summary(handler))
        group_subparsers = group_parser.add_subparsers(required=True, metavar="NAME")
        _add_subcommands(group_subparsers, functions, parent, handler)

    profile_parser = subparsers.add_parser("profile", help=_get_help_summary(_profile))
    profile_parser.add_argument(
        "path", help="a published or Parquet table, or CSV files with --csv"
    )
    profile_parser.add_argument("--csv", nargs="?", const=",", metavar="SEPARATOR")
    profile_parser.set_defaults(handler=_profile)

    tables_parser = subparsers.add_parser(
        "tables", help=_get_help_summary(_list_tables)
    )
    tables_parser.add_argument(
        "--curated", required=True, help="folder of the published tables"
    )
    tables_parser.add_argument(
        "--superseded", action="store_true", help="list what may be expired"
    )
    tables_parser.set_defaults(handler=_list_tables)

    compact_parser = subparsers.add_parser("compact", help=_get_help_summary(_compact))
    compact_parser.add_argument("table", help="name of the table")
    compact_parser.add_argument(
        "--curated", required=True, help="folder of the published tables"
    )
    compact_parser.set_defaults(handler=_compact)
    return parser


def _add_subcommands(
    subparsers,
    functions: Mapping[str, Callable],
    parent: argparse.ArgumentParser,
    handler: Callable,
) -> None:
    for name, function in functions.items():
        command_parser = subparsers.add_parser(
            name,
            parents=[parent],
            help=_get_help_summary(function),
            description=inspect.getdoc(function),
        )
        for parameter in inspect.signature(function).parameters:
            if parameter in _OPTIONS:
                flag = "--" + parameter.replace("_", "-")
                command_parser.add_argument(
                    flag, default=argparse.SUPPRESS, **_OPTIONS[parameter]
                )
        command_parser.set_defaults(handler=handler, function=function)


def _get_help_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "").replace("%", "%%")


def _call_with_options(options: argparse.Namespace, *args):
    kwargs = {name: value for name, value in vars(options).items() if name in _OPTIONS}
    return options.function(*args, **kwargs)


def _create_run(spark: SparkSession, options: argparse.Namespace) -> Run:
    return Run(spark, options.landing, options.curated, options.run_id)


def _run_outputs(spark: SparkSession, options: argparse.Namespace) -> int:
    try:
        outcomes, exit_code = (
            _call_with_options(options, _create_run(spark, options)),
            0,
        )
    except refresh.IncompleteRunError as error:
        log.error("%s", error)
        outcomes, exit_code = error.outcomes, 1
    for name, outcome in outcomes.items():
        print(f"{name}: {outcome.status}")
        if outcome.published:
            outcome.published.show()
    return exit_code


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build or update one table."""
    _call_with_options(options, _create_run(spark, options)).show()


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest new files from the landing zone."""
    trigger_config = streams.TriggerConfig(options.every, options.files_per_batch)
    _call_with_options(
        options, _create_run(spark, options), trigger_config
    ).awaitTermination()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query without modifying any published table."""
    result_df = _call_with_options(options, spark, options.data)
    if options.output is None:
        result_df.show(truncate=80)
    elif options.csv:
        result_df.write.options(**csv_files.WRITE_OPTIONS).csv(options.output)
    else:
        result_df.write.parquet(options.output)


def _profile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show a table's schema, size and five untruncated sample rows."""
    parent_dir, _, name = options.path.rstrip("/").rpartition("/")
    table = Run(spark, landing="", curated=parent_dir or ".").table(name)
    if table.is_published():
        df = table.read()
    elif options.csv:
        df = csv_files.read_inferred(spark, options.path, options.csv)
    else:
        df = spark.read.parquet(options.path)
    profile_table(df).show(len(df.columns), truncate=False)
    df.show(5, truncate=False)


def _list_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the current data directories of each published table."""
    table_dirs = files.glob_paths(spark, f"{options.curated}/{{[!_]*,_writes/*}}")
    for name in sorted({path.rpartition("/")[2] for path in table_dirs}):
        table = Table(spark, options.curated, name)
        for write in table.superseded() if options.superseded else table.writes():
            print(f"{name}/{write.name}\t{write.path}")


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact an incrementally loaded table into a single directory."""
    Run(spark, landing="", curated=options.curated).table(options.table).compact()

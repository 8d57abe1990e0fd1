"""Command-line interface. Run ``python -m kithrank <command>``, or pass the same arguments via ``spark-submit``."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from kithrank import schemas
from kithrank.plans import build, database, end_to_end, load, merge, recommendations
from kithrank.plans.deletions import ServingStore
from kithrank.queries import AREAS, all_queries, get_area_queries
from kithrank.session import build_session
from kithrank.sources import catalog, text_files
from kithrank.sources.jdbc import Database

Arguments = argparse.Namespace

_OPTIONS = {
    "--tweets": {"help": "JSON-lines file, folder or glob of raw tweets"},
    "--stop-list": {"help": "text file of hashtags not to count, one per line"},
    "--export": {"help": "folder of the four tab-separated tables"},
    "--database": {"help": "catalog database of the published tables"},
    "--requests": {"help": "Parquet table of requests"},
    "--store": {"help": "folder of the tables that batches are merged into"},
    "--batch-id": {"help": "name of this batch; give the same one when starting again"},
    "--url": {"help": "JDBC address of the database"},
    "--user": {"help": "user name for the database"},
    "--password-env": {
        "metavar": "NAME",
        "help": "environment variable that holds the user's password",
    },
    "--notices": {"help": "JSON-lines file, folder or glob of notices"},
    "--connections": {
        "type": int,
        "default": 8,
        "help": "how many connections the database can bear",
    },
    "--data": {"help": "folder of the Parquet input tables"},
    "--id-mode": {
        "choices": ("exact", "float"),
        "default": "exact",
        "help": "how IDs are read",
    },
    "--time-order": {
        "choices": ("raw", "parsed"),
        "default": "raw",
        "help": "how created_at is compared",
    },
    "--responses": {
        "action": "store_true",
        "help": "return plain-text responses instead of ranked rows",
    },
    "--output": {
        "help": "new folder for the result as Parquet; without it, the first rows are shown"
    },
    "--name": {
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "a name from the list command",
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if ``spark`` is not provided."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        _print_queries()
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("kithrank").setLevel(logging.INFO)
    result = arguments.run(spark or build_session(), arguments)
    if result is not None and arguments.output:
        result.write.parquet(arguments.output)
    elif result is not None:
        result.show(truncate=60)


def _build(spark: SparkSession, arguments: Arguments) -> None:
    """Build the four serving tables from raw tweets and export them as TSV files."""
    build.build_serving_files(
        spark,
        arguments.tweets,
        arguments.export,
        arguments.stop_list,
        arguments.id_mode,
        arguments.time_order,
    )


def _load(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Publish serving files as catalog tables and report their row counts."""
    return load.load_serving_tables(spark, arguments.export, arguments.database)


def _load_jdbc(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Load serving files into a relational database and audit the loaded data."""
    return database.bulk_load(
        text_files.read_export(spark, arguments.export),
        _database_from_args(arguments),
        arguments.batch_id,
    )


def _recommend(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Generate recommendations from published tables, serving files, merged tables or a relational database."""
    if arguments.database:
        tables = catalog.read_tables(spark, arguments.database)
    elif arguments.url:
        tables = database.tables_for(
            _read_requests(spark, arguments), _database_from_args(arguments)
        )
    elif arguments.export:
        tables = text_files.read_export(spark, arguments.export)
    else:
        tables = merge.read_tables(spark, arguments.store)
    handler = (
        recommendations.answer_requests
        if arguments.responses
        else recommendations.recommend
    )
    return handler(_read_requests(spark, arguments), tables)


def _run(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run the build, load and recommend steps end to end."""
    locations = (
        arguments.tweets,
        arguments.stop_list,
        arguments.export,
        arguments.database,
    )
    modes = arguments.id_mode, arguments.time_order
    return end_to_end.raw_tweets_to_recommendations(
        _read_requests(spark, arguments), *locations, *modes
    )


def _refresh(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Rebuild the published tables from raw tweets and report what changed."""
    return load.refresh_serving_tables(
        spark,
        lambda: _build_serving_tables(spark, arguments),
        arguments.database,
        arguments.batch_id,
    )


def _merge(spark: SparkSession, arguments: Arguments) -> None:
    """Merge a batch of raw tweets into stored tables, exactly once. A new store starts from the export, if given."""
    if arguments.export:
        merge.initialize_tables(
            text_files.read_export(spark, arguments.export), arguments.store
        )
    stop = text_files.read_stop_hashtags(spark, arguments.stop_list)
    merge.merge_tables(
        _build_serving_tables(spark, arguments),
        stop,
        arguments.store,
        arguments.batch_id,
    )


def _delete(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Remove deleted tweets from stored tables. A new store is first built from the raw tweets, if given."""
    store = ServingStore(spark, arguments.store)
    stop = text_files.read_stop_hashtags(spark, arguments.stop_list)
    if arguments.tweets:
        store.build(
            text_files.read_tweets(spark, arguments.tweets), stop, arguments.time_order
        )
    notices = text_files.read_lines(spark, arguments.notices)
    return store.apply_delete_notices(
        notices, stop, arguments.batch_id, arguments.time_order
    )


def _erase(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Erase closed accounts from stored tables and return an audit record for each."""
    notices = text_files.read_lines(spark, arguments.notices)
    return ServingStore(spark, arguments.store).erase_closed_accounts(
        notices, arguments.batch_id
    )


def _query(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a predefined query by name."""
    return all_queries()[arguments.name](spark, arguments.data)


class _Command(NamedTuple):
    run: Callable[[SparkSession, Arguments], DataFrame | None]
    required: Sequence[str]
    optional: Sequence[str] = ("--output",)
    one_of: Sequence[str] = ()


_RAW_INPUT_OPTIONS = ("--tweets", "--stop-list")
_MODE_OPTIONS = ("--id-mode", "--time-order")
_CONNECTION_OPTIONS = ("--user", "--password-env", "--connections")
_NOTICE_OPTIONS = ("--notices", "--store", "--batch-id")
_COMMANDS = {
    "build": _Command(
        _build, [*_RAW_INPUT_OPTIONS, "--export"], optional=_MODE_OPTIONS
    ),
    "load": _Command(_load, ["--export", "--database"]),
    "load-jdbc": _Command(
        _load_jdbc,
        ["--export", "--url"],
        optional=[*_CONNECTION_OPTIONS, "--batch-id", "--output"],
    ),
    "recommend": _Command(
        _recommend,
        ["--requests"],
        optional=["--responses", *_CONNECTION_OPTIONS, "--output"],
        one_of=["--database", "--export", "--store", "--url"],
    ),
    "run": _Command(
        _run,
        [*_RAW_INPUT_OPTIONS, "--export", "--database", "--requests"],
        optional=[*_MODE_OPTIONS, "--output"],
    ),
    "refresh": _Command(
        _refresh,
        [*_RAW_INPUT_OPTIONS, "--database", "--batch-id"],
        optional=[*_MODE_OPTIONS, "--output"],
    ),
    "merge": _Command(
        _merge,
        [*_RAW_INPUT_OPTIONS, "--store", "--batch-id"],
        optional=["--export", *_MODE_OPTIONS],
    ),
    "delete": _Command(
        _delete,
        [*_NOTICE_OPTIONS, "--stop-list"],
        optional=["--tweets", "--time-order", "--output"],
    ),
    "erase": _Command(_erase, _NOTICE_OPTIONS),
    "query": _Command(_query, ["--name", "--data"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kithrank", description="Contact recommendations from tweets, on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, command in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.run.__doc__, description=command.run.__doc__
        )
        subparser.set_defaults(run=command.run)
        for option in (*command.required, *command.optional):
            subparser.add_argument(
                option, required=option in command.required, **_OPTIONS[option]
            )
        if command.one_of:
            exclusive_group = subparser.add_mutually_exclusive_group(required=True)
            for option in command.one_of:
                exclusive_group.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def _print_queries() -> None:
    for area in AREAS:
        print(area)
        for name, query in get_area_queries(area).items():
            print(f"  {name:32}{inspect.getdoc(query)}")


def _read_requests(spark: SparkSession, arguments: Arguments) -> DataFrame:
    return spark.read.schema(schemas.REQUEST_SCHEMA).parquet(arguments.requests)


def _database_from_args(arguments: Arguments) -> Database:
    credentials = {
        "user": arguments.user,
        "password": arguments.password_env and os.environ[arguments.password_env],
    }
    return Database(
        arguments.url,
        {name: value for name, value in credentials.items() if value},
        arguments.connections,
    )


def _build_serving_tables(
    spark: SparkSession, arguments: Arguments
) -> schemas.ServingTables:
    tweets = text_files.read_tweets(spark, arguments.tweets, arguments.id_mode)
    return build.build_tables(
        tweets,
        text_files.read_stop_hashtags(spark, arguments.stop_list),
        arguments.time_order,
    )

"""Queries that write, load, publish and audit the serving tables."""

from collections.abc import Iterator
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from kithrank.analytics import audits
from kithrank.operators import exports
from kithrank.operators.parsing import parse_tweet_lines
from kithrank.plans import build, database, load, migration, recommendations
from kithrank.queries.inputs import Inputs, scratch_database
from kithrank.schemas import (
    CONTACT_TWEETS,
    CONTACTS,
    SERVING_LAYOUTS,
    USERS,
    ServingTables,
)
from kithrank.sources import catalog, jdbc, text_files
from kithrank.sources.scratch import materialize, scratch_path


def write_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four stored tables as TSV files and return the lines written."""
    path = scratch_path(spark, "export")
    text_files.write_export(Inputs(spark, data_dir).serving_tables, path)
    return _read_exported_lines(spark, path)


def read_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the part files in the four export directories as typed rows, without enforcing keys."""
    data = Inputs(spark, data_dir)
    tables = (
        text_files.read_tsv(spark, data.export_files(layout), layout)
        for layout in SERVING_LAYOUTS
    )
    return exports.union_serving_tables(ServingTables(*tables))


def build_serving_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job from JSON Lines files to four TSV directories and return the lines written."""
    data = Inputs(spark, data_dir)
    output_path = scratch_path(spark, "export")
    build.build_serving_files(
        spark, data.tweet_files(), output_path, data.stop_list_file()
    )
    return _read_exported_lines(spark, output_path)


def reconcile_legacy_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the legacy build (rounded IDs, dates compared as strings) against one with exact IDs and parsed dates."""
    data = Inputs(spark, data_dir)
    tweets = parse_tweet_lines(data.tweet_lines)
    return migration.reconcile_legacy_build(
        tweets, data.stop, scratch_path(spark, "builds")
    )


def parse_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each export line into typed columns, with its expected load outcome."""
    return exports.parse_export_lines(Inputs(spark, data_dir).export_lines)


def enforce_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the four exported tables, keeping the first line for each key."""
    return exports.union_serving_tables(
        exports.parse_export_tables(Inputs(spark, data_dir).export_lines)
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each stored table."""
    return exports.table_row_counts(Inputs(spark, data_dir).serving_tables)


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored tables to a catalog database and return the published row counts."""
    published = catalog.publish_tables(
        Inputs(spark, data_dir).serving_tables, scratch_database(spark)
    )
    return exports.table_row_counts(published)


def load_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into four typed, keyed catalog tables and return their row counts."""
    return load.load_serving_tables(
        spark, Inputs(spark, data_dir).export_lines, scratch_database(spark)
    )


def republish_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored tables, rebuild them from tweets with a simulated failure and restart, and report changes."""
    data = Inputs(spark, data_dir)
    database_name = scratch_database(spark)
    catalog.publish_tables(data.serving_tables, database_name)
    refresh_args = (
        spark,
        partial(build.build_tables, data.tweets, data.stop),
        database_name,
        "tweets",
    )
    _stop_after(2, load.refresh_steps(*refresh_args))
    return load.refresh_serving_tables(*refresh_args)


def write_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored profiles to an embedded database and read them back."""
    with jdbc.embedded_database(spark) as db:
        jdbc.write_jdbc(Inputs(spark, data_dir).users, db, USERS)
        return materialize(jdbc.read_jdbc(spark, db, USERS))


def read_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored contacts to an embedded database and read them back over multiple JDBC connections."""
    with jdbc.embedded_database(spark) as db:
        jdbc.write_jdbc(Inputs(spark, data_dir).contacts, db, CONTACTS)
        return materialize(jdbc.read_jdbc(spark, db, CONTACTS))


def database_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the four stored tables into an embedded database and audit the loaded data."""
    with jdbc.embedded_database(spark) as db:
        return materialize(
            database.bulk_load(Inputs(spark, data_dir).serving_tables, db)
        )


def database_contact_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the contacts of all requested users, with their profiles, in an embedded database."""
    data = Inputs(spark, data_dir)
    with jdbc.embedded_database(spark) as db:
        for layout in (CONTACTS, USERS):
            jdbc.write_jdbc(data.stored(layout), db, layout)
        return materialize(database.lookup_requested_contacts(data.requests, db))


def database_keyed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into an embedded database with keys and indexes, and return the loaded rows.

    The load is interrupted and restarted to simulate a failure.
    """
    tables = exports.parse_export_tables(Inputs(spark, data_dir).export_lines)
    with jdbc.embedded_database(spark) as db:
        _stop_after(3, database.keyed_load_steps(tables, db, "export", parts=2))
        database.bulk_load(tables, db, "export")
        return materialize(
            exports.union_serving_tables(database.read_tables(spark, db))
        )


def database_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rankings for all requests from the contacts, texts and profiles in an embedded database."""
    data = Inputs(spark, data_dir)
    with jdbc.embedded_database(spark) as db:
        for layout in (CONTACTS, CONTACT_TWEETS, USERS):
            jdbc.write_jdbc(data.stored(layout), db, layout)
        return recommendations.recommend(
            data.requests, database.tables_for(data.requests, db)
        )


def contacts_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes that transform the exported contacts into the stored contacts."""
    data = Inputs(spark, data_dir)
    return audits.contacts_change_feed(
        exports.parse_export_table(data.export_lines, CONTACTS), data.contacts
    )


def serving_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contact pairs that would be missing or incomplete in responses served from the stored tables."""
    return audits.serving_integrity_audit(Inputs(spark, data_dir).serving_tables)


def hashtag_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored hashtag rows whose keys would collide under a case- and accent-insensitive collation."""
    return audits.hashtag_key_collisions(Inputs(spark, data_dir).user_hashtags)


def text_load_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored values that a database's native text loader would unescape, split or truncate."""
    return audits.text_load_hazards(Inputs(spark, data_dir).serving_tables)


def stale_contact_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contacts whose display text is not their latest because dates are compared as strings."""
    return audits.stale_contact_texts(Inputs(spark, data_dir).edges)


def _read_exported_lines(spark: SparkSession, path: str) -> DataFrame:
    return exports.union_by_layout(
        lambda layout: text_files.read_lines(spark, f"{path}/{layout.name}")
    ).toDF("folder", "line")


def _stop_after(num_steps: int, job: Iterator) -> None:
    """Simulate a failure by running only the first ``num_steps`` steps of a job."""
    list(islice(job, num_steps))

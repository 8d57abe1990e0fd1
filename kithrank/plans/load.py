"""Load and refresh the published serving tables."""

from collections.abc import Callable, Iterator
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from kithrank.functions.rows import alias_columns
from kithrank.operators.exports import parse_export_tables, table_row_counts
from kithrank.schemas import (
    LONG,
    SERVING_LAYOUTS,
    STRING,
    Layout,
    ServingTables,
    struct,
)
from kithrank.sources import catalog
from kithrank.sources.batch_tables import AppendTable
from kithrank.sources.text_files import read_export

_KEY_CHANGES_SCHEMA = struct(
    tbl=STRING, rows_before=LONG, keys_added=LONG, keys_dropped=LONG
)


def load_serving_tables(
    spark: SparkSession, export: str | DataFrame, database: str
) -> DataFrame:
    """Replace the tables in ``database`` with an export and return their new row counts.

    ``export`` is a folder of TSV files or a DataFrame of their lines (see ``parse_export_table``).
    """
    tables = (
        read_export(spark, export)
        if isinstance(export, str)
        else parse_export_tables(export)
    )
    return table_row_counts(catalog.publish_tables(tables, database))


def refresh_steps(
    spark: SparkSession,
    build_fn: Callable[[], ServingTables],
    database: str,
    refresh_id: str,
) -> Iterator[str]:
    """Replace the tables in ``database`` with the output of ``build_fn``, yielding each name after promotion.

    All tables are staged before any is promoted, and a journal records each staged table and its key changes under
    ``refresh_id``. Restarting with the same ID therefore writes only the tables not yet staged, skips the build if
    all are staged, and still reports changes relative to the original tables.
    """
    journal = _open_journal(spark, database)
    cached_build = cache(build_fn)
    for layout in SERVING_LAYOUTS:
        if not journal.has_batch(batch_id := f"{refresh_id}/{layout.name}"):
            num_buckets = catalog.bucket_count(cached_build().contact_tweets)
            staged = catalog.stage_table(
                cached_build().rows(layout), database, layout, num_buckets, refresh_id
            )
            journal.append(
                _count_key_changes(
                    catalog.find_table(spark, database, layout), staged, layout
                ),
                batch_id,
            )
    for layout in SERVING_LAYOUTS:
        catalog.promote_table(spark, database, layout, refresh_id)
        yield layout.name


def refresh_serving_tables(
    spark: SparkSession,
    build_fn: Callable[[], ServingTables],
    database: str,
    refresh_id: str,
) -> DataFrame:
    """Run or resume ``refresh_steps`` and report the number of keys added and dropped per table."""
    refreshed_names = list(refresh_steps(spark, build_fn, database, refresh_id))
    journal = _open_journal(spark, database)
    changes = reduce(
        DataFrame.unionByName,
        (journal.read_batch(f"{refresh_id}/{name}") for name in refreshed_names),
    )
    report = changes.join(table_row_counts(catalog.read_tables(spark, database)), "tbl")
    return report.select(
        "tbl",
        "rows_before",
        col("cnt").alias("rows_after"),
        "keys_added",
        "keys_dropped",
    )


def _open_journal(spark: SparkSession, database: str) -> AppendTable:
    return AppendTable(
        spark,
        f"{catalog.create_database(spark, database)}/refresh-journal",
        _KEY_CHANGES_SCHEMA,
    )


def _count_key_changes(
    old_df: DataFrame | None, new_df: DataFrame, layout: Layout
) -> DataFrame:
    old_keys = (new_df.limit(0) if old_df is None else old_df).select(
        *layout.key, lit(True).alias("in_old")
    )
    joined = old_keys.join(
        new_df.select(*layout.key, lit(True).alias("in_new")), layout.key, "full"
    )
    return joined.agg(
        *alias_columns(
            tbl=lit(layout.name),
            rows_before=count("in_old"),
            keys_added=count_if(col("in_old").isNull()),
            keys_dropped=count_if(col("in_new").isNull()),
        )
    )

"""Publish and read the serving tables in a Spark catalog.

New data is always written to a new folder and registered under a staging name. Staged tables are promoted
only after all four are written, so the old ones keep serving until then. The tables are external, so a
replaced table's files remain available for in-flight queries and for rollback.
"""

import zlib

from pyspark.sql import DataFrame, SparkSession

from kithrank.schemas import SERVING_LAYOUTS, Layout, ServingTables
from kithrank.session import estimate_partitions, run_concurrently, shuffle_partitions
from kithrank.sources.files import unique_token

_BUCKET_BYTES = 256 << 20


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> str:
    """Create the database if it does not exist, and return its location."""
    location_clause = " LOCATION :location" if location else ""
    sql_args = {"database": database, "location": location}
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database){location_clause}",
        sql_args,
    )
    return spark.catalog.getDatabase(database).locationUri


def stage_table(
    rows: DataFrame, database: str, layout: Layout, buckets: int, version: str = ""
) -> DataFrame:
    """Write ``rows`` to the staging table for ``version``, and return that table.

    Bucketing by the first two key columns avoids skew from popular accounts and lets ``contacts`` join
    ``contact_tweets`` without a shuffle. Rows are sorted by key within each bucket, so a lookup by
    ``user_id`` skips most of each file.
    """
    spark = rows.sparkSession
    name = _staging_name(database, layout, version)
    bucket_columns = layout.key[:2]
    folder = f"{spark.catalog.getDatabase(database).locationUri}/{layout.name}-{unique_token()}"
    _drop_table(spark, name)
    writer = rows.repartition(buckets, *bucket_columns).write.bucketBy(
        buckets, bucket_columns
    )
    writer.sortBy(layout.key).saveAsTable(name, "parquet", path=folder)
    return spark.table(name)


def promote_table(
    spark: SparkSession, database: str, layout: Layout, version: str = ""
) -> None:
    """Rename a staged table to its published name, unless already promoted. Only catalog metadata changes."""
    name = f"{database}.{layout.name}"
    staging_name = _staging_name(database, layout, version)
    if spark.catalog.tableExists(staging_name):
        _drop_table(spark, name)
        spark.sql(
            "ALTER TABLE IDENTIFIER(:old) RENAME TO IDENTIFIER(:new)",
            {"old": staging_name, "new": name},
        )


def publish_tables(
    tables: ServingTables, database: str, buckets: int | None = None
) -> ServingTables:
    """Replace the four serving tables in ``database`` and return the published tables. Safe to rerun."""
    spark, buckets = tables.users.sparkSession, buckets or bucket_count(
        tables.contact_tweets
    )
    create_database(spark, database)
    run_concurrently(
        spark,
        lambda layout: stage_table(tables.rows(layout), database, layout, buckets),
        SERVING_LAYOUTS,
    )
    for layout in SERVING_LAYOUTS:
        promote_table(spark, database, layout)
    return read_tables(spark, database)


def read_tables(spark: SparkSession, database: str) -> ServingTables:
    """Read the four published serving tables."""
    return ServingTables(
        *(spark.table(f"{database}.{layout.name}") for layout in SERVING_LAYOUTS)
    )


def find_table(spark: SparkSession, database: str, layout: Layout) -> DataFrame | None:
    """Return a published table, or ``None`` if it does not exist."""
    name = f"{database}.{layout.name}"
    return spark.table(name) if spark.catalog.tableExists(name) else None


def bucket_count(largest_table: DataFrame) -> int:
    """Return a bucket count of one per core, or more for large tables, capped at the shuffle partition count."""
    spark = largest_table.sparkSession
    target_buckets = max(
        estimate_partitions(largest_table, _BUCKET_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    return min(target_buckets, shuffle_partitions(spark))


def _staging_name(database: str, layout: Layout, version: str) -> str:
    return f"{database}.{layout.name}__staged_{zlib.crc32(version.encode()):08x}"


def _drop_table(spark: SparkSession, name: str) -> None:
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})

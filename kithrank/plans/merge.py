"""Incrementally merge a new batch's serving tables into the stored tables, avoiding a full rebuild.

Each merge writes only the rows affected by the batch, tagged with an ``outcome``. Merges are idempotent per
``batch_id``, so it is safe to replay a batch or restart after an interruption.
"""

from collections.abc import Callable
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, nullif, struct, when

from kithrank.functions.numbers import or_zero
from kithrank.functions.text import or_empty
from kithrank.operators.hashtags import drop_stop_hashtags
from kithrank.schemas import LONG, SERVING_LAYOUTS, TEXT_SEPARATOR, ServingTables
from kithrank.session import run_concurrently
from kithrank.sources.batch_tables import (
    DELETED,
    INSERTED,
    KEPT,
    UNCHANGED,
    UPDATED,
    KeyedTable,
)

MergeFunction = Callable[[KeyedTable, DataFrame, str], None]


def initialize_tables(tables: ServingTables, path: str) -> None:
    """Write the initial contents of the four keyed tables under ``path``, which otherwise start empty."""
    spark = tables.users.sparkSession
    run_concurrently(
        spark,
        lambda table: table.initialize(tables.rows(table.layout)),
        open_tables(spark, path),
    )


def merge_tables(
    batch: ServingTables, stop: DataFrame, path: str, batch_id: str
) -> None:
    """Merge all four tables of a batch into those under ``path``."""
    merge_fns = (
        upsert_users,
        merge_contacts,
        merge_contact_tweets,
        partial(merge_user_hashtags, stop=stop),
    )
    for merge_fn, table in zip(merge_fns, open_tables(stop.sparkSession, path)):
        merge_fn(table, batch.rows(table.layout), batch_id)


def read_tables(spark: SparkSession, path: str) -> ServingTables:
    """Read the tables under ``path``, including all batches merged so far."""
    return ServingTables(*(table.read() for table in open_tables(spark, path)))


def upsert_users(table: KeyedTable, profiles: DataFrame, batch_id: str) -> None:
    """Upsert user profiles. Batch values overwrite stored values, even when they are empty."""
    is_unchanged = reduce(
        and_,
        (col(name) == or_empty(_stored_column(name)) for name in table.layout.values),
    )
    outcome = when((col("outcome") == UPDATED) & is_unchanged, UNCHANGED).otherwise(
        col("outcome")
    )
    table.upsert(
        _join_stored_values(profiles, table).withColumn("outcome", outcome), batch_id
    )


def merge_contacts(table: KeyedTable, counts: DataFrame, batch_id: str) -> None:
    """Add the batch's reply and retweet counts to the stored counts."""
    table.upsert(_add_stored_counts(counts, table), batch_id)


def merge_contact_tweets(table: KeyedTable, texts: DataFrame, batch_id: str) -> None:
    """Set each pair's display text to the batch's latest, and append the batch's texts to the pair's history."""
    stored_history = nullif(_stored_column("all_tweet_texts"), lit(""))
    history = concat_ws(TEXT_SEPARATOR, stored_history, "all_tweet_texts")
    table.upsert(
        _join_stored_values(texts, table).withColumn("all_tweet_texts", history),
        batch_id,
    )


def merge_user_hashtags(
    table: KeyedTable, counts: DataFrame, batch_id: str, stop: DataFrame
) -> None:
    """Add the batch's hashtag counts, and delete stored tags that are now on the stop list."""
    stop_listed = table.read().join(stop, "hashtag", "left_semi")
    deletions = stop_listed.withColumns({"tag_count": lit(0), "outcome": lit(DELETED)})
    table.upsert(
        _add_stored_counts(drop_stop_hashtags(counts, stop), table).unionByName(
            deletions
        ),
        batch_id,
    )


def merge_report(table: KeyedTable, batch_id: str) -> DataFrame:
    """Return every row with its outcome from the latest batch, including the rows that batch deleted.

    Rows unaffected by the batch have the outcome "kept". Null counts are reported as 0.
    """
    layout = table.layout
    changes = table.read_batch(batch_id)
    current_rows = table.read().join(
        changes.select(*layout.key, "outcome"), layout.key, "left"
    )
    count_defaults = {
        name: 0 for name in layout.values if layout.schema[name].dataType == LONG
    }
    return current_rows.fillna({"outcome": KEPT, **count_defaults}).unionByName(
        changes.filter(col("outcome") == DELETED)
    )


def open_tables(spark: SparkSession, path: str) -> list[KeyedTable]:
    """Open the four keyed tables under ``path``."""
    return [
        KeyedTable(spark, f"{path}/{layout.name}", layout) for layout in SERVING_LAYOUTS
    ]


def _stored_column(name: str) -> Column:
    return col("stored")[name]


def _join_stored_values(batch: DataFrame, table: KeyedTable) -> DataFrame:
    """Left join each key's ``stored`` values to the batch and mark each row as inserted or updated."""
    layout = table.layout
    stored = table.read().select(*layout.key, struct(*layout.values).alias("stored"))
    outcome = when(col("stored").isNull(), INSERTED).otherwise(UPDATED)
    return batch.join(stored, layout.key, "left").withColumn("outcome", outcome)


def _add_stored_counts(batch: DataFrame, table: KeyedTable) -> DataFrame:
    totals = {
        name: or_zero(name) + or_zero(_stored_column(name))
        for name in table.layout.values
    }
    return _join_stored_values(batch, table).withColumns(totals).drop("stored")

"""Remove deleted tweets and closed accounts from stored serving tables."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    when,
)

from kithrank.functions.rows import alias_columns
from kithrank.functions.times import TimeOrder
from kithrank.operators.cleaning import clean_tweets
from kithrank.operators.exports import as_line, union_by_layout
from kithrank.operators.notices import closed_accounts, deleted_tweets
from kithrank.plans.build import build_serving_tables
from kithrank.plans.merge import open_tables
from kithrank.schemas import (
    LONG,
    PAIR_KEY,
    SERVING_LAYOUTS,
    TWEET_SCHEMA,
    Layout,
    ServingTables,
    struct,
)
from kithrank.session import run_concurrently
from kithrank.sources.batch_tables import (
    DELETED,
    KEPT,
    UPDATED,
    AppendTable,
    KeyedTable,
)
from kithrank.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

RECEIPT_SCHEMA = struct(
    user_id=LONG, **{f"{layout.name}_removed": LONG for layout in SERVING_LAYOUTS}
)


class ServingStore:
    """The four keyed tables under ``path``, plus the state needed to delete tweets and accounts from them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.tables = {table.layout.name: table for table in open_tables(spark, path)}
        self.receipts = AppendTable(spark, f"{path}/receipts", RECEIPT_SCHEMA)
        self._tweets = AppendTable(spark, f"{path}/tweets", TWEET_SCHEMA)
        self._deleted = AppendTable(
            spark, f"{path}/deleted_tweets", struct(tweet_id=LONG)
        )

    def initialize(self, tables: ServingTables) -> None:
        """Write the initial contents of a new store."""
        run_concurrently(
            self.spark,
            lambda table: table.initialize(tables.rows(table.layout)),
            self.tables.values(),
        )

    def build(
        self, deliveries: DataFrame, stop: DataFrame, time_order: TimeOrder = "raw"
    ) -> None:
        """Build a new store from tweets, retaining the cleaned tweets to recompute rows after deletions."""
        self._tweets.append(clean_tweets(deliveries), "build")
        self.initialize(build_serving_tables(self._tweets.read(), stop, time_order))

    def read(self) -> ServingTables:
        return ServingTables(*(table.read() for table in self.tables.values()))

    def apply_delete_notices(
        self,
        lines: DataFrame,
        stop: DataFrame,
        batch_id: str,
        time_order: TimeOrder = "raw",
    ) -> DataFrame:
        """Update the tables to match a ``build`` without the tweets deleted by this or any earlier batch.

        Only rows derived from a deleted tweet are recomputed and written. Returns the ``tbl``, ``outcome`` and
        ``line`` of every row that existed before the batch. Reapplying notices is idempotent.
        """
        if not self._tweets.has_batch("build"):
            raise ValueError(
                "tweets can only be deleted from a store that was built from them"
            )
        self._deleted.append(deleted_tweets(lines), batch_id)
        with scratch_scope():
            tweets = self._tweets.read()
            deleted = materialize(
                tweets.join(self._deleted.read_batch(batch_id), "tweet_id", "left_semi")
            )
            # Each row depends on one author's tweets; a profile also depends on retweets of that account.
            user_ids = explode(array_compact(array("user_id", "rt_user_id"))).alias(
                "party"
            )
            related_ids = tweets.select("tweet_id", user_ids).join(
                deleted.select(user_ids).distinct(), "party", "left_semi"
            )
            related_tweets = tweets.join(related_ids, "tweet_id", "left_semi")
            remaining = related_tweets.join(
                self._deleted.read(), "tweet_id", "left_anti"
            )
            affected, rebuilt = (
                build_serving_tables(df, stop, time_order)
                for df in (deleted, materialize(remaining))
            )

            def apply_corrections(table: KeyedTable) -> None:
                table.upsert(
                    _compute_corrections(
                        table, affected.rows(table.layout), rebuilt.rows(table.layout)
                    ),
                    batch_id,
                )

            run_concurrently(self.spark, apply_corrections, self.tables.values())
        return union_by_layout(
            lambda layout: _report_outcomes(self.tables[layout.name], batch_id)
        )

    def erase_closed_accounts(self, lines: DataFrame, batch_id: str) -> DataFrame:
        """Delete every row with a closed account in an ID column, and return those accounts' erasure receipts.

        Receipts are committed before any rows are deleted, so restarts and duplicate notices do not change them. Each
        table is then rewritten, and older versions written by this instance are removed. Versions from earlier runs
        are not owned by this instance, so they are only logged; ``superseded_folders`` lists them.
        """
        closed = materialize(closed_accounts(lines))
        newly_closed = closed.join(self.receipts.read(), "user_id", "left_anti")
        user_refs = union_by_layout(
            lambda layout: _explode_user_ids(self.tables[layout.name].read(), layout)
        )
        counts = user_refs.groupBy("user_id").agg(
            *(count_if(col("tbl") == name) for name in self.tables)
        )
        self.receipts.append(
            newly_closed.join(
                counts.toDF(*RECEIPT_SCHEMA.names), "user_id", "left"
            ).fillna(0),
            batch_id,
        )
        erased_ids = self.receipts.read().select("user_id")

        def drop_erased_users(df: DataFrame, column: str) -> DataFrame:
            return df.join(erased_ids.toDF(column), column, "left_anti")

        def erase_from_table(table: KeyedTable) -> None:
            table.rewrite(
                reduce(drop_erased_users, _id_columns(table.layout), table.read())
            )

        run_concurrently(self.spark, erase_from_table, self.tables.values())
        if stale_folders := self.superseded_folders():
            log.warning(
                "erased rows remain in versions from earlier runs; remove %s",
                ", ".join(stale_folders),
            )
        return self.receipts.read().join(closed, "user_id", "left_semi")

    def superseded_folders(self) -> list[str]:
        """List the folders containing older versions of the four tables."""
        return [
            folder
            for table in self.tables.values()
            for folder in table.superseded_folders()
        ]


def _compute_corrections(
    table: KeyedTable, affected: DataFrame, rebuilt: DataFrame
) -> DataFrame:
    """Return changes to the affected rows. Rows missing from ``rebuilt`` keep their values and are marked deleted."""
    key = table.layout.key
    values = F.struct(*table.layout.values)
    new_values = col("new")
    joined = (
        table.read()
        .join(affected, key, "left_semi")
        .join(rebuilt.select(*key, values.alias("new")), key, "left")
    )
    changes = alias_columns(
        row=coalesce(new_values, values),
        outcome=when(new_values.isNull(), DELETED).otherwise(UPDATED),
    )
    return (
        joined.filter(~new_values.eqNullSafe(values))
        .select(*key, *changes)
        .select(*key, "row.*", "outcome")
    )


def _report_outcomes(table: KeyedTable, batch_id: str) -> DataFrame:
    changed = table.read_batch(batch_id)
    unchanged = (
        table.read()
        .join(changed, table.layout.key, "left_anti")
        .withColumn("outcome", lit(KEPT))
    )
    return unchanged.unionByName(changed).select(
        "outcome", as_line(table.layout.columns).alias("line")
    )


def _id_columns(layout: Layout) -> list[str]:
    return [name for name in PAIR_KEY if name in layout.key]


def _explode_user_ids(df: DataFrame, layout: Layout) -> DataFrame:
    return df.select(
        explode(array_distinct(array(*_id_columns(layout)))).alias("user_id")
    )

"""Queries that apply single-batch merges and tweet or account deletions to copies of the serving tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kithrank.analytics.evaluation import diff_recommendations
from kithrank.operators.parsing import parse_tweet_lines
from kithrank.plans import merge
from kithrank.plans.build import build_tables
from kithrank.plans.deletions import ServingStore
from kithrank.queries import tables
from kithrank.queries.inputs import Inputs
from kithrank.schemas import CONTACT_TWEETS, CONTACTS, USER_HASHTAGS, USERS, Layout
from kithrank.sources.batch_tables import KeyedTable
from kithrank.sources.scratch import scratch_path

_BATCH_ID = "tweets"


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch's profiles into the users table and return each row with its merge outcome."""
    return _run_merge(
        Inputs(spark, data_dir),
        USERS,
        merge.upsert_users,
        tables.latest_profiles(spark, data_dir),
    )


def merge_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored contacts after merging the batch's reply and retweet counts exactly once."""
    batch = tables.interaction_counts(spark, data_dir)
    return _run_merge(Inputs(spark, data_dir), CONTACTS, merge.merge_contacts, batch)


def merge_contact_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored contact tweets with display texts updated from the batch and all its texts appended."""
    batch = tables.contact_texts(spark, data_dir)
    return _run_merge(
        Inputs(spark, data_dir), CONTACT_TWEETS, merge.merge_contact_tweets, batch
    )


def merge_user_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored hashtag counts after adding the batch's counts and deleting stop-listed hashtags."""
    data = Inputs(spark, data_dir)
    batch = tables.user_hashtag_counts(spark, data_dir)
    return _run_merge(
        data, USER_HASHTAGS, partial(merge.merge_user_hashtags, stop=data.stop), batch
    )


def answers_changed_by_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests whose responses change after the tweet batch is merged, for cache invalidation."""
    data = Inputs(spark, data_dir)
    path = scratch_path(spark, "tables")
    merge.initialize_tables(data.serving_tables, path)
    merge.merge_tables(build_tables(data.tweets, data.stop), data.stop, path, _BATCH_ID)
    return diff_recommendations(
        data.requests, data.serving_tables, merge.read_tables(spark, path)
    )


def apply_delete_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tables from the JSON lines, apply tweet delete notices, and report the outcome for each row."""
    data = Inputs(spark, data_dir)
    path = scratch_path(spark, "tables")
    ServingStore(spark, path).build(parse_tweet_lines(data.tweet_lines), data.stop)
    notices = data.notice_lines.unionByName(data.tweet_lines)
    return ServingStore(spark, path).apply_delete_notices(notices, data.stop, "notices")


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase closed accounts from copies of the stored tables and return an audit record per account."""
    data = Inputs(spark, data_dir)
    store = ServingStore(spark, scratch_path(spark, "tables"))
    store.initialize(data.serving_tables)
    return store.erase_closed_accounts(data.notice_lines, "notices")


def _run_merge(
    data: Inputs, layout: Layout, merge_fn: merge.MergeFunction, batch: DataFrame
) -> DataFrame:
    table = KeyedTable(data.spark, scratch_path(data.spark, layout.name), layout)
    table.initialize(data.stored(layout))
    merge_fn(table, batch.select(layout.columns), _BATCH_ID)
    return merge.merge_report(table, _BATCH_ID)

"""Queries that aggregate tweets into profiles, contacts, texts and hashtag counts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kithrank.operators import contacts, hashtags, profiles
from kithrank.operators.scoring import score_interactions
from kithrank.operators.skew import find_hot_keys
from kithrank.plans import build
from kithrank.queries import ingest
from kithrank.queries.inputs import Inputs
from kithrank.schemas import SERVING_LAYOUTS
from kithrank.sources.scratch import materialize


def profile_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a profile observation for each tweet's author and retweeted account."""
    return profiles.profile_observations(Inputs(spark, data_dir).clean())


def latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest screen name and description, comparing ``created_at`` as a string."""
    return profiles.latest_profiles(profile_observations(spark, data_dir))


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's profile versions in chronological order, with their validity intervals."""
    data = Inputs(spark, data_dir)
    hot_keys = find_hot_keys(profiles.profile_observations(data.tweets), ["user_id"])
    return profiles.profile_history(
        profiles.profile_observations(data.clean()), hot_keys
    )


def reply_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one edge per reply."""
    return contacts.reply_edges(
        Inputs(spark, data_dir).clean(through="reply_to_user_id")
    )


def retweet_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one edge per retweet."""
    return contacts.retweet_edges(Inputs(spark, data_dir).clean(through="rt_user_id"))


def contact_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interaction graph, with one edge per reply and per retweet."""
    return Inputs(spark, data_dir).edges


def interaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reply count, retweet count and interaction score per recipient and sender."""
    return score_interactions(
        contacts.interaction_counts(Inputs(spark, data_dir).edges)
    )


def latest_contact_tweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the display text per recipient, sender and tweet type."""
    return contacts.latest_contact_tweet(Inputs(spark, data_dir).edges)


def concat_contact_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate all texts per recipient, sender and tweet type."""
    data = Inputs(spark, data_dir)
    return contacts.concat_contact_texts(data.edges, data.busy_pairs())


def contact_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the display text and text history per recipient, sender and tweet type from the JSON lines."""
    return contacts.contact_tweets(
        contacts.contact_edges(materialize(ingest.dedupe_tweets(spark, data_dir)))
    )


def contact_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the display text and text history per recipient, sender and type, comparing ``created_at`` as a string."""
    data = Inputs(spark, data_dir)
    return contacts.contact_tweets(data.edges, "raw", data.busy_pairs())


def contact_texts_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``contact_texts``, but select the latest display text by parsed timestamp."""
    data = Inputs(spark, data_dir)
    return contacts.contact_tweets(data.edges, "parsed", data.busy_pairs())


def paged_contact_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each pair's full history at 100 texts per page to bound row size for high-volume pairs."""
    data = Inputs(spark, data_dir)
    return contacts.paged_contact_texts(data.edges, hot=data.busy_pairs())


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hashtag occurrence in the cleaned tweets."""
    occurrences = hashtags.extract_hashtags(
        Inputs(spark, data_dir).clean(through="user_id")
    )
    return occurrences.select("tweet_id", "user_id", "hashtag")


def drop_stop_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtag occurrences, excluding stop-listed hashtags."""
    return hashtags.drop_stop_hashtags(
        extract_hashtags(spark, data_dir), Inputs(spark, data_dir).stop
    )


def user_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences per author and hashtag, excluding stop-listed hashtags."""
    return hashtags.user_hashtag_counts(drop_stop_hashtags(spark, data_dir))


def build_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four serving tables from the raw tweets and union them, with the table name in ``tbl``."""
    data = Inputs(spark, data_dir)
    tables = build.build_tables(data.tweets, data.stop)
    labeled_dfs = (
        tables.rows(layout).select(lit(layout.name).alias("tbl"), "*")
        for layout in SERVING_LAYOUTS
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labeled_dfs,
    )

"""Batch job that builds the four serving tables from raw tweets."""

from pyspark.sql import DataFrame, SparkSession

from kithrank.functions.times import TimeOrder
from kithrank.operators.cleaning import clean_tweets
from kithrank.operators.contacts import (
    contact_edges,
    contact_tweets,
    interaction_counts,
)
from kithrank.operators.hashtags import counted_hashtags, user_hashtag_counts
from kithrank.operators.parsing import IdMode
from kithrank.operators.profiles import latest_profiles, profile_observations
from kithrank.schemas import ServingTables
from kithrank.sources.scratch import materialize, scratch_scope
from kithrank.sources.text_files import read_stop_hashtags, read_tweets, write_export


def build_tables(
    deliveries: DataFrame, stop: DataFrame, time_order: TimeOrder = "raw"
) -> ServingTables:
    """Build the serving tables from flattened, unvalidated tweets.

    Parsing and deduplication are the expensive steps, so their output is materialized once in a scratch table
    from which each serving table reads only the columns it needs.
    """
    return build_serving_tables(materialize(clean_tweets(deliveries)), stop, time_order)


def build_serving_tables(
    tweets: DataFrame, stop: DataFrame, time_order: TimeOrder = "raw"
) -> ServingTables:
    """Build the serving tables from already cleaned tweets, such as those in the daily archive."""
    edges = contact_edges(tweets)
    return ServingTables(
        users=latest_profiles(profile_observations(tweets), time_order),
        contacts=interaction_counts(edges),
        contact_tweets=contact_tweets(edges, time_order),
        user_hashtags=user_hashtag_counts(counted_hashtags(tweets, stop)),
    )


def build_serving_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    stop_list_path: str,
    id_mode: IdMode = "exact",
    time_order: TimeOrder = "raw",
) -> None:
    """Build the four serving tables from JSON Lines files and a stop list, and write TSV under ``output_path``."""
    tweets = read_tweets(spark, input_path, id_mode)
    with scratch_scope():
        write_export(
            build_tables(tweets, read_stop_hashtags(spark, stop_list_path), time_order),
            output_path,
        )

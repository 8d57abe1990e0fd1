"""Streaming jobs replayed over the stored input, with a stop and restart between input batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kithrank.queries.inputs import Inputs
from kithrank.streaming import requests, sessions, tweets
from kithrank.streaming.replay import replay


def stream_ingest_tweet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of JSON lines, appending each valid tweet exactly once."""
    return replay(
        tweets.ingest_tweet_lines, [Inputs(spark, data_dir).tweet_lines], "line_id"
    )


def stream_contact_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the contacts table from the tweet stream."""
    return replay(
        tweets.contact_counts, [Inputs(spark, data_dir).tweets], "received_at"
    )


def stream_latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each account's latest profile from a stream that includes late-arriving tweets."""
    return replay(
        tweets.latest_profiles, [Inputs(spark, data_dir).tweets], "received_at"
    )


def stream_hashtag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tweets per hashtag in sliding one-hour windows, dropping tweets more than an hour late."""
    data = Inputs(spark, data_dir)
    return replay(
        partial(tweets.hashtag_windows, stop=data.stop), [data.tweets], "received_at"
    )


def stream_reply_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize replies between account pairs, updating the sessions as new replies arrive."""
    return replay(
        sessions.reply_sessions, [Inputs(spark, data_dir).tweets], "received_at"
    )


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each streamed request exactly once from the stored tables, returning its status and top contact."""
    data = Inputs(spark, data_dir)
    return replay(
        partial(requests.recommendations, tables=data.serving_tables),
        [data.requests],
        "received_at",
    )


def stream_request_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts that users contact within a day after a request, using a stream-stream join."""
    data = Inputs(spark, data_dir)
    follow_up_job = partial(
        requests.request_follow_ups, busy=requests.find_hot_authors(data.tweets)
    )
    return replay(follow_up_job, [data.requests, data.tweets], "received_at")

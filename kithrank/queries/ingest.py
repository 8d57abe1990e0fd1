"""Queries that parse, clean and validate the tweet feed."""

from pyspark.sql import DataFrame, SparkSession

from kithrank.analytics import feed
from kithrank.operators import cleaning, parsing
from kithrank.plans import archive
from kithrank.plans.quarantine import quarantine_lines
from kithrank.queries.inputs import Inputs
from kithrank.sources import text_files
from kithrank.sources.scratch import scratch_path


def read_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten tweets from JSON Lines files, skipping lines that are not JSON objects."""
    return text_files.read_tweets(spark, Inputs(spark, data_dir).tweet_files())


def read_stop_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct, normalized hashtags from the stop list file."""
    return text_files.read_stop_hashtags(
        spark, Inputs(spark, data_dir).stop_list_file()
    )


def resolve_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract exact tweet and account IDs from each input line, regardless of their JSON representation."""
    tweets = parsing.resolve_ids(
        parsing.decode_lines(Inputs(spark, data_dir).tweet_lines)
    )
    return tweets.select(
        "line_id", "tweet_id", "user_id", "reply_to_user_id", "rt_user_id"
    )


def parse_tweet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line containing a JSON object into a flat, typed tweet record, without validation."""
    return parsing.parse_tweet_lines(
        Inputs(spark, data_dir).tweet_lines.select("line_id", "line")
    )


def filter_valid_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw tweets that have all required fields, regardless of language."""
    return cleaning.filter_valid_tweets(Inputs(spark, data_dir).tweets)


def filter_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw tweets in a supported language, regardless of validity."""
    return cleaning.filter_languages(Inputs(spark, data_dir).tweets)


def dedupe_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the valid tweets in the JSON lines, independent of arrival order."""
    parsed = parsing.parse_tweet_lines(
        Inputs(spark, data_dir).tweet_lines.select("line")
    )
    return cleaning.dedupe_tweets(cleaning.filter_valid_deliveries(parsed))


def clean_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, deduplicated tweets in a supported language."""
    return Inputs(spark, data_dir).clean()


def sanitize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each cleaned tweet's text and author profile to single-line values for storage and search."""
    text_columns = ["text", "screen_name", "description"]
    tweets = Inputs(spark, data_dir).clean(through="description")
    return cleaning.sanitize_text(
        tweets.select("tweet_id", *text_columns), text_columns
    )


def quarantine_tweet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected lines to separate directories and return each reject with its first failed rule."""
    return quarantine_lines(
        Inputs(spark, data_dir).tweet_lines, scratch_path(spark, "lines")
    )


def ingest_report_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, invalid, unsupported-language, duplicate and new lines per input file."""
    return feed.ingest_report_by_file(Inputs(spark, data_dir).tweet_lines)


def tweet_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's JSON fields and types over time to detect schema drift."""
    return feed.profile_tweet_fields(Inputs(spark, data_dir).tweet_lines)


def conflicting_tweet_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tweets with conflicting valid duplicates, where the deduplication tie-breaker affects the result."""
    return feed.conflicting_tweet_copies(Inputs(spark, data_dir).tweets)


def float_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tweet and account IDs that would collide if cast to a 64-bit float."""
    return feed.float_id_collisions(Inputs(spark, data_dir).clean(through="rt_user_id"))


def arrival_delay_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize tweet arrival delay by day."""
    return feed.arrival_delay_by_day(Inputs(spark, data_dir).tweets)


def hashtag_text_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tweets whose hashtag array (used for counts) does not match their text (used for search)."""
    return feed.hashtag_text_mismatches(
        Inputs(spark, data_dir).clean(through="hashtags")
    )


def backfill_daily_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive on-time tweets by day, backfill late arrivals, and return daily totals."""
    raw_tweets = Inputs(spark, data_dir).tweets
    path = scratch_path(spark, "archive")
    archive.archive_on_time(raw_tweets, path)
    archive.archive_late(raw_tweets, path)
    return archive.daily_totals(archive.read_archive(spark, path))

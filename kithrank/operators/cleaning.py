"""Validation and deduplication of tweets."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size

from kithrank.functions.rows import optimization_barrier, first_matching_rule
from kithrank.functions.text import single_line, strip
from kithrank.functions.times import posted_second
from kithrank.operators.parsing import decode_lines, resolve_ids
from kithrank.operators.skew import first_per_group

# The language codes that the service supports.
LANGUAGES = ("ar", "en", "fr", "in", "pt", "es", "tr", "ja")

# Sort columns, in priority order, that decide which duplicate of a tweet is kept.
DEDUPE_ORDER = (
    "created_at",
    "text",
    "lang",
    "hashtags",
    "user_id",
    "screen_name",
    "description",
    "reply_to_user_id",
    "rt_user_id",
    "rt_screen_name",
    "rt_description",
)

MALFORMED = "malformed"
WRONG_LANGUAGE = "language"


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a valid tweet must meet, keyed by rejection reason."""
    return {
        "no_tweet_id": col("tweet_id").isNotNull(),
        "no_user_id": col("user_id").isNotNull(),
        "no_created_at": col("created_at") != "",
        "blank_text": strip("text") != "",
        "no_hashtags": size("hashtags") > 0,
    }


def filter_valid_tweets(tweets: DataFrame) -> DataFrame:
    """Keep tweets with an ID, an author, a ``created_at``, non-blank text and a non-empty hashtag list."""
    return tweets.filter(reduce(and_, _validation_rules().values()))


def filter_languages(
    tweets: DataFrame, languages: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Keep tweets whose ``lang`` is exactly one of ``languages``."""
    return tweets.filter(col("lang").isin(*languages))


def filter_valid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep valid rows in a supported language, without deduplicating. Supports streaming DataFrames."""
    return filter_languages(filter_valid_tweets(deliveries))


def dedupe_tweets(tweets: DataFrame) -> DataFrame:
    """Deduplicate by ``tweet_id``, keeping the first row in ``DEDUPE_ORDER`` regardless of arrival order."""
    available_columns = set(tweets.columns)
    return first_per_group(
        tweets,
        ["tweet_id"],
        [name for name in DEDUPE_ORDER if name in available_columns],
    )


def clean_tweets(
    deliveries: DataFrame, last_column: str = "rt_description"
) -> DataFrame:
    """Validate, then deduplicate, so that an invalid duplicate never displaces a valid row.

    Duplicates are compared in ``DEDUPE_ORDER``, so later columns cannot change the values chosen for
    earlier ones. Set ``last_column`` to the last column the job needs; the columns after it are pruned
    and are neither read nor shuffled.
    """
    required_columns = {
        "tweet_id",
        *DEDUPE_ORDER[: DEDUPE_ORDER.index(last_column) + 1],
    }
    return dedupe_tweets(
        filter_valid_deliveries(deliveries).select(
            [c for c in deliveries.columns if c in required_columns]
        )
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse every ``line`` and add ``reason``: the first failed validation rule, or null for a valid tweet."""
    rules = {
        MALFORMED: ~col("malformed"),
        **_validation_rules(),
        WRONG_LANGUAGE: col("lang").isin(*LANGUAGES),
    }
    reason = first_matching_rule(
        {name: ~condition.eqNullSafe(True) for name, condition in rules.items()}
    )
    return (
        resolve_ids(decode_lines(lines)).withColumn("reason", reason).drop("malformed")
    )


def filter_valid_timestamps(tweets: DataFrame) -> DataFrame:
    """Keep rows with a parseable ``created_at`` and add it as ``second``, in Unix epoch seconds."""
    timestamped = tweets.withColumn(
        "second", optimization_barrier(posted_second(col("created_at")))
    )
    return timestamped.filter(col("second").isNotNull())


def sanitize_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalize ``columns`` to non-null, single-line strings, the format used for storage and search."""
    return df.withColumns({name: single_line(name) for name in columns})

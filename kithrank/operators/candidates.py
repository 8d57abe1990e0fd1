"""Join valid requests to the serving tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, first, struct, when

from kithrank.functions.text import or_empty
from kithrank.operators.skew import HotKeys, salted_join
from kithrank.schemas import BOTH, PAIR_KEY, REPLY, RETWEET, USERS

# Maximum number of IDs to push down to a scan or database as a filter.
MAX_PUSHED_IDS = 200


def filter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Keep rows whose ``user_id`` is in ``users``. Small ID sets use an IN filter to enable predicate pushdown."""
    user_rows = users.select("user_id").distinct().head(MAX_PUSHED_IDS + 1)
    if len(user_rows) > MAX_PUSHED_IDS:
        return df.join(users, "user_id", "left_semi")
    return df.filter(col("user_id").isin([row.user_id for row in user_rows]))


def lookup_contacts(
    requests: DataFrame, contacts: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return one candidate row per request and account that replied to or retweeted the request's user."""
    return salted_join(requests, contacts, ["user_id"], hot_keys)


def lookup_texts(
    requests: DataFrame, contact_tweets: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Join each request to its user's ``contact_tweets`` rows that match the requested contact type."""
    requested_type = col("contact_type")
    texts = salted_join(requests, contact_tweets, ["user_id"], hot_keys)
    return texts.filter(
        (requested_type == BOTH) | (requested_type == col("tweet_type"))
    )


def attach_contact_texts(pairs: DataFrame, contact_tweets: DataFrame) -> DataFrame:
    """Add each pair's ``reply`` and ``retweet`` text, wrapped in structs to distinguish null text from a missing row."""
    filters = {kind: col("tweet_type") == kind for kind in (REPLY, RETWEET)}
    texts = (
        first(when(matches, struct("tweet_text")), True).alias(kind)
        for kind, matches in filters.items()
    )
    return pairs.join(contact_tweets.groupBy(PAIR_KEY).agg(*texts), PAIR_KEY, "left")


def choose_text(candidates: DataFrame) -> DataFrame:
    """Select the reply or retweet text as the ``tweet_text`` to show, and drop candidates that have none.

    A request for both types uses the pair's reply row if it exists, and otherwise falls back to the retweet row.
    """
    requested_type = col("contact_type")
    tweet = coalesce(
        when(requested_type != RETWEET, col(REPLY)),
        when(requested_type != REPLY, col(RETWEET)),
    )
    with_text = candidates.withColumn("tweet_text", tweet.tweet_text).drop(
        REPLY, RETWEET
    )
    return with_text.filter(col("tweet_text").isNotNull())


def select_contact_tweet(candidates: DataFrame, contact_tweets: DataFrame) -> DataFrame:
    """Add the ``tweet_text`` to show, and drop candidates that have none."""
    return choose_text(attach_contact_texts(candidates, contact_tweets))


def attach_profiles(candidates: DataFrame, users: DataFrame) -> DataFrame:
    """Add the sender's name and description, defaulting to "" when missing."""
    profiles = users.select(col("user_id").alias("contacted_user_id"), *USERS.values)
    joined = candidates.join(profiles, "contacted_user_id", "left")
    return joined.withColumns({name: or_empty(name) for name in USERS.values})

"""Reply and retweet edges between accounts, with their interaction counts and tweet texts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, desc, lit, struct

from kithrank.functions.rows import alias_columns, named_struct, explode_structs
from kithrank.functions.text import single_line
from kithrank.functions.times import TimeOrder, recency_key
from kithrank.operators.hashtags import normalized_tags
from kithrank.operators.skew import (
    HotKeys,
    concat_in_order,
    concat_in_pages,
    first_per_group,
    find_hot_keys,
    number_rows,
)
from kithrank.schemas import (
    CONTACT_TWEETS,
    PAIR_KEY,
    REPLY,
    RETWEET,
    TEXT_SEPARATOR,
    TWEET_TYPES,
)
from kithrank.sources.scratch import materialize

_RECIPIENT_COLUMN = {REPLY: "reply_to_user_id", RETWEET: "rt_user_id"}


def contact_edges(
    tweets: DataFrame,
    tweet_types: Sequence[str] = TWEET_TYPES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one edge from a tweet's author to each recipient, passing through the columns in ``keep``.

    A tweet can be both a reply and a retweet, and its recipient can be its own author.
    """
    targets = (
        named_struct(
            tweet_type=lit(tweet_type), recipient_id=_RECIPIENT_COLUMN[tweet_type]
        )
        for tweet_type in tweet_types
    )
    edges = tweets.select(
        "tweet_id",
        explode_structs(*targets),
        col("user_id").alias("sender_id"),
        "created_at",
        "text",
        normalized_tags().alias("hashtags"),
        *keep,
    )
    return edges.filter(col("recipient_id").isNotNull())


def reply_edges(tweets: DataFrame) -> DataFrame:
    """Build edges from authors to the accounts they reply to."""
    return contact_edges(tweets, [REPLY])


def retweet_edges(tweets: DataFrame) -> DataFrame:
    """Build edges from authors to the accounts they retweet, with the retweet's own text."""
    return contact_edges(tweets, [RETWEET])


def edges_to_pairs(edges: DataFrame) -> DataFrame:
    """Rename the recipient and sender columns to match the serving tables."""
    return edges.withColumnsRenamed(
        {"recipient_id": "user_id", "sender_id": "contacted_user_id"}
    )


def interaction_counts(edges: DataFrame) -> DataFrame:
    """Build the ``contacts`` table: reply and retweet counts per recipient and sender. Supports streaming DataFrames."""
    tweet_type = col("tweet_type")
    counts = alias_columns(
        reply_count=count_if(tweet_type == REPLY),
        retweet_count=count_if(tweet_type == RETWEET),
    )
    return edges_to_pairs(edges).groupBy(PAIR_KEY).agg(*counts)


def busy_pairs(edges: DataFrame) -> HotKeys:
    """Find hot keys: account pairs with too many edges for a single task."""
    return find_hot_keys(edges_to_pairs(edges), PAIR_KEY)


def latest_contact_tweet(edges: DataFrame, time_order: TimeOrder = "raw") -> DataFrame:
    """Return the latest tweet text per recipient, sender and type, breaking ties by highest tweet ID."""
    latest = first_per_group(
        _texts(edges, time_order), CONTACT_TWEETS.key, [desc("time"), desc("tweet_id")]
    )
    return latest.select(*CONTACT_TWEETS.key, col("text").alias("tweet_text"))


def concat_contact_texts(edges: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Concatenate all texts per recipient, sender and type, ordered by tweet ID."""
    return contact_tweets(edges, hot=hot).drop("tweet_text")


def contact_tweets(
    edges: DataFrame, time_order: TimeOrder = "raw", hot: HotKeys | None = None
) -> DataFrame:
    """Build the ``contact_tweets`` table, computing the latest and concatenated texts in a single aggregation.

    Pass a precomputed ``busy_pairs`` result as ``hot`` to avoid counting ``edges``.
    """
    hot = busy_pairs(edges) if hot is None else hot
    texts = materialize(_texts(edges, time_order)) if hot else _texts(edges, time_order)
    with_recency = texts.withColumn("latest", struct("time", "tweet_id", "text")).drop(
        "time"
    )
    concatenated = concat_in_order(
        with_recency, CONTACT_TWEETS.key, "tweet_id", "text", TEXT_SEPARATOR, hot
    )
    return concatenated.select(
        *CONTACT_TWEETS.key,
        *alias_columns(tweet_text="latest.text", all_tweet_texts="text"),
    )


def paged_contact_texts(
    edges: DataFrame, page_size: int = 100, hot: HotKeys | None = None
) -> DataFrame:
    """Paginate the texts per recipient, sender and type, for histories too long for a single string.

    Concatenating a group's pages in order gives its ``all_tweet_texts``.
    """
    hot = busy_pairs(edges) if hot is None else hot
    numbered = number_rows(
        _texts(edges, "raw"), CONTACT_TWEETS.key, ["tweet_id"], "position", hot
    )
    pages = concat_in_pages(
        numbered, CONTACT_TWEETS.key, "position", "text", TEXT_SEPARATOR, page_size
    )
    return pages.withColumnRenamed("text", "tweet_texts")


def _texts(edges: DataFrame, time_order: TimeOrder) -> DataFrame:
    value_columns = alias_columns(
        time=recency_key(col("created_at"), time_order), text=single_line("text")
    )
    return edges_to_pairs(edges).select(*CONTACT_TWEETS.key, "tweet_id", *value_columns)

"""Schema definitions for the inputs and the four serving tables.

In tables with both ``user_id`` and ``contacted_user_id``, ``user_id`` is the account that was replied to
or retweeted (the recipient) and ``contacted_user_id`` is the author of the reply or retweet (the sender).
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

REPLY, RETWEET, BOTH = "reply", "retweet", "both"
TWEET_TYPES = (REPLY, RETWEET)
CONTACT_TYPES = (REPLY, RETWEET, BOTH)

PAIR_KEY = ["user_id", "contacted_user_id"]

# Delimiter between the texts in ``all_tweet_texts``.
TEXT_SEPARATOR = "\x01"


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TWEET_SCHEMA = struct(
    tweet_id=LONG,
    created_at=STRING,
    lang=STRING,
    text=STRING,
    hashtags=ArrayType(STRING),
    user_id=LONG,
    screen_name=STRING,
    description=STRING,
    reply_to_user_id=LONG,
    rt_user_id=LONG,
    rt_screen_name=STRING,
    rt_description=STRING,
)
DELIVERY_SCHEMA = StructType([*TWEET_SCHEMA, StructField("received_at", TIMESTAMP)])
TWEET_LINE_SCHEMA = struct(
    line_id=LONG, file_name=STRING, received_at=TIMESTAMP, line=STRING
)
EXPORT_LINE_SCHEMA = struct(line_id=LONG, folder=STRING, file_name=STRING, line=STRING)
STOP_LINE_SCHEMA = struct(line=STRING)
REQUEST_SCHEMA = struct(
    request_id=LONG,
    received_at=TIMESTAMP,
    user_id=STRING,
    contact_type=STRING,
    phrase=STRING,
    hashtag=STRING,
    client_time=STRING,
)


@dataclass(frozen=True)
class Layout:
    """A table definition: name, schema and the number of leading columns that form the primary key."""

    name: str
    schema: StructType
    key_width: int

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_width]

    @property
    def values(self) -> list[str]:
        return self.columns[self.key_width :]


USERS = Layout(
    "users", struct(user_id=LONG, screen_name=STRING, description=STRING), key_width=1
)
CONTACTS = Layout(
    "contacts",
    struct(user_id=LONG, contacted_user_id=LONG, reply_count=LONG, retweet_count=LONG),
    key_width=2,
)
CONTACT_TWEETS = Layout(
    "contact_tweets",
    struct(
        user_id=LONG,
        contacted_user_id=LONG,
        tweet_type=STRING,
        tweet_text=STRING,
        all_tweet_texts=STRING,
    ),
    key_width=3,
)
USER_HASHTAGS = Layout(
    "user_hashtags", struct(user_id=LONG, hashtag=STRING, tag_count=LONG), key_width=2
)
SERVING_LAYOUTS = (USERS, CONTACTS, CONTACT_TWEETS, USER_HASHTAGS)


class ServingTables(NamedTuple):
    """The four tables used to serve requests, in ``SERVING_LAYOUTS`` order."""

    users: DataFrame
    contacts: DataFrame
    contact_tweets: DataFrame
    user_hashtags: DataFrame

    def rows(self, layout: Layout) -> DataFrame:
        """Return the table for ``layout``, projected to the layout's columns."""
        return getattr(self, layout.name).select(layout.columns)

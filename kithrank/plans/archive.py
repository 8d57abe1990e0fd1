"""An archive of valid tweets, partitioned by day, with support for late-arriving data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    unix_seconds,
)
from pyspark.sql.types import BooleanType, DateType, StructType

from kithrank.functions.rows import alias_columns
from kithrank.functions.times import posted_second, utc_day
from kithrank.operators.cleaning import clean_tweets
from kithrank.schemas import TWEET_SCHEMA, struct
from kithrank.session import empty_frame
from kithrank.sources import files

ARCHIVED_TWEET_SCHEMA = StructType(
    [*TWEET_SCHEMA, *struct(came_late=BooleanType(), tweet_day=DateType())]
)


def archive_on_time(deliveries: DataFrame, path: str) -> None:
    """Archive tweets received by the end of the UTC day on which they were posted."""
    _append_new_tweets(deliveries.filter(_is_on_time()), path, came_late=False)


def archive_late(deliveries: DataFrame, path: str) -> None:
    """Append late tweets to their daily partitions. Those with an unparseable date go to the null partition."""
    _append_new_tweets(deliveries.filter(~_is_on_time()), path, came_late=True)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived tweets. Filtering on ``tweet_day`` enables partition pruning."""
    if not files.exists(spark, path):
        return empty_frame(spark, ARCHIVED_TWEET_SCHEMA)
    return spark.read.schema(ARCHIVED_TWEET_SCHEMA).parquet(path)


def daily_totals(archive: DataFrame) -> DataFrame:
    """Count on-time, late and total tweets and distinct authors per day."""
    is_late = col("came_late")
    return archive.groupBy("tweet_day").agg(
        *alias_columns(
            on_time=count_if(~is_late),
            added_late=count_if(is_late),
            total=count("*"),
            authors=count_distinct("user_id"),
        )
    )


def _append_new_tweets(deliveries: DataFrame, path: str, came_late: bool) -> None:
    """Append only tweets not yet in any partition, so repeated or resumed runs are idempotent."""
    archived = read_archive(deliveries.sparkSession, path)
    new_tweets = clean_tweets(deliveries).join(archived, "tweet_id", "left_anti")
    archive_rows = new_tweets.withColumns(
        {"came_late": lit(came_late), "tweet_day": _tweet_day()}
    )
    # Rebalancing coalesces a small daily partition into one file and splits a large one across tasks.
    archive_rows.hint("rebalance", "tweet_day").write.parquet(
        path, mode="append", partitionBy="tweet_day"
    )


def _tweet_day() -> Column:
    return utc_day(posted_second(col("created_at")))


def _is_on_time() -> Column:
    return (utc_day(unix_seconds("received_at")) <= _tweet_day()).eqNullSafe(True)

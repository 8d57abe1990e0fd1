"""Streaming jobs that maintain the tweets, contacts, profiles and hashtag count tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    isnull,
    lit,
    timestamp_seconds,
)

from kithrank.functions.rows import alias_columns, named_struct, explode_structs
from kithrank.functions.times import HOUR, period_start, posted_second
from kithrank.operators.cleaning import (
    sanitize_text,
    filter_valid_deliveries,
    filter_valid_timestamps,
)
from kithrank.operators.contacts import contact_edges, interaction_counts
from kithrank.operators.hashtags import counted_hashtags
from kithrank.operators.parsing import parse_tweet_lines
from kithrank.operators.profiles import PROFILE_COLUMNS, profile_observations
from kithrank.schemas import CONTACTS, LONG, STRING, TIMESTAMP, Layout, struct
from kithrank.sources.batch_tables import AppendTable, KeyedTable
from kithrank.streaming.job import StreamJob

INGESTED_TWEET_SCHEMA = struct(
    tweet_id=LONG,
    line_id=LONG,
    created_at=STRING,
    lang=STRING,
    text=STRING,
    user_id=LONG,
    reply_to_user_id=LONG,
    rt_user_id=LONG,
)
PROFILES = Layout(
    "profiles",
    struct(
        user_id=LONG,
        screen_name=STRING,
        description=STRING,
        seen_at=TIMESTAMP,
        tweet_id=LONG,
    ),
    key_width=1,
)
HASHTAG_WINDOWS = Layout(
    "hashtag_windows",
    struct(window_start=TIMESTAMP, hashtag=STRING, tweet_count=LONG),
    key_width=2,
)

_WINDOW_SLIDE = HOUR // 2


def ingest_tweet_lines(lines: DataFrame, path: str) -> StreamJob:
    """Append each valid tweet once, from its first valid line, dropping duplicates however late they arrive.

    Each line enters deduplication as two rows: the full record, and an ID-only marker (``is_claim``) that passes only
    if the tweet ID is new. This keeps tweet text out of the state store, and a micro-batch never reads the table.
    """
    table = AppendTable(lines.sparkSession, path, INGESTED_TWEET_SCHEMA)
    full_record = named_struct(
        line_id="line_id", tweet=F.struct(INGESTED_TWEET_SCHEMA.names)
    )
    id_marker = named_struct(line_id=lit(None), tweet=lit(None))
    candidates = filter_valid_deliveries(parse_tweet_lines(lines)).select(
        "tweet_id", explode_structs(id_marker, full_record)
    )

    def append_new_tweets(batch: DataFrame, batch_id: int) -> None:
        first_records = batch.groupBy("tweet_id").agg(
            *alias_columns(is_new=bool_or("is_claim"), first=F.min("tweet"))
        )
        table.append(first_records.filter("is_new").select("first.*"), batch_id)

    deduplicated = candidates.withColumn("is_claim", isnull("tweet")).dropDuplicates(
        ["tweet_id", "line_id", "is_claim"]
    )
    return StreamJob(deduplicated, table, append_new_tweets)


def contact_counts(deliveries: DataFrame, path: str) -> StreamJob:
    """Maintain the ``contacts`` table. With no watermark, late tweets are counted and late duplicates are dropped."""
    edges = contact_edges(filter_valid_deliveries(deliveries)).select(
        "tweet_id", "tweet_type", "recipient_id", "sender_id"
    )
    table = KeyedTable(deliveries.sparkSession, path, CONTACTS)
    return StreamJob(
        interaction_counts(edges.distinct()), table, table.upsert, "update"
    )


def latest_profiles(deliveries: DataFrame, path: str) -> StreamJob:
    """Upsert each user's latest profile by event time, so a late-arriving older tweet never overwrites it."""
    observations = sanitize_text(
        profile_observations(filter_valid_deliveries(deliveries)), PROFILE_COLUMNS
    )
    seen_at = timestamp_seconds(posted_second(col("created_at"))).alias("seen_at")
    observation = F.struct(seen_at, "tweet_id", "is_author", *PROFILE_COLUMNS)
    latest = observations.groupBy("user_id").agg(F.max(observation).alias("newest"))
    table = KeyedTable(deliveries.sparkSession, path, PROFILES)
    return StreamJob(
        latest.select("user_id", "newest.*"), table, table.upsert, "update"
    )


def hashtag_windows(
    deliveries: DataFrame, path: str, stop: DataFrame, max_lateness: int = HOUR
) -> StreamJob:
    """Count distinct tweets per hashtag in one-hour event-time windows that slide every 30 minutes.

    A row is counted if it was received within ``max_lateness`` seconds before or after its event time. This filter
    is per row, so it does not depend on micro-batch boundaries. The watermark only evicts old state: its delay is
    long enough that it never drops such a row, provided the stream is ordered by ``received_at``.
    """
    second = col("second")
    arrival_bounds = (
        timestamp_seconds(second - max_lateness),
        timestamp_seconds(second + max_lateness),
    )
    on_time = filter_valid_timestamps(filter_valid_deliveries(deliveries)).filter(
        col("received_at").between(*arrival_bounds)
    )
    starts = (
        timestamp_seconds(period_start(second, _WINDOW_SLIDE) - offset)
        for offset in range(0, HOUR, _WINDOW_SLIDE)
    )
    window_start = explode(array(*starts)).alias("window_start")
    occurrences = counted_hashtags(on_time, stop).select(
        "tweet_id", "hashtag", window_start
    )
    deduplicated = occurrences.withWatermark(
        "window_start", f"{2 * max_lateness + 2 * HOUR} seconds"
    ).distinct()
    table = KeyedTable(deliveries.sparkSession, path, HASHTAG_WINDOWS)
    counts = deduplicated.groupBy(HASHTAG_WINDOWS.key).agg(
        count("*").alias("tweet_count")
    )
    return StreamJob(counts, table, table.upsert, "update")

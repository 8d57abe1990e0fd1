"""Streaming jobs that serve recommendation requests and track users' follow-up activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    sequence,
    unix_micros,
    unix_seconds,
    xxhash64,
)
from pyspark.sql.types import DoubleType, IntegerType

from kithrank.functions.rows import alias_columns
from kithrank.functions.times import DAY, period_start
from kithrank.operators.candidates import (
    attach_profiles,
    filter_by_users,
    attach_contact_texts,
)
from kithrank.operators.cleaning import filter_valid_deliveries
from kithrank.operators.contacts import contact_edges
from kithrank.operators.requests import request_status, filter_valid_requests
from kithrank.operators.skew import get_hot_key_threshold, find_hot_join_keys
from kithrank.plans.recommendations import recommend_from_contacts
from kithrank.schemas import LONG, PAIR_KEY, STRING, ServingTables, struct
from kithrank.sources.batch_tables import AppendTable
from kithrank.sources.scratch import materialize
from kithrank.streaming.job import StreamJob

ANSWER_SCHEMA = struct(
    request_id=LONG,
    status=STRING,
    results=LONG,
    top_user_id=LONG,
    top_screen_name=STRING,
    top_score=DoubleType(),
)
RANKED_CONTACT_SCHEMA = struct(
    request_id=LONG,
    rank=IntegerType(),
    contacted_user_id=LONG,
    screen_name=STRING,
    description=STRING,
    tweet_text=STRING,
    score=DoubleType(),
)
FOLLOW_UP_SCHEMA = struct(
    request_id=LONG, tweet_id=LONG, tweet_type=STRING, target_id=LONG
)


def ranked_lists(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of full ranked lists that ``recommendations`` writes under ``path``."""
    return AppendTable(spark, f"{path}/ranked_lists", RANKED_CONTACT_SCHEMA)


def recommendations(requests: DataFrame, path: str, tables: ServingTables) -> StreamJob:
    """Build a job that writes each request's status and top-ranked contact exactly once.

    Contacts, texts and profiles are joined once before the stream starts and materialized sorted by ``user_id``. Each
    batch reads its users' candidates in a single scan. The full ranked lists are committed first, so a request with
    a status always has its list too.
    """
    rankings_table = ranked_lists(requests.sparkSession, path)
    answers_table = AppendTable(requests.sparkSession, f"{path}/answers", ANSWER_SCHEMA)
    enriched_contacts = attach_profiles(
        attach_contact_texts(tables.contacts, tables.contact_tweets), tables.users
    )
    candidates = materialize(
        enriched_contacts.repartitionByRange(*PAIR_KEY).sortWithinPartitions(PAIR_KEY)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_requests = filter_valid_requests(batch_df)
        batch_candidates = materialize(filter_by_users(candidates, valid_requests))
        hot_users = find_hot_join_keys(valid_requests, batch_candidates, ["user_id"])
        rankings_table.append(
            recommend_from_contacts(valid_requests, batch_candidates, hot_users),
            batch_id,
        )
        top_cols = {
            "top_user_id": "contacted_user_id",
            "top_screen_name": "screen_name",
            "top_score": "score",
        }
        summaries = (
            rankings_table.read_batch(batch_id)
            .groupBy("request_id")
            .agg(
                count("*").alias("results"),
                *(
                    min_by(source, "rank").alias(name)
                    for name, source in top_cols.items()
                ),
            )
        )
        statuses = request_status(batch_df, batch_candidates)
        answers_table.append(
            statuses.join(summaries, "request_id", "left").fillna(0, "results"),
            batch_id,
        )

    return StreamJob(requests, answers_table, process_batch)


def find_hot_authors(deliveries: DataFrame) -> DataFrame:
    """Find authors in stored deliveries whose daily volume is too high for one task, with their ``salts`` count."""
    daily_counts = deliveries.groupBy(
        "user_id", period_start(unix_seconds("received_at"), DAY)
    ).count()
    num_salts = ceil(F.max("count") / get_hot_key_threshold(deliveries.sparkSession))
    return (
        daily_counts.groupBy("user_id")
        .agg(num_salts.alias("salts"))
        .filter(col("salts") > 1)
    )


def request_follow_ups(
    requests: DataFrame,
    deliveries: DataFrame,
    path: str,
    disorder: str = "1 hour",
    busy: DataFrame | None = None,
) -> StreamJob:
    """Build a job that appends the accounts each user contacts within 24 hours after a request.

    ``disorder`` is the watermark delay for both streams; older state is evicted. ``busy`` holds the salt counts from
    ``find_hot_authors``. Those authors' tweets are salted, and only their requests are replicated across the salts.
    State depends on the salt counts, so they are persisted on the first run and reused on restart.
    """
    salts_table = AppendTable(
        requests.sparkSession, f"{path}/salts", struct(user_id=LONG, salts=LONG)
    )
    salts_table.append(salts_table.read() if busy is None else busy, "first start")
    num_salts = coalesce("salts", lit(1))
    salt_lookup = salts_table.read()
    day_start = period_start(unix_seconds("received_at"), DAY)
    salted_requests = (
        filter_valid_requests(requests)
        .select(
            "request_id",
            "user_id",
            *alias_columns(
                asked_at="received_at", day=explode(array(day_start, day_start + DAY))
            ),
        )
        .join(salt_lookup, "user_id", "left")
        .withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
        .withWatermark("asked_at", disorder)
    )
    salted_edges = (
        contact_edges(filter_valid_deliveries(deliveries), keep=["received_at"])
        .withColumn("day", day_start)
        .withColumnsRenamed(
            {
                "sender_id": "user_id",
                "recipient_id": "target_id",
                "received_at": "sent_at",
            }
        )
        .select("tweet_id", "tweet_type", "user_id", "target_id", "sent_at", "day")
        .join(salt_lookup, "user_id", "left")
        .withColumn("salt", pmod(xxhash64("tweet_id", "sent_at"), num_salts))
        .withWatermark("sent_at", disorder)
    )
    # Spark needs the interval condition to evict join state. Interval length varies with daylight saving
    # in the session time zone, so the interval is padded and the exact limit is checked in microseconds.
    in_time_range = expr(
        "sent_at >= asked_at AND sent_at < asked_at + INTERVAL 26 HOURS"
    )
    is_follow_up = in_time_range & (
        unix_micros("sent_at") - unix_micros("asked_at") < DAY * 1_000_000
    )
    matches = (
        salted_requests.join(salted_edges, ["user_id", "day", "salt"])
        .filter(is_follow_up)
        .select(*FOLLOW_UP_SCHEMA.names, "asked_at")
    )
    table = AppendTable(requests.sparkSession, path, FOLLOW_UP_SCHEMA)
    return StreamJob(matches.distinct(), table, table.append)

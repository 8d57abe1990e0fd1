"""Request log analytics: hourly traffic, frequent queries and point-in-time contact metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from kithrank.functions.numbers import or_zero
from kithrank.functions.rows import alias_columns
from kithrank.functions.times import DAY, HOUR, period_start
from kithrank.operators.cleaning import filter_valid_timestamps
from kithrank.operators.contacts import edges_to_pairs
from kithrank.operators.requests import (
    QUERY_KEY,
    dedupe_requests,
    parse_requests,
    filter_valid_requests,
)
from kithrank.operators.skew import top_overall
from kithrank.schemas import PAIR_KEY, REPLY, RETWEET
from kithrank.sources.scratch import materialize

_COUNTERS = ("replies", "retweets", "senders")


def request_traffic_by_hour(requests: DataFrame, contacts: DataFrame) -> DataFrame:
    """Aggregate requests by hour: calls by outcome, users served and candidates to score."""
    hour = timestamp_seconds(period_start(unix_seconds("received_at"), HOUR)).alias(
        "hour_start"
    )
    per_user = (
        parse_requests(requests).groupBy(hour, "user_id").agg(count("*").alias("calls"))
    )
    contact_counts = contacts.groupBy("user_id").agg(count("*").alias("size"))
    calls = col("calls")
    size = col("size")
    is_valid = col("user_id").isNotNull()
    metrics = alias_columns(
        calls=F.sum(calls),
        answered=F.sum(when(size.isNotNull(), calls)),
        no_contacts=F.sum(when(is_valid & size.isNull(), calls)),
        malformed=F.sum(when(~is_valid, calls)),
        users_served=count(size),
        candidates=F.sum(calls * size),
        max_candidates=F.max(size),
    )
    return (
        per_user.join(contact_counts, "user_id", "left")
        .groupBy("hour_start")
        .agg(*metrics)
        .fillna(0)
    )


def frequent_request_keys(requests: DataFrame, limit: int = 50_000) -> DataFrame:
    """Return the most frequent query keys with their cumulative share of all valid requests."""
    valid_requests = filter_valid_requests(requests)
    total_calls = valid_requests.agg(count("*")).scalar()
    top = top_overall(
        dedupe_requests(valid_requests), [desc("calls"), *QUERY_KEY], limit
    )
    cumulative_calls = F.sum("calls").over(Window.orderBy("rank"))
    return top.select(
        "rank",
        *QUERY_KEY,
        "calls",
        (cumulative_calls / total_calls).alias("covered_share"),
    )


def contacts_as_of_request(requests: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the user's inbound interaction totals as of each valid request.

    To avoid a range join, requests and edges are unioned into one timeline per user. Running totals are
    computed over it and joined back to the requests on user and second.
    """
    second = unix_seconds("received_at").alias("second")
    request_times = filter_valid_requests(requests).select(
        "request_id", "user_id", second
    )
    requester_edges = filter_valid_timestamps(
        edges_to_pairs(edges).join(request_times, "user_id", "left_semi")
    )
    inbound_edges = materialize(
        requester_edges.select(*PAIR_KEY, "tweet_id", "tweet_type", "second")
    )
    totals = _running_totals(_timeline(inbound_edges, request_times))
    return request_times.join(totals, ["user_id", "second"]).select(
        "request_id",
        *_COUNTERS,
        *alias_columns(
            last_sender_id="last.contacted_user_id",
            last_contact_at=timestamp_seconds("last.second"),
        ),
    )


def _timeline(inbound_edges: DataFrame, request_times: DataFrame) -> DataFrame:
    """Aggregate inbound interactions into one row per user and second that has an edge or a request."""
    tweet_type = col("tweet_type")
    interactions = inbound_edges.select(
        "user_id",
        "second",
        *alias_columns(
            replies=(tweet_type == REPLY).cast("int"),
            retweets=(tweet_type == RETWEET).cast("int"),
            last=struct("second", "tweet_id", "contacted_user_id"),
        ),
    )
    new_senders = inbound_edges.groupBy(PAIR_KEY).agg(
        *alias_columns(second=F.min("second"), senders=lit(1))
    )
    events = interactions.unionByName(
        new_senders, allowMissingColumns=True
    ).unionByName(request_times, allowMissingColumns=True)
    return _sum_by_period(events, "second")


def _running_totals(timeline: DataFrame) -> DataFrame:
    """Compute running totals per user as intraday plus prior-day totals, keeping window partitions bounded."""
    with_day = timeline.withColumn("day", period_start(col("second"), DAY))
    prior_days_window = (
        Window.partitionBy("user_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = _sum_by_period(with_day, "day").select(
        "user_id",
        "day",
        *(
            F.sum(name).over(prior_days_window).alias(f"earlier_{name}")
            for name in _COUNTERS
        ),
        F.max("last").over(prior_days_window).alias("earlier_last"),
    )
    intraday_window = Window.partitionBy("user_id", "day").orderBy("second")
    return with_day.join(prior_totals, ["user_id", "day"]).select(
        "user_id",
        "second",
        *(
            (
                or_zero(F.sum(name).over(intraday_window)) + or_zero(f"earlier_{name}")
            ).alias(name)
            for name in _COUNTERS
        ),
        coalesce(F.max("last").over(intraday_window), "earlier_last").alias("last"),
    )


def _sum_by_period(events: DataFrame, period_col: str) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in _COUNTERS)
    return events.groupBy("user_id", period_col).agg(
        *totals, F.max("last").alias("last")
    )

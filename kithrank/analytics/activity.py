"""Account activity metrics: volumes, bursts, response times and audiences.

Before an account's events are ordered by time, they are pre-aggregated to one row per second and partitioned
by day. This bounds each window partition to a few days' worth of seconds, regardless of account activity.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    grouping_id,
    lit,
    struct,
    timestamp_seconds,
    when,
)

from kithrank.functions.numbers import or_zero, round_half_up
from kithrank.functions.rows import alias_columns, named_struct, explode_structs
from kithrank.functions.scores import REPLY_WEIGHT
from kithrank.functions.times import (
    DAY,
    HOUR,
    WEEK,
    period_start,
    posted_second,
    utc_day,
)
from kithrank.operators.cleaning import filter_valid_timestamps
from kithrank.operators.contacts import edges_to_pairs
from kithrank.operators.quantiles import histogram, median
from kithrank.operators.skew import first_per_group, top_per_group
from kithrank.schemas import PAIR_KEY, REPLY
from kithrank.sources.scratch import snapshot

# Maps each metric to the columns that identify the credited account and its counterparty.
_ROLES = {
    "tweet_count": ("user_id", "user_id"),
    "replies_sent": ("user_id", "reply_to_user_id"),
    "retweets_sent": ("user_id", "rt_user_id"),
    "replies_received": ("reply_to_user_id", "user_id"),
    "retweets_received": ("rt_user_id", "user_id"),
}
# Aggregation grain labels, indexed by grouping ID.
_GRAINS = ("day_lang", "day", "lang", "all")


def user_activity_summary(tweets: DataFrame) -> DataFrame:
    """Summarize each account's tweet count, sent and received interactions, and most-used language."""
    role, partner_id = col("role"), col("other")
    role_structs = (
        named_struct(role=lit(name), user_id=user, other=partner)
        for name, (user, partner) in _ROLES.items()
    )
    events = tweets.select("lang", explode_structs(*role_structs)).filter(
        col("user_id").isNotNull() & partner_id.isNotNull()
    )
    # Aggregate an account's own tweets to one row per language, and its edges to one row per partner.
    authored_lang = when(role == "tweet_count", col("lang")).alias("lang")
    role_counts = (count_if(role == name).alias(name) for name in _ROLES)
    per_partner = events.groupBy("user_id", "other", authored_lang).agg(*role_counts)

    def count_partners(direction: str) -> Column:
        has_interaction = col(f"replies_{direction}") + col(f"retweets_{direction}") > 0
        return count_if(has_interaction & (partner_id != col("user_id")))

    main_lang = F.min(
        when(col("lang").isNotNull(), struct(-col("tweet_count"), "lang"))
    ).lang
    return per_partner.groupBy("user_id").agg(
        *(F.sum(name).alias(name) for name in _ROLES),
        *alias_columns(
            recipients=count_partners("sent"),
            senders=count_partners("received"),
            main_lang=main_lang,
        ),
    )


def activity_rollup(tweets: DataFrame) -> DataFrame:
    """Count tweets, authors, replies and retweets by day and language, including all subtotals."""
    day = utc_day(posted_second(col("created_at"))).alias("tweet_day")
    per_author = tweets.groupBy(day, "lang", "user_id").agg(
        *alias_columns(
            tweets=count("*"),
            replies=count("reply_to_user_id"),
            retweets=count("rt_user_id"),
        )
    )
    totals = per_author.cube("tweet_day", "lang").agg(
        *alias_columns(
            grain=get(lit(list(_GRAINS)), grouping_id().cast("int")),
            tweet_count=F.sum("tweets"),
            authors=count_distinct("user_id"),
            replies=F.sum("replies"),
            retweets=F.sum("retweets"),
        )
    )
    return totals.select(
        "grain", "tweet_day", "lang", "tweet_count", "authors", "replies", "retweets"
    )


def posting_bursts(tweets: DataFrame) -> DataFrame:
    """Find each author's busiest 60-minute window and their total number of duplicate tweet texts."""
    timestamped = filter_valid_timestamps(tweets)
    totals = timestamped.groupBy("user_id").agg(
        *alias_columns(
            tweet_count=count("*"), repeated_texts=count("*") - count_distinct("text")
        )
    )
    second = col("second")
    # Replicate each day's first hour into the previous day's partition to cover windows that cross midnight.
    days = array_distinct(
        array(period_start(second, DAY), period_start(second - HOUR, DAY))
    )
    by_day = (
        timestamped.groupBy("user_id", "second")
        .count()
        .withColumn("day", explode(days))
    )

    def cumulative_count(offset: int) -> Column:
        window = Window.partitionBy("user_id", "day").orderBy("second")
        return or_zero(
            F.sum("count").over(window.rangeBetween(Window.unboundedPreceding, offset))
        )

    # Subtracting two running totals takes linear time, whereas a sliding frame would be recomputed for every row.
    rolling_counts = by_day.withColumn(
        "peak_tweets", cumulative_count(HOUR - 1) - cumulative_count(-1)
    )
    same_day_counts = rolling_counts.filter(col("day") == period_start(second, DAY))
    peaks = first_per_group(
        same_day_counts, ["user_id"], [desc("peak_tweets"), "second"]
    )
    return totals.join(peaks, "user_id").select(
        "user_id",
        "tweet_count",
        "peak_tweets",
        timestamp_seconds(second).alias("peak_start"),
        "repeated_texts",
    )


def reply_response_times(edges: DataFrame) -> DataFrame:
    """Count the replies each account receives and answers within a day, with median and maximum response latency."""
    replies = edges.filter(
        (col("tweet_type") == REPLY) & (col("sender_id") != col("recipient_id"))
    )
    latencies = _reply_latencies(
        filter_valid_timestamps(replies)
        .groupBy("sender_id", "recipient_id", "second")
        .count()
    )
    agg_exprs = alias_columns(
        replies_received=F.sum("weight"),
        answered=or_zero(F.max("total_weight")),
        median_wait=median("wait"),
        max_wait=F.max("wait"),
    )
    return (
        histogram(latencies, ["user_id"], "wait", "count")
        .groupBy("user_id")
        .agg(*agg_exprs)
    )


def recent_top_contacts(
    edges: DataFrame, limit: int = 10, half_life: int = WEEK
) -> DataFrame:
    """Return each user's top contacts by exponentially decayed interaction weight, with ``half_life`` in seconds."""
    pairs = filter_valid_timestamps(
        edges_to_pairs(edges).filter(col("user_id") != col("contacted_user_id"))
    )
    interactions = snapshot(
        pairs.select(*PAIR_KEY, "tweet_type", "second"), now=F.max("second")
    )
    age = lit(interactions.metrics["now"]) - col("second")
    decayed_weight = when(col("tweet_type") == REPLY, REPLY_WEIGHT).otherwise(
        1
    ) * F.pow(lit(0.5), age / half_life)
    strengths = interactions.rows.groupBy(PAIR_KEY).agg(
        round_half_up(F.sum(decayed_weight), 6).alias("strength")
    )
    top_contacts = top_per_group(
        strengths, ["user_id"], [desc("strength"), desc("contacted_user_id")], limit
    )
    return top_contacts.select("user_id", "rank", "contacted_user_id", "strength")


def _reply_latencies(replies: DataFrame) -> DataFrame:
    """Add ``wait``, the seconds until ``user_id`` responds to each received reply, or null if not within a day."""
    second = col("second")
    day_start = period_start(col("second"), DAY)

    def build_event(
        responder: str, initiator: str, day: Column, is_response: bool
    ) -> Column:
        return named_struct(
            user_id=responder, asker=initiator, day=day, is_answer=lit(is_response)
        )

    # Emit each reply as an incoming event, and as a possible response to replies from the same or previous day.
    events = explode_structs(
        build_event("recipient_id", "sender_id", day_start, is_response=False),
        build_event("sender_id", "recipient_id", day_start, is_response=True),
        build_event("sender_id", "recipient_id", day_start - DAY, is_response=True),
    )
    desc_window = Window.partitionBy("user_id", "asker", "day").orderBy(
        desc("second"), "is_answer"
    )
    latency = F.min(when(col("is_answer"), second)).over(desc_window) - second
    timeline = replies.select("second", "count", events).withColumn(
        "wait", when(latency <= DAY, latency)
    )
    return timeline.filter(~col("is_answer"))

"""Data quality reports for the input feed: rejected lines, schema drift, conflicting duplicates and late arrivals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    col,
    count,
    explode,
    inline,
    lit,
    lower,
    min_by,
    reverse,
    size,
    struct,
    transform,
    unix_seconds,
    when,
)

from kithrank.functions import json_text
from kithrank.functions.numbers import MAX_EXACT_IN_FLOAT, nearest_float
from kithrank.functions.rows import (
    all_matching_rules,
    optimization_barrier,
    alias_columns,
    named_struct,
    explode_structs,
)
from kithrank.functions.text import hashtag_hits
from kithrank.functions.times import DAY, HOUR, utc_day
from kithrank.operators.cleaning import (
    MALFORMED,
    WRONG_LANGUAGE,
    validate_lines,
    filter_valid_deliveries,
    filter_valid_timestamps,
)
from kithrank.operators.quantiles import histogram, percentile
from kithrank.operators.skew import find_hot_keys, salted_join
from kithrank.schemas import TWEET_SCHEMA
from kithrank.sources.scratch import materialize


def ingest_report_by_file(lines: DataFrame) -> DataFrame:
    """Count each file's lines by ingestion outcome. A tweet counts as new in the file with its first valid line."""
    reason = col("reason")
    validated = validate_lines(lines).select(
        "line_id",
        "file_name",
        "reason",
        *alias_columns(
            source="file_name", valid_id=when(reason.isNull(), col("tweet_id"))
        ),
    )
    # Use grouping sets to parse once for both aggregations: lines per file and reason, and each tweet's first file.
    counts = validated.groupingSets(
        [["source", "reason"], ["valid_id"]], "source", "reason", "valid_id"
    ).agg(*alias_columns(file_name=min_by("file_name", "line_id"), lines=count("*")))

    def count_lines(condition: Column) -> Column:
        return F.sum(
            when(col("source").isNotNull() & condition, col("lines")).otherwise(0)
        )

    return counts.groupBy("file_name").agg(
        *alias_columns(
            total_lines=count_lines(lit(True)),
            malformed=count_lines(reason == MALFORMED),
            invalid=count_lines(~reason.isin(MALFORMED, WRONG_LANGUAGE)),
            wrong_language=count_lines(reason == WRONG_LANGUAGE),
            duplicates=count_lines(reason.isNull()) - count("valid_id"),
            new_tweets=count("valid_id"),
        )
    )


def profile_tweet_fields(lines: DataFrame) -> DataFrame:
    """Profile top-level JSON fields by name and type, with line counts and first- and last-seen timestamps."""
    line, fields = col("line"), col("members")
    field_types = when(json_text.is_one_object(line), json_text.member_types(line))
    # For duplicate JSON keys, keep the last value by reversing the array and taking the first occurrence.
    reversed_fields = lines.select(
        "received_at", optimization_barrier(reverse(field_types)).alias("members")
    )
    with_names = reversed_fields.select(
        "received_at", fields.field_name.alias("names"), "members"
    )
    deduped_fields = F.filter(
        fields,
        lambda field, index: array_position("names", field.field_name) == index + 1,
    )
    return (
        with_names.select("received_at", inline(deduped_fields))
        .groupBy("field_name", "json_type")
        .agg(
            *alias_columns(
                line_count=count("*"),
                first_seen=F.min("received_at"),
                last_seen=F.max("received_at"),
            )
        )
    )


def conflicting_tweet_copies(deliveries: DataFrame) -> DataFrame:
    """Find tweets whose valid duplicates conflict, and list the columns that differ."""
    duplicate_ids = (
        deliveries.groupBy("tweet_id")
        .count()
        .filter(col("count") > 1)
        .select("tweet_id")
    )
    versions = filter_valid_deliveries(deliveries).groupBy(TWEET_SCHEMA.names).count()
    candidates = salted_join(
        materialize(duplicate_ids),
        versions,
        ["tweet_id"],
        find_hot_keys(deliveries, ["tweet_id"]),
    )
    # Wrap each column in a struct so that min and max do not skip nulls.
    differs = {
        name: F.min(struct(name)) != F.max(struct(name))
        for name in sorted(TWEET_SCHEMA.names[1:])
    }
    agg_exprs = alias_columns(
        copies=F.sum("count"),
        versions=count("*"),
        differing=array_join(all_matching_rules(differs), ","),
    )
    return candidates.groupBy("tweet_id").agg(*agg_exprs).filter(col("versions") > 1)


def float_id_collisions(tweets: DataFrame) -> DataFrame:
    """Find tweet and account IDs that collide when converted to a 64-bit float."""
    id_kinds = {
        "tweet_id": "tweet",
        "user_id": "user",
        "reply_to_user_id": "user",
        "rt_user_id": "user",
    }
    exact_id = col("exact_id")
    ids = tweets.select(
        explode_structs(
            *(
                named_struct(kind=lit(kind), exact_id=name)
                for name, kind in id_kinds.items()
            )
        )
    )
    unsafe_ids = ids.filter(
        (exact_id >= MAX_EXACT_IN_FLOAT) | (exact_id <= -MAX_EXACT_IN_FLOAT)
    ).distinct()
    # At most 1,025 integers round to the same float, which bounds the window partition size.
    group_size = count("*").over(Window.partitionBy("kind", "rounded_id"))
    rounded = unsafe_ids.withColumn("rounded_id", nearest_float(exact_id))
    return rounded.withColumn("group_size", group_size).filter(col("group_size") > 1)


def arrival_delay_by_day(deliveries: DataFrame) -> DataFrame:
    """Summarize arrival delay by posting date to help decide when a day's data is complete."""
    second = col("second")
    delays = filter_valid_timestamps(deliveries).select(
        *alias_columns(
            tweet_day=utc_day(second), delay=unix_seconds("received_at") - second
        )
    )

    def count_late_arrivals(threshold_seconds: int) -> Column:
        return F.sum(when(col("delay") > threshold_seconds, col("weight")).otherwise(0))

    agg_exprs = alias_columns(
        deliveries=F.sum("weight"),
        p50_seconds=percentile("delay", 50),
        p99_seconds=percentile("delay", 99),
        max_seconds=F.max("delay"),
        over_hour=count_late_arrivals(HOUR),
        over_day=count_late_arrivals(DAY),
    )
    return (
        histogram(delays, ["tweet_day"], "delay", lit(1))
        .groupBy("tweet_day")
        .agg(*agg_exprs)
    )


def hashtag_text_mismatches(tweets: DataFrame) -> DataFrame:
    """Find tags whose count in a tweet's ``hashtags`` differs from the count a request would find in its text."""
    tag = col("hashtag")
    lowercased = tweets.select(
        "tweet_id",
        *alias_columns(text=lower("text"), tags=transform("hashtags", lower)),
    )
    counts = alias_columns(
        listed=size(F.filter("tags", lambda x: x == tag)).cast("long"),
        in_text=hashtag_hits(col("text"), tag),
    )
    tweet_tags = lowercased.withColumn(
        "hashtag", explode(array_distinct("tags"))
    ).filter(tag != "")
    return tweet_tags.select("tweet_id", "hashtag", *counts).filter(
        col("listed") != col("in_text")
    )

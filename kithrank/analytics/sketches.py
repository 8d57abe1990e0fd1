"""Approximate aggregations using mergeable sketches of bounded size."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
)

from kithrank.functions.rows import alias_columns
from kithrank.functions.times import utc_week
from kithrank.operators.cleaning import filter_valid_timestamps
from kithrank.operators.contacts import edges_to_pairs
from kithrank.operators.hashtags import extract_hashtags
from kithrank.sources.files import staged_folder

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14
# Tracking this many tags keeps the count error below 0.1% of total occurrences.
_TRACKED_TAGS = 5000


def write_audience_sketches(edges: DataFrame, path: str) -> DataFrame:
    """Write one HyperLogLog sketch of distinct senders per account and week to ``path``, and read them back."""
    weekly = filter_valid_timestamps(edges_to_pairs(edges)).groupBy(
        "user_id", utc_week(col("second")).alias("week_start")
    )
    sketches = weekly.agg(
        hll_sketch_agg("contacted_user_id", _REGISTER_BITS).alias("sketch")
    )
    with staged_folder(edges.sparkSession, path) as staging_path:
        sketches.write.parquet(staging_path)
    return edges.sparkSession.read.schema(sketches.schema).parquet(path)


def weekly_audience(sketches: DataFrame) -> DataFrame:
    """Estimate each account's weekly and cumulative distinct senders without rescanning the tweets."""
    cumulative = hll_union_agg("sketch").over(
        Window.partitionBy("user_id").orderBy("week_start")
    )
    estimates = alias_columns(
        week_senders=hll_sketch_estimate("sketch"),
        senders_to_date=hll_sketch_estimate(cumulative),
    )
    return sketches.select("user_id", "week_start", *estimates)


def heavy_hitter_hashtags(
    tweets: DataFrame, min_share: float = 0.01, tolerance: float = 0.001
) -> DataFrame:
    """Find hashtags that make up at least ``min_share`` of their language's hashtag occurrences.

    Hashtags up to ``tolerance`` below that share may also be returned. Each task keeps one frequent-items sketch
    per language, and only those sketches are shuffled.
    """
    threshold = min_share - tolerance
    top_k = call_function(
        "approx_top_k",
        col("hashtag"),
        lit(math.ceil(1 / threshold)),
        lit(_TRACKED_TAGS),
    )
    summaries = (
        extract_hashtags(tweets)
        .groupBy("lang")
        .agg(*alias_columns(frequent=top_k, lang_uses=count("*")))
    )
    estimates = summaries.select(
        "lang", inline("frequent").alias("hashtag", "estimated_uses"), "lang_uses"
    )
    return estimates.filter(col("estimated_uses") >= threshold * col("lang_uses"))

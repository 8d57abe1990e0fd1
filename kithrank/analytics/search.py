"""Multi-phrase substring search over tweets without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    floor,
    length,
    lit,
    sequence,
    substr,
    xxhash64,
)

from kithrank.functions.rows import optimization_barrier, alias_columns
from kithrank.operators.cleaning import sanitize_text
from kithrank.operators.requests import filter_valid_requests
from kithrank.operators.sieve import sieved
from kithrank.session import use_all_cores
from kithrank.sources.scratch import snapshot


def phrase_reach(requests: DataFrame, tweets: DataFrame) -> DataFrame:
    """Count the requests, matching tweets and occurrences (including overlaps) of each requested phrase.

    Each phrase is keyed by the hash of its longest prefix of 1, 4, 16, ... bytes. Every text offset is prefiltered
    against these hashes. The remaining candidates are joined to the phrases with just enough text to verify a match.
    """
    phrase_counts = (
        filter_valid_requests(requests).groupBy("phrase").agg(count("*").alias("calls"))
    )
    phrase_bytes = col("phrase").cast("binary")
    text_bytes = col("bytes")
    start = col("start")
    width = col("width")
    prefix_width = F.pow(
        lit(4), floor((length(F.bin(length(phrase_bytes))) - 1) / 2)
    ).cast("int")
    hashed = phrase_counts.withColumn("width", prefix_width).withColumn(
        "opening", xxhash64(substr(phrase_bytes, lit(1), width))
    )
    phrases = snapshot(hashed, widths=collect_set(width))

    texts = sanitize_text(use_all_cores(tweets.select("tweet_id", "text")), ["text"])
    candidates = (
        texts.select(
            "tweet_id", optimization_barrier(col("text").cast("binary")).alias("bytes")
        )
        .withColumn(
            "width", explode(lit(list(phrases.metrics["widths"])).cast("array<int>"))
        )
        .filter(width <= length(text_bytes))
        .withColumn("start", explode(sequence(lit(1), length(text_bytes) - width + 1)))
        .withColumn("opening", xxhash64(substr(text_bytes, start, width)))
        .transform(sieved, phrases.rows, "opening")
        .select(
            "tweet_id",
            "opening",
            substr(text_bytes, start, 4 * width - 1).alias("ahead"),
        )
    )
    matches = candidates.join(phrases.rows, "opening").filter(
        substr("ahead", lit(1), length(phrase_bytes)) == phrase_bytes
    )
    totals = matches.groupBy("phrase").agg(
        *alias_columns(tweet_count=count_distinct("tweet_id"), hits=count("*"))
    )
    return (
        phrases.rows.select("phrase", "calls").join(totals, "phrase", "left").fillna(0)
    )

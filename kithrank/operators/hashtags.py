"""Hashtag extraction, stop list filtering, counts per author and overlap between accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, transform, when

from kithrank.functions.numbers import or_zero
from kithrank.functions.rows import alias_columns
from kithrank.functions.text import fold_ascii, strip
from kithrank.operators.skew import salted_join
from kithrank.schemas import PAIR_KEY, USER_HASHTAGS
from kithrank.sources.scratch import materialize


def normalized_tags() -> Column:
    """Return a tweet's non-empty hashtags with only ASCII letters lowercased, preserving order and duplicates."""
    return transform(F.filter("hashtags", lambda tag: tag != ""), fold_ascii)


def extract_hashtags(tweets: DataFrame) -> DataFrame:
    """Explode ``hashtags`` into one ``hashtag`` per row, normalized as in ``normalized_tags``. Other columns are kept."""
    exploded = tweets.withColumn("hashtag", explode("hashtags")).drop("hashtags")
    return exploded.filter(col("hashtag") != "").withColumn(
        "hashtag", fold_ascii("hashtag")
    )


def parse_stop_list(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``line`` of a stop list into a ``hashtag``. A leading # is not stripped."""
    return lines.select(fold_ascii(strip("line")).alias("hashtag")).filter(
        col("hashtag") != ""
    )


def drop_stop_hashtags(tags: DataFrame, stop: DataFrame) -> DataFrame:
    """Remove the rows whose ``hashtag`` is on the stop list. Spark broadcasts the list if it is small."""
    return tags.join(stop, "hashtag", "left_anti")


def counted_hashtags(tweets: DataFrame, stop: DataFrame) -> DataFrame:
    """Return one row per hashtag occurrence, excluding tags on the stop list."""
    return drop_stop_hashtags(extract_hashtags(tweets), stop)


def user_hashtag_counts(tags: DataFrame) -> DataFrame:
    """Build the ``user_hashtags`` table: occurrence counts per author and tag."""
    return tags.groupBy(USER_HASHTAGS.key).agg(count("*").alias("tag_count"))


def filter_used_tags(user_hashtags: DataFrame) -> DataFrame:
    """Keep the rows of ``user_hashtags`` with a positive ``tag_count``."""
    return user_hashtags.filter(col("tag_count") > 0)


def common_tags(pairs: DataFrame, tags: DataFrame, value: str) -> DataFrame:
    """Return one row per account pair and shared ``hashtag``.

    ``pairs`` consists of two ID columns, and ``tags`` has one row per ``user_id`` and ``hashtag``. The result
    adds each account's ``value`` for the tag (``first_value``, ``second_value``) and its number of tags
    (``first_size``, ``second_size``).

    The tag is never the only join key. Tags from the smaller tag set are looked up in the larger one, so
    the cost of each pair depends on its smaller set, even if an account has millions of tags and contacts.
    """
    first_id_col, second_id_col = pairs.columns
    tags = tags.select("user_id", "hashtag", value)
    sizes = materialize(tags.groupBy("user_id").count())
    pairs_with_sizes = pairs.join(
        sizes.toDF(first_id_col, "first_size"), first_id_col
    ).join(sizes.toDF(second_id_col, "second_size"), second_id_col)
    first_is_smaller = col("first_size") <= col("second_size")

    def choose_by_size(if_first_smaller: str, otherwise: str) -> Column:
        return when(first_is_smaller, col(if_first_smaller)).otherwise(col(otherwise))

    oriented_pairs = pairs_with_sizes.withColumns(
        {
            "_smaller": choose_by_size(first_id_col, second_id_col),
            "_larger": choose_by_size(second_id_col, first_id_col),
        }
    )
    candidate_tags = salted_join(
        oriented_pairs, tags.toDF("_smaller", "hashtag", "_smaller_value"), ["_smaller"]
    )
    shared_tags = candidate_tags.join(
        tags.toDF("_larger", "hashtag", "_larger_value"), ["_larger", "hashtag"]
    )
    value_columns = alias_columns(
        first_value=choose_by_size("_smaller_value", "_larger_value"),
        second_value=choose_by_size("_larger_value", "_smaller_value"),
    )
    return shared_tags.select(
        first_id_col,
        second_id_col,
        "hashtag",
        "first_size",
        "second_size",
        *value_columns
    )


def shared_hashtag_overlap(contacts: DataFrame, user_hashtags: DataFrame) -> DataFrame:
    """Compute the number of shared tags, their total occurrences and the Jaccard index for each contact pair."""
    pairs = contacts.select(PAIR_KEY)
    shared_count = count("*")
    metrics = {
        "shared_tags": shared_count,
        "shared_uses": F.sum(col("first_value").cast("long") + col("second_value")),
        "jaccard": shared_count
        / (F.max("first_size") + F.max("second_size") - shared_count),
    }
    overlap = (
        common_tags(pairs, filter_used_tags(user_hashtags), "tag_count")
        .groupBy(PAIR_KEY)
        .agg(*alias_columns(**metrics))
    )
    return pairs.join(overlap, PAIR_KEY, "left").withColumns(
        {name: or_zero(name) for name in metrics}
    )

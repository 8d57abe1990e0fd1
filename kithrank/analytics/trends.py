"""Hashtag analytics: stop list impact, trends, co-occurrence, top users and spread."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    sort_array,
    struct,
    timestamp_seconds,
    unix_date,
    when,
)

from kithrank.functions.numbers import or_zero
from kithrank.functions.rows import alias_columns
from kithrank.functions.times import utc_day
from kithrank.graph.links import links
from kithrank.operators.cleaning import filter_valid_timestamps
from kithrank.operators.hashtags import (
    common_tags,
    counted_hashtags,
    extract_hashtags,
    normalized_tags,
)
from kithrank.operators.skew import lookup_join, salted_join, top_overall, top_per_group
from kithrank.schemas import PAIR_KEY
from kithrank.sources.scratch import materialize, snapshot

_BASELINE_DAYS = 7


def stop_list_impact(tweets: DataFrame, stop: DataFrame) -> DataFrame:
    """Count the uses, tweets and authors each stop list entry affects. ``stop`` has one row per line of the list."""
    excluded_uses = extract_hashtags(tweets).join(stop, "hashtag", "left_semi")
    per_tweet = excluded_uses.groupBy("tweet_id", "user_id", "hashtag").count()
    impact = per_tweet.groupBy("hashtag").agg(
        *alias_columns(
            uses=F.sum("count"),
            tweet_count=count("*"),
            authors=count_distinct("user_id"),
        )
    )
    return (
        stop.groupBy("hashtag")
        .agg(count("*").alias("list_lines"))
        .join(impact, "hashtag", "left")
        .fillna(0)
    )


def propose_stop_list(tweets: DataFrame, stop: DataFrame, size: int = 100) -> DataFrame:
    """Return the top ``size`` hashtags by distinct authors, flagging those already on the stop list."""
    tag = col("hashtag")
    # Append a null tag to every tweet so the same aggregation also yields the total author count.
    uses = tweets.select(
        "user_id", explode(array_append(normalized_tags(), lit(None))).alias("hashtag")
    )
    author_counts = snapshot(
        uses.groupBy("hashtag").agg(count_distinct("user_id").alias("authors")),
        all_authors=F.max("authors"),
    )
    ranked = top_overall(
        author_counts.rows.filter(tag.isNotNull()), [desc("authors"), tag], size
    )
    return ranked.join(
        stop.distinct().withColumn("listed", lit(True)), "hashtag", "left"
    ).select(
        "hashtag",
        "rank",
        "authors",
        *alias_columns(
            author_share=col("authors") / lit(author_counts.metrics["all_authors"]),
            already_listed=col("listed").isNotNull(),
        ),
    )


def trending_hashtags(tweets: DataFrame, stop: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's top hashtags by growth in distinct authors relative to the previous seven days."""
    uses = counted_hashtags(filter_valid_timestamps(tweets), stop).withColumn(
        "tweet_day", utc_day(col("second"))
    )
    daily = uses.groupBy("tweet_day", "hashtag").agg(
        count_distinct("user_id").alias("authors")
    )
    baseline_window = (
        Window.partitionBy("hashtag")
        .orderBy(unix_date("tweet_day"))
        .rangeBetween(-_BASELINE_DAYS, -1)
    )
    with_baseline = daily.withColumn(
        "prior_authors", or_zero(F.sum("authors").over(baseline_window))
    )
    # Add-one smoothing (one extra author per baseline day) avoids division by zero for new hashtags.
    scored = with_baseline.withColumn(
        "rise",
        _BASELINE_DAYS * col("authors") / (col("prior_authors") + _BASELINE_DAYS),
    )
    top = top_per_group(
        scored, ["tweet_day"], [desc("rise"), desc("authors"), "hashtag"], limit
    )
    return top.select(
        "tweet_day", "rank", "hashtag", "authors", "prior_authors", "rise"
    )


def hashtag_cooccurrence(tweets: DataFrame, stop: DataFrame) -> DataFrame:
    """Return hashtag pairs that co-occur in at least two tweets, with their lift.

    Before pairs are generated, tweets with identical tag sets are collapsed into one weighted basket, and
    tags below the minimum support are pruned.
    """
    tags = sort_array(collect_set("hashtag")).alias("tags")
    per_tweet = counted_hashtags(tweets, stop).groupBy("tweet_id").agg(tags)
    baskets = snapshot(
        per_tweet.groupBy("tags").agg(
            *alias_columns(basket=F.min("tweet_id"), copies=count("*"))
        ),
        tweets=F.sum("copies"),
    )
    basket_items = baskets.rows.select(
        "basket",
        "copies",
        *alias_columns(width=F.size("tags"), hashtag=explode("tags")),
    )
    widest_basket = F.max(when(col("copies") == 1, struct("width", "basket"))).basket
    per_tag = basket_items.groupBy("hashtag").agg(
        *alias_columns(tweets=F.sum("copies"), widest=widest_basket)
    )
    eligible = lookup_join(
        basket_items.filter(col("width") > 1),
        per_tag.filter(col("tweets") > 1),
        ["hashtag"],
    )

    support_product = col("tweets_a").cast("double") * col("tweets_b")
    lift = (
        col("together").cast("double")
        * lit(baskets.metrics["tweets"])
        / support_product
    )
    frequent_pairs = _count_repeated_pairs(materialize(eligible))
    return frequent_pairs.select(
        "hashtag_a", "hashtag_b", "together", "tweets_a", "tweets_b", lift.alias("lift")
    )


def _count_repeated_pairs(basket_items: DataFrame) -> DataFrame:
    """Count co-occurrences for hashtag pairs that appear in at least two tweets.

    Every such pair also occurs outside its first tag's ``widest`` basket. That basket is therefore skipped during
    pair generation and joined back afterwards, so a tweet with thousands of tags causes no quadratic blowup.
    """
    left_items = basket_items.filter(~col("basket").eqNullSafe(col("widest")))
    right_items = basket_items.select(
        "basket", *alias_columns(hashtag_b="hashtag", tweets_b="tweets")
    )
    pairs = salted_join(left_items, right_items, ["basket"]).filter(
        col("hashtag") < col("hashtag_b")
    )
    pair_counts = pairs.groupBy(
        *alias_columns(hashtag_a="hashtag", tweets_a="tweets"),
        "hashtag_b",
        "tweets_b",
        "widest",
    ).agg(F.sum("copies").alias("elsewhere"))
    widest_lookup = basket_items.select(
        *alias_columns(widest="basket", hashtag_b="hashtag"), "copies"
    )
    joined = pair_counts.join(widest_lookup, ["widest", "hashtag_b"], "left")
    return joined.withColumn("together", col("elsewhere") + or_zero("copies")).filter(
        col("together") > 1
    )


def top_users_per_hashtag(tags: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top users of each hashtag with their share of its total uses."""
    top = top_per_group(tags, ["hashtag"], [desc("tag_count"), desc("user_id")], limit)
    totals = tags.groupBy("hashtag").agg(
        *alias_columns(tag_users=count("*"), uses=F.sum("tag_count"))
    )
    return top.join(totals, "hashtag").select(
        "hashtag",
        "rank",
        "user_id",
        "tag_count",
        "tag_users",
        (col("tag_count") / col("uses")).alias("use_share"),
    )


def hashtag_spread(
    tweets: DataFrame, stop: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Count each hashtag's adopters and how many of them replied to or retweeted an earlier adopter."""
    uses = counted_hashtags(filter_valid_timestamps(tweets), stop)
    adoptions = materialize(
        uses.groupBy("user_id", "hashtag").agg(F.min("second").alias("second"))
    )
    linked_adoptions = common_tags(
        links(contacts).select(PAIR_KEY), adoptions, "second"
    )
    later_adoptions = linked_adoptions.filter(col("first_value") < col("second_value"))
    exposed = later_adoptions.groupBy("hashtag").agg(
        count_distinct("contacted_user_id").alias("exposed")
    )
    first_adoption = F.min(struct("second", "user_id"))
    adoption_stats = adoptions.groupBy("hashtag").agg(
        *alias_columns(adopters=count("*"), first=first_adoption)
    )
    return adoption_stats.join(exposed, "hashtag", "left").select(
        "hashtag",
        "adopters",
        *alias_columns(
            exposed=or_zero("exposed"),
            first_used_at=timestamp_seconds("first.second"),
            first_user_id="first.user_id",
        ),
    )

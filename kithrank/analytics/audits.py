"""Data quality audits for the serving tables: missing rows, key collisions, stale texts and change detection."""

from functools import reduce

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    regexp_replace,
    replace,
    struct,
    when,
)

from kithrank.functions.numbers import or_zero
from kithrank.functions.rows import (
    all_matching_rules,
    first_matching_rule,
    alias_columns,
    named_struct,
    explode_structs,
)
from kithrank.functions.scores import interaction_weight
from kithrank.functions.times import posted_second
from kithrank.operators.contacts import edges_to_pairs
from kithrank.schemas import (
    CONTACT_TWEETS,
    CONTACTS,
    PAIR_KEY,
    SERVING_LAYOUTS,
    TEXT_SEPARATOR,
    TWEET_TYPES,
    Layout,
    ServingTables,
)

# Size limits of typical serving database column types: VARCHAR(255), TEXT, MEDIUMTEXT and INT.
_LIMITS = {
    "screen_name": (length, 255),
    "hashtag": (length, 255),
    "description": (octet_length, 2**16 - 1),
    "tweet_text": (octet_length, 2**24 - 1),
    "all_tweet_texts": (octet_length, 2**24 - 1),
    "reply_count": (col, 2**31 - 1),
    "retweet_count": (col, 2**31 - 1),
    "tag_count": (col, 2**31 - 1),
}


def serving_integrity_audit(tables: ServingTables) -> DataFrame:
    """Return one row per pair and ``problem`` that would leave the pair missing or incomplete in a response."""
    contacts = tables.contacts.fillna(0, CONTACTS.values).withColumn(
        "is_contact", lit(True)
    )
    senders = tables.users.select(
        *alias_columns(contacted_user_id="user_id", has_profile=lit(True))
    )
    pairs = contacts.join(senders, "contacted_user_id", "left").join(
        _text_summary(tables.contact_tweets), PAIR_KEY, "full"
    )

    def is_missing_text(tweet_type: str) -> Column:
        return (col(f"{tweet_type}_count") > 0) & (or_zero(f"{tweet_type}_shown") == 0)

    def has_count_mismatch(tweet_type: str) -> Column:
        return col(f"{tweet_type}_texts") != col(f"{tweet_type}_count")

    checks = {
        "no_profile": col("is_contact") & col("has_profile").isNull(),
        "no_weight": col("is_contact") & (interaction_weight("double") <= 0),
        "no_reply_text": is_missing_text("reply"),
        "no_retweet_text": is_missing_text("retweet"),
        "no_contact": col("is_contact").isNull(),
        "count_mismatch": has_count_mismatch("reply") | has_count_mismatch("retweet"),
    }
    return pairs.select(*PAIR_KEY, explode(all_matching_rules(checks)).alias("problem"))


def hashtag_key_collisions(user_hashtags: DataFrame) -> DataFrame:
    """Find each account's hashtags whose keys would collide under a case- and accent-insensitive collation."""
    normalized = user_hashtags.withColumns(
        {
            "loose_form": _normalize_hashtag(col("hashtag")),
            "tag_count": or_zero("tag_count").cast("long"),
        }
    )
    agg_exprs = alias_columns(
        spellings=count("*"),
        main_spelling=min_by("hashtag", struct(-col("tag_count"), "hashtag")),
        total_count=F.sum("tag_count"),
        lost_count=F.sum("tag_count") - F.max("tag_count"),
    )
    return (
        normalized.groupBy("user_id", "loose_form")
        .agg(*agg_exprs)
        .filter(col("spellings") > 1)
    )


def text_load_hazards(tables: ServingTables) -> DataFrame:
    """Count values that would not load intact through a bulk text loader, by table, column and ``problem``.

    Database loaders treat backslashes as escapes and tabs or line breaks as delimiters, and they truncate
    values that exceed the column size. ``first_user_id`` identifies an example.
    """

    def check_table(layout: Layout) -> DataFrame:
        bounded_columns = [name for name in layout.columns if name in _LIMITS]
        checks = (
            named_struct(column_name=lit(name), problems=_export_risk_flags(name))
            for name in bounded_columns
        )
        return tables.rows(layout).select(
            lit(layout.name).alias("tbl"), "user_id", explode_structs(*checks)
        )

    violations = reduce(
        DataFrame.unionByName, map(check_table, SERVING_LAYOUTS)
    ).withColumn("problem", explode("problems"))
    agg_exprs = alias_columns(affected=count("*"), first_user_id=F.min("user_id"))
    return violations.groupBy("tbl", "column_name", "problem").agg(*agg_exprs)


def stale_contact_texts(edges: DataFrame) -> DataFrame:
    """Find pairs for which ordering ``created_at`` as a string selects a tweet other than the latest."""
    timestamped = edges_to_pairs(edges).withColumn(
        "second", posted_second(col("created_at"))
    )
    selected_tweets = timestamped.groupBy(CONTACT_TWEETS.key).agg(
        *alias_columns(
            shown=F.max(struct("created_at", "tweet_id", "second")),
            newest=F.max(struct("second", "tweet_id")),
        )
    )
    return selected_tweets.filter(
        col("shown.tweet_id") != col("newest.tweet_id")
    ).select(
        *CONTACT_TWEETS.key,
        *alias_columns(
            shown_tweet_id="shown.tweet_id",
            newest_tweet_id="newest.tweet_id",
            seconds_behind=col("newest.second") - col("shown.second"),
        ),
    )


def contacts_change_feed(old_contacts: DataFrame, new_contacts: DataFrame) -> DataFrame:
    """Compute the inserts, updates and deletes between two versions of ``contacts``."""

    def nest_counts(contacts: DataFrame, alias: str) -> DataFrame:
        counts = (or_zero(name).cast("long").alias(name) for name in CONTACTS.values)
        return contacts.select(*PAIR_KEY, struct(*counts).alias(alias))

    before, after = col("old"), col("new")
    change_type = first_matching_rule(
        {"insert": before.isNull(), "delete": after.isNull(), "update": before != after}
    )
    counts = (
        col(side)[name].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in CONTACTS.values
    )
    joined = nest_counts(old_contacts, "old").join(
        nest_counts(new_contacts, "new"), PAIR_KEY, "full"
    )
    return joined.filter(~before.eqNullSafe(after)).select(
        *PAIR_KEY, change_type.alias("change_type"), *counts
    )


def _text_summary(contact_tweets: DataFrame) -> DataFrame:
    """Count non-null display texts and text history entries per pair and tweet type."""
    history = col("all_tweet_texts")
    history_size = (
        1 + octet_length(history) - octet_length(replace(history, lit(TEXT_SEPARATOR)))
    )
    agg_exprs = {}
    for tweet_type in TWEET_TYPES:
        matches_type = col("tweet_type") == tweet_type
        agg_exprs[f"{tweet_type}_shown"] = count_if(
            matches_type & col("tweet_text").isNotNull()
        )
        agg_exprs[f"{tweet_type}_texts"] = F.max(when(matches_type, history_size))
    return contact_tweets.groupBy(PAIR_KEY).agg(*alias_columns(**agg_exprs))


def _export_risk_flags(name: str) -> Column:
    size_fn, limit = _LIMITS[name]
    text = col(name).cast("string")
    return all_matching_rules(
        {
            "backslash": text.contains("\\"),
            "separator": text.rlike(r"[\t\n\r]"),
            "too_large": size_fn(name) > limit,
        }
    )


def _normalize_hashtag(tag: Column) -> Column:
    # Spark has no built-in Unicode decomposition, so use an Arrow UDF for that step.
    decompose = arrow_udf(lambda tags: pc.utf8_normalize(tags, "NFD"), "string")
    return lower(regexp_replace(decompose(tag), r"\p{Mn}", ""))

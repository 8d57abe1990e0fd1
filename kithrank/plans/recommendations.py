"""Generate recommendations for a table of requests in a single batch job.

Each request asks for accounts to recommend to a user. Its candidates are the accounts that replied to or retweeted
that user, and each is scored as

    ln(1 + 2 * replies + retweets) * (1 + ln(1 + phrase hits + hashtag hits))

where hits are counted only in the candidate's display text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, split, xxhash64

from kithrank.functions.numbers import or_zero
from kithrank.functions.scores import match_boost
from kithrank.operators.candidates import (
    attach_profiles,
    choose_text,
    lookup_contacts,
    lookup_texts,
    attach_contact_texts,
)
from kithrank.operators.hashtags import common_tags, filter_used_tags
from kithrank.operators.requests import (
    QUERY_KEY,
    dedupe_requests,
    request_status,
    filter_valid_requests,
)
from kithrank.operators.responses import RESPONSE_FIELDS, render_responses
from kithrank.operators.scoring import (
    count_keyword_matches,
    rank_candidates,
    score_candidates,
    score_interactions,
)
from kithrank.operators.sieve import sieved
from kithrank.operators.skew import HotKeys, find_hot_join_keys, salted_join
from kithrank.schemas import BOTH, PAIR_KEY, TEXT_SEPARATOR, ServingTables
from kithrank.session import estimate_partitions
from kithrank.sources.scratch import materialize

RECOMMENDATION_COLUMNS = ["request_id", "rank", *RESPONSE_FIELDS, "score"]

_WORTH_SIEVING_BYTES = 64 << 20


class Candidates:
    """Recommendation candidates for valid requests, at each stage from lookup to ranking.

    ``contacts`` is the output of ``attach_contact_texts``. ``hot_users`` have so many requests and contacts that their
    rows are distributed across tasks by a separate plan, so input shared by both plans is materialized first.
    """

    def __init__(
        self, valid_requests: DataFrame, contacts: DataFrame, hot_users: HotKeys
    ):
        scored_contacts = score_interactions(contacts)
        self.long_lists = hot_users.large_groups()
        contact_lookup = materialize(scored_contacts) if hot_users else scored_contacts
        self.shown = choose_text(
            lookup_contacts(valid_requests, contact_lookup, hot_users)
        )

    @classmethod
    def of(cls, valid_requests: DataFrame, tables: ServingTables) -> "Candidates":
        return cls(
            valid_requests,
            _lookup_contacts_with_texts(valid_requests, tables),
            find_hot_join_keys(valid_requests, tables.contacts, ["user_id"]),
        )

    @property
    def scored(self) -> DataFrame:
        return score_candidates(count_keyword_matches(self.shown))

    @property
    def ranked(self) -> DataFrame:
        return rank_candidates(self.scored, self.long_lists)


def recommend(
    requests: DataFrame, tables: ServingTables, hashed: bool = False
) -> DataFrame:
    """Return all ranked candidates for each request. Invalid requests produce no rows.

    Set ``hashed`` to replace names, descriptions and texts with 64-bit hashes when results are only compared.
    """
    valid_requests = filter_valid_requests(requests)
    hot_users = find_hot_join_keys(valid_requests, tables.contacts, ["user_id"])
    return recommend_from_contacts(
        valid_requests,
        _lookup_contacts_with_texts(valid_requests, tables),
        hot_users,
        tables.users,
        hashed,
    )


def recommend_from_contacts(
    valid_requests: DataFrame,
    contacts: DataFrame,
    hot_users: HotKeys,
    users: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Rank once per distinct query and join the results back to the requests. Pass ``users`` to attach profiles."""

    def maybe_hash_columns(df: DataFrame, *names: str) -> DataFrame:
        return (
            df.withColumns({name: xxhash64(name) for name in names}) if hashed else df
        )

    candidates = Candidates(dedupe_requests(valid_requests), contacts, hot_users)
    ranked = rank_candidates(
        maybe_hash_columns(candidates.scored, "tweet_text"), candidates.long_lists
    )
    with_profiles = ranked if users is None else attach_profiles(ranked, users)
    query_results = maybe_hash_columns(
        with_profiles, "screen_name", "description"
    ).select(*QUERY_KEY, *RECOMMENDATION_COLUMNS[1:])
    request_keys = valid_requests.select("request_id", *QUERY_KEY)
    return salted_join(
        request_keys,
        materialize(query_results) if hot_users else query_results,
        QUERY_KEY,
        hot_users,
    ).select(RECOMMENDATION_COLUMNS)


def answer_requests(requests: DataFrame, tables: ServingTables) -> DataFrame:
    """Return a plain-text response for each request. Requests with identical parameters are computed once."""
    candidates = Candidates.of(dedupe_requests(filter_valid_requests(requests)), tables)
    ranked = attach_profiles(candidates.ranked, tables.users)
    return render_responses(
        ranked,
        request_status(requests, tables.contacts),
        QUERY_KEY,
        candidates.long_lists,
    )


def keyword_hits(requests: DataFrame, contact_tweets: DataFrame) -> DataFrame:
    """Count each request's phrase and hashtag matches in every display text of the requested types."""
    display_texts = contact_tweets.filter(col("tweet_text").isNotNull()).drop(
        "all_tweet_texts"
    )
    match_counts = count_keyword_matches(
        lookup_texts(filter_valid_requests(requests), display_texts)
    )
    return match_counts.select(
        "request_id", "contacted_user_id", "tweet_type", "phrase_hits", "hashtag_hits"
    )


def recommend_over_all_texts(requests: DataFrame, tables: ServingTables) -> DataFrame:
    """Like ``recommend``, but count hits across each pair's full text history for the requested types."""
    candidates = Candidates.of(filter_valid_requests(requests), tables)
    texts = coalesce(split("all_tweet_texts", TEXT_SEPARATOR), array("tweet_text"))
    histories = tables.contact_tweets.select(
        *PAIR_KEY, "tweet_type", texts.alias("texts")
    )
    requested_histories = candidates.shown.join(histories, PAIR_KEY).filter(
        col("contact_type").isin(BOTH, col("tweet_type"))
    )
    match_counts = count_keyword_matches(
        requested_histories.withColumn("text", explode("texts")), "text"
    )
    totals = match_counts.groupBy("request_id", *PAIR_KEY, "interaction_score").agg(
        F.sum("hits").alias("hits")
    )
    ranked = rank_candidates(score_candidates(totals), candidates.long_lists)
    return ranked.select("request_id", "rank", "contacted_user_id", "hits", "score")


def recommend_with_hashtag_factor(
    requests: DataFrame, tables: ServingTables
) -> DataFrame:
    """Like ``recommend``, but apply an additional boost for hashtags a candidate shares with the user."""
    valid_requests = filter_valid_requests(requests)
    candidates = Candidates.of(valid_requests, tables)
    non_self_pairs = tables.contacts.filter(
        col("user_id") != col("contacted_user_id")
    ).select(PAIR_KEY)
    requested_pairs = non_self_pairs.join(valid_requests, "user_id", "left_semi")
    shared_tag_counts = (
        common_tags(
            requested_pairs, filter_used_tags(tables.user_hashtags), "tag_count"
        )
        .groupBy(PAIR_KEY)
        .count()
    )
    boosted = candidates.shown.join(shared_tag_counts, PAIR_KEY, "left").withColumn(
        "hashtag_factor", match_boost(or_zero("count"))
    )
    ranked = rank_candidates(
        score_candidates(count_keyword_matches(boosted), "hashtag_factor"),
        candidates.long_lists,
    )
    return ranked.select(
        "request_id", "rank", "contacted_user_id", "hashtag_factor", "score"
    )


def _lookup_contacts_with_texts(
    valid_requests: DataFrame, tables: ServingTables
) -> DataFrame:
    """Join contacts to their texts, prefiltering large tables by requested user before the shuffle."""

    def prefilter(df: DataFrame) -> DataFrame:
        return (
            sieved(df, valid_requests, "user_id")
            if estimate_partitions(df, _WORTH_SIEVING_BYTES) > 1
            else df
        )

    return attach_contact_texts(
        prefilter(tables.contacts), prefilter(tables.contact_tweets)
    )

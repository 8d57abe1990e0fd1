"""Scoring and ranking candidates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lower

from kithrank.functions.numbers import round_half_up
from kithrank.functions.scores import (
    SCORE_DECIMALS,
    match_boost,
    interaction_score,
    interaction_weight,
)
from kithrank.functions.text import hashtag_hits, phrase_hits
from kithrank.operators.skew import HotKeys, find_hot_keys, number_rows
from kithrank.sources.scratch import materialize


def score_interactions(contacts: DataFrame) -> DataFrame:
    """Add ``interaction_score`` from the reply and retweet counts, keeping only contacts with a positive weight."""
    return contacts.filter(interaction_weight("double") > 0).withColumn(
        "interaction_score", interaction_score()
    )


def count_phrase_matches(
    candidates: DataFrame, text_col: str = "tweet_text"
) -> DataFrame:
    """Add ``phrase_hits``: the number of occurrences of the request's decoded phrase in ``text_col``."""
    return candidates.withColumn(
        "phrase_hits", phrase_hits(col(text_col), col("phrase"))
    )


def count_hashtag_matches(
    candidates: DataFrame, text_col: str = "tweet_text"
) -> DataFrame:
    """Add ``hashtag_hits``: the number of case-insensitive matches of the request's hashtag in ``text_col``."""
    return candidates.withColumn(
        "hashtag_hits", hashtag_hits(lower(text_col), lower("hashtag"))
    )


def count_keyword_matches(
    candidates: DataFrame, text_col: str = "tweet_text"
) -> DataFrame:
    """Add ``phrase_hits``, ``hashtag_hits`` and their sum as ``hits``."""
    with_hits = count_hashtag_matches(
        count_phrase_matches(candidates, text_col), text_col
    )
    return with_hits.withColumn("hits", col("phrase_hits") + col("hashtag_hits"))


def score_candidates(candidates: DataFrame, factor_col: str | None = None) -> DataFrame:
    """Add the rounded ``score``: the interaction score, multiplied by ``factor_col`` if given and boosted by ``hits``."""
    base_score = (
        col("interaction_score") * col(factor_col)
        if factor_col
        else col("interaction_score")
    )
    return candidates.withColumn(
        "score", round_half_up(base_score * match_boost(col("hits")), SCORE_DECIMALS)
    )


def rank_candidates(scored: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    """Add ``rank`` per request, ordered by descending score, then descending candidate ID. All candidates are kept.

    Pass the requests or users with skewed candidate counts as ``hot_keys``, if known, to avoid counting ``scored``.
    """
    hot_keys = find_hot_keys(scored, ["request_id"]) if hot_keys is None else hot_keys
    order_by = [desc("score"), desc("contacted_user_id")]
    ranked = number_rows(
        materialize(scored) if hot_keys else scored,
        ["request_id"],
        order_by,
        "rank",
        hot_keys,
    )
    return ranked.withColumn("rank", col("rank").cast("int"))

"""Queries that process logged requests, both stage by stage and end to end."""

from pyspark.sql import DataFrame, SparkSession

from kithrank.operators import candidates, requests, responses, scoring
from kithrank.plans import build, end_to_end, recommendations
from kithrank.queries.inputs import Inputs, scratch_database
from kithrank.sources.scratch import materialize, scratch_path

_CANDIDATE_KEY = ["request_id", "contacted_user_id"]


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request's parameters and return the failure reason, if any."""
    return requests.validate_requests(Inputs(spark, data_dir).requests).select(
        "request_id", "reason"
    )


def request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's status and rejection reason, if any."""
    data = Inputs(spark, data_dir)
    return requests.request_status(data.requests, data.contacts).select(
        "request_id", "status", "reason"
    )


def lookup_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request's candidates with their stored reply and retweet counts."""
    return _lookup_request_contacts(Inputs(spark, data_dir)).select(
        *_CANDIDATE_KEY, "reply_count", "retweet_count"
    )


def attach_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid request's candidates with their screen names and descriptions."""
    data = Inputs(spark, data_dir)
    return candidates.attach_profiles(
        _lookup_request_contacts(data), data.users
    ).select(*_CANDIDATE_KEY, "screen_name", "description")


def select_contact_tweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the display text for each candidate with nonzero interaction weight and a tweet of the requested type."""
    data = Inputs(spark, data_dir)
    scored_contacts = scoring.score_interactions(_lookup_request_contacts(data))
    return candidates.select_contact_tweet(scored_contacts, data.contact_tweets).select(
        *_CANDIDATE_KEY, "tweet_text"
    )


def score_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interaction scores for stored contacts with nonzero interaction weight."""
    return scoring.score_interactions(Inputs(spark, data_dir).contacts)


def count_phrase_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of the requested phrase in each candidate's display text."""
    return scoring.count_phrase_matches(
        _build_candidates(spark, data_dir).shown
    ).select(*_CANDIDATE_KEY, "phrase_hits")


def count_hashtag_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of the requested hashtag in each candidate's display text."""
    return scoring.count_hashtag_matches(
        _build_candidates(spark, data_dir).shown
    ).select(*_CANDIDATE_KEY, "hashtag_hits")


def keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each request's phrase and hashtag matches in all texts of the requested types sent to its user."""
    data = Inputs(spark, data_dir)
    return recommendations.keyword_hits(data.requests, data.contact_tweets)


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's score and its components: interaction score and keyword hits."""
    return _build_candidates(spark, data_dir).scored.select(
        *_CANDIDATE_KEY, "interaction_score", "hits", "score"
    )


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidates within each request."""
    return _build_candidates(spark, data_dir).ranked.select(
        *_CANDIDATE_KEY, "score", "rank"
    )


def recommend_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the accounts that replied to or retweeted each request's user by interaction score and keyword hits."""
    data = Inputs(spark, data_dir)
    return recommendations.recommend(data.requests, data.serving_tables)


def render_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the rankings, then render each request's response from them."""
    return responses.render_responses(
        materialize(recommend_contacts(spark, data_dir)),
        request_status(spark, data_dir),
    )


def paged_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each full response at 50 lines per page to bound row size for popular users."""
    return responses.paged_responses(recommend_contacts(spark, data_dir))


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service's plain-text response to every request, including invalid ones."""
    data = Inputs(spark, data_dir)
    return recommendations.answer_requests(data.requests, data.serving_tables)


def recommend_over_all_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank contacts using keyword hits across all texts they sent, not just the display text."""
    data = Inputs(spark, data_dir)
    return recommendations.recommend_over_all_texts(data.requests, data.serving_tables)


def recommend_with_hashtag_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank contacts with a score boost for hashtags they share with the user."""
    data = Inputs(spark, data_dir)
    return recommendations.recommend_with_hashtag_factor(
        data.requests, data.serving_tables
    )


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank contacts using serving tables rebuilt from the raw tweets."""
    data = Inputs(spark, data_dir)
    return recommendations.recommend(
        data.requests, build.build_tables(data.tweets, data.stop)
    )


def raw_tweets_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build serving files from the JSON lines, load and publish them, and serve all requests from those tables."""
    data = Inputs(spark, data_dir)
    return end_to_end.raw_tweets_to_recommendations(
        data.requests,
        data.tweet_files(),
        data.stop_list_file(),
        scratch_path(spark, "export"),
        scratch_database(spark),
    )


def _lookup_request_contacts(data: Inputs) -> DataFrame:
    return candidates.lookup_contacts(
        requests.filter_valid_requests(data.requests), data.contacts
    )


def _build_candidates(spark: SparkSession, data_dir: str) -> recommendations.Candidates:
    data = Inputs(spark, data_dir)
    return recommendations.Candidates.of(
        requests.filter_valid_requests(data.requests), data.serving_tables
    )

"""Reports on accounts, hashtags, the request log and the recommendations."""

from pyspark.sql import DataFrame, SparkSession

from kithrank.analytics import (
    activity,
    evaluation,
    search,
    similarity,
    sketches,
    traffic,
    trends,
)
from kithrank.operators import hashtags
from kithrank.operators.contacts import reply_edges
from kithrank.plans.build import build_serving_tables
from kithrank.queries.inputs import Inputs
from kithrank.sources.scratch import materialize, scratch_path
from kithrank.sources.text_files import write_stop_hashtags


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's tweets and its outbound and inbound interactions."""
    return activity.user_activity_summary(
        Inputs(spark, data_dir).clean(through="rt_user_id")
    )


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tweets, authors, replies and retweets by day and language, with all subtotals."""
    return activity.activity_rollup(Inputs(spark, data_dir).clean(through="rt_user_id"))


def posting_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each author's peak hour and duplicate texts to detect accounts that inflate their counts."""
    return activity.posting_bursts(Inputs(spark, data_dir).clean(through="user_id"))


def reply_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's response rate and response time for inbound replies."""
    return activity.reply_response_times(
        reply_edges(Inputs(spark, data_dir).clean(through="reply_to_user_id"))
    )


def recent_top_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten contacts, decaying interaction weights with a one-week half-life."""
    return activity.recent_top_contacts(Inputs(spark, data_dir).edges)


def approx_weekly_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's weekly and cumulative distinct senders from stored weekly sketches."""
    weekly_sketches = sketches.write_audience_sketches(
        Inputs(spark, data_dir).edges, scratch_path(spark, "audiences")
    )
    return sketches.weekly_audience(weekly_sketches)


def stop_list_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hashtag occurrences, tweets and authors affected by each stop list entry."""
    data = Inputs(spark, data_dir)
    return trends.stop_list_impact(data.clean(through="user_id"), data.stop)


def propose_stop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 hashtags by distinct accounts and write them to a new stop list file."""
    data = Inputs(spark, data_dir)
    proposal = materialize(
        trends.propose_stop_list(data.clean(through="user_id"), data.stop)
    )
    write_stop_hashtags(proposal, scratch_path(spark, "stop-list"))
    return proposal


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten hashtags by growth relative to the preceding week."""
    data = Inputs(spark, data_dir)
    return trends.trending_hashtags(data.clean(through="user_id"), data.stop)


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring hashtags with their lift over chance."""
    data = Inputs(spark, data_dir)
    return trends.hashtag_cooccurrence(data.clean(through="hashtags"), data.stop)


def hashtag_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each hashtag propagates through the stored contact graph."""
    data = Inputs(spark, data_dir)
    return trends.hashtag_spread(
        data.clean(through="user_id"), data.stop, data.contacts
    )


def approx_heavy_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate heavy hitters from sketches: hashtags with at least 1% of the occurrences in their language."""
    return sketches.heavy_hitter_hashtags(
        Inputs(spark, data_dir).clean(through="hashtags")
    )


def top_users_per_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five accounts by usage count for each stored hashtag."""
    return trends.top_users_per_hashtag(
        hashtags.filter_used_tags(Inputs(spark, data_dir).user_hashtags)
    )


def shared_hashtag_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hashtag overlap between each user and each of their contacts."""
    data = Inputs(spark, data_dir)
    return hashtags.shared_hashtag_overlap(data.contacts, data.user_hashtags)


def similar_users_by_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all account pairs that have at least half of their hashtags in common."""
    data = Inputs(spark, data_dir)
    return similarity.similar_users_by_hashtags(data.user_hashtags, data.contacts)


def approx_interest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's five approximate nearest neighbors by hashtag interests."""
    return similarity.interest_neighbors(Inputs(spark, data_dir).user_hashtags)


def request_traffic_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, rejections and candidates to score per hour."""
    data = Inputs(spark, data_dir)
    return traffic.request_traffic_by_hour(data.requests, data.contacts)


def frequent_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50,000 most frequent request parameter sets, whose responses are worth precomputing."""
    return traffic.frequent_request_keys(Inputs(spark, data_dir).requests)


def contacts_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each requested user's inbound interactions as of the request time."""
    data = Inputs(spark, data_dir)
    return traffic.contacts_as_of_request(data.requests, data.edges)


def phrase_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each requested phrase across all cleaned tweets."""
    data = Inputs(spark, data_dir)
    return search.phrase_reach(data.requests, data.clean(through="text"))


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often, at what rank and to how many users each account is recommended."""
    data = Inputs(spark, data_dir)
    return evaluation.recommendation_exposure(data.requests, data.serving_tables)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles of the recommendation scores per request type."""
    data = Inputs(spark, data_dir)
    return evaluation.score_quantiles(data.requests, data.serving_tables)


def answers_changed_by_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests whose responses change when the build orders by parsed timestamps instead of raw strings."""
    data = Inputs(spark, data_dir)
    tweets = materialize(data.clean())
    string_ordered, time_ordered = (
        build_serving_tables(tweets, data.stop, time_order)
        for time_order in ("raw", "parsed")
    )
    return evaluation.diff_recommendations(data.requests, string_ordered, time_ordered)


def ranking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest whether users later replied to or retweeted their top-ranked stored contacts."""
    data = Inputs(spark, data_dir)
    return evaluation.ranking_backtest(data.contacts, data.edges)

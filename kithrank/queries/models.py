"""Machine learning queries. Models that have a baseline publish a comparison report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kithrank.learning import (
    clusters,
    embeddings,
    new_contacts,
    repeat_contact,
    tag_suggestions,
    topics,
)
from kithrank.queries.inputs import Inputs


def learned_contact_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ten new accounts likely to contact each user, with the outcomes observed in the tweets."""
    data = Inputs(spark, data_dir)
    return new_contacts.learned_contact_suggestions(data.contacts, data.edges).rows


def predict_repeat_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stored contact's probability of a repeat interaction, with the outcome observed in the tweets."""
    data = Inputs(spark, data_dir)
    return repeat_contact.predict_repeat_contact(
        data.contacts, data.user_hashtags, data.edges
    ).rows


def suggest_hashtags_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict three hashtags from each held-out tweet's text and flag those that match its actual hashtags."""
    data = Inputs(spark, data_dir)
    return tag_suggestions.suggest_hashtags(
        data.clean(through="user_id"), data.stop
    ).rows


def user_interest_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into twenty segments by hashtag similarity."""
    return clusters.user_interest_clusters(Inputs(spark, data_dir).user_hashtags)


def hashtag_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit twenty topics and return top hashtags (``kind`` "hashtag") and account topic distributions ("account")."""
    model = topics.hashtag_topics(Inputs(spark, data_dir).user_hashtags)
    top_hashtags = model.hashtags.select(lit("hashtag").alias("kind"), "*")
    return top_hashtags.unionByName(
        model.mixes.withColumn("kind", lit("account")), allowMissingColumns=True
    )


def user_graph_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 32-dimensional embeddings that are similar for accounts with shared neighbors or interests."""
    data = Inputs(spark, data_dir)
    return embeddings.user_graph_embeddings(data.contacts, data.user_hashtags)

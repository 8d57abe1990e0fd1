"""Graph analytics queries over the stored contacts table."""

from pyspark.sql import DataFrame, SparkSession

from kithrank.graph import (
    communities,
    components,
    cores,
    influence,
    neighborhoods,
    reach,
)
from kithrank.queries.inputs import Inputs


def mutual_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account pairs with interactions in both directions."""
    return neighborhoods.mutual_contacts(Inputs(spark, data_dir).contacts)


def second_degree_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest ten new contacts per user from their second-degree connections."""
    return neighborhoods.second_degree_suggestions(Inputs(spark, data_dir).contacts)


def contact_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each account's local clustering from the triangles in the contact graph."""
    return neighborhoods.contact_triangles(Inputs(spark, data_dir).contacts)


def influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's weighted PageRank over replies and retweets."""
    return influence.influence_rank(Inputs(spark, data_dir).contacts)


def contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the contact graph."""
    return components.contact_components(Inputs(spark, data_dir).contacts)


def contact_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the contact graph and log the resulting modularity."""
    return communities.contact_communities(Inputs(spark, data_dir).contacts).members


def hops_from_top_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reach of the most contacted account by hop distance."""
    return reach.hops_from_top_account(Inputs(spark, data_dir).contacts)


def contact_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's k-core number in the contact graph."""
    return cores.contact_core_numbers(Inputs(spark, data_dir).contacts)

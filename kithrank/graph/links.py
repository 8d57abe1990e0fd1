"""Directed and undirected edge lists built from the ``contacts`` table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, least

from kithrank.functions.rows import alias_columns, named_struct, explode_structs
from kithrank.functions.scores import interaction_weight
from kithrank.schemas import PAIR_KEY

ENDPOINT_COLUMNS = ["node", "neighbor"]


def links(contacts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return directed edges with positive ``weight``, excluding self-loops. ``keep`` lists extra columns to retain."""
    weighted = contacts.select(*PAIR_KEY, interaction_weight().alias("weight"), *keep)
    return weighted.filter(
        (col("user_id") != col("contacted_user_id")) & (col("weight") > 0)
    )


def to_undirected_edges(directed: DataFrame) -> DataFrame:
    """Return one edge per linked pair, with the smaller ID as ``node`` and ``weight`` summed over both directions."""
    endpoints = alias_columns(node=least(*PAIR_KEY), neighbor=greatest(*PAIR_KEY))
    return directed.groupBy(*endpoints).agg(F.sum("weight").alias("weight"))


def symmetrize_edges(undirected: DataFrame) -> DataFrame:
    """Emit each undirected edge in both directions."""
    directions = explode_structs(
        named_struct(node="node", neighbor="neighbor"),
        named_struct(node="neighbor", neighbor="node"),
    )
    return undirected.select(
        directions,
        *(name for name in undirected.columns if name not in ENDPOINT_COLUMNS)
    )


def distinct_nodes(contacts: DataFrame) -> DataFrame:
    """Return the distinct accounts from both ID columns as ``node``."""
    return contacts.select(explode(array(*PAIR_KEY)).alias("node")).distinct()

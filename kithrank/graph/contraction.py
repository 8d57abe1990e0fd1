"""Graph contraction helpers for merging nodes and resolving labels across levels.

A label mapping has one row per ``node`` of a graph, with its ``label`` in the contracted graph at the next level.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from kithrank.functions.rows import alias_columns
from kithrank.graph.links import ENDPOINT_COLUMNS
from kithrank.operators.skew import lookup_join
from kithrank.sources.scratch import materialize


def relabel_edges(edges: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Replace both endpoints of each undirected edge with their labels, with the smaller label as ``node``."""
    labeled_edges = edges.join(label_mapping, "node").join(
        label_mapping.toDF("neighbor", "other_label"), "neighbor"
    )
    endpoints = alias_columns(
        node=least("label", "other_label"), neighbor=greatest("label", "other_label")
    )
    return labeled_edges.select(
        *endpoints, *(name for name in edges.columns if name not in ENDPOINT_COLUMNS)
    )


def resolve_final_labels(levels: Sequence[DataFrame]) -> DataFrame:
    """Return each first-level node's final label, working back from the smallest level to keep the joins small."""
    labels = levels[-1]
    for label_mapping in reversed(levels[:-1]):
        joined = label_mapping.join(
            labels.toDF("label", "later_label"), "label", "left"
        )
        labels = joined.select("node", coalesce("later_label", "label").alias("label"))
    return materialize(labels)


def label_by_min_id(labels: DataFrame, prefix: str) -> DataFrame:
    """Return each ``user_id`` with its group's minimum ID as ``<prefix>_id`` and size as ``<prefix>_size``."""
    group_stats = labels.groupBy("label").agg(
        F.min("node").alias(f"{prefix}_id"), count("*").alias(f"{prefix}_size")
    )
    return (
        lookup_join(labels, group_stats, ["label"])
        .withColumnRenamed("node", "user_id")
        .drop("label")
    )

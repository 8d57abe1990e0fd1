"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, min_by, xxhash64

from kithrank.graph.contraction import (
    resolve_final_labels,
    label_by_min_id,
    relabel_edges,
)
from kithrank.graph.links import (
    ENDPOINT_COLUMNS,
    distinct_nodes,
    symmetrize_edges,
    links,
)
from kithrank.operators.skew import lookup_join
from kithrank.schemas import PAIR_KEY
from kithrank.sources.scratch import materialize, snapshot

_RADIUS = 3


def contact_components(contacts: DataFrame) -> DataFrame:
    """Assign each account to its connected component. Isolated accounts form singleton components."""
    initial_labels = distinct_nodes(contacts).withColumn("label", col("node"))
    levels = contract_components(
        links(contacts).select(PAIR_KEY).toDF(*ENDPOINT_COLUMNS)
    )
    return label_by_min_id(resolve_final_labels([initial_labels, *levels]), "component")


def contract_components(edges: DataFrame) -> list[DataFrame]:
    """Contract each component of an undirected graph to one node and return the label mapping for each level.

    Each level removes a constant fraction of the nodes on average, so even a long path needs only
    O(log n) levels, and each level is cheaper than the previous one.
    """
    graph, levels = snapshot(edges), []
    while graph.count:
        levels.append(
            materialize(_random_contraction_step(graph.rows, seed=len(levels)))
        )
        contracted = snapshot(
            relabel_edges(graph.rows, levels[-1])
            .filter(col("node") != col("neighbor"))
            .distinct()
        )
        graph.discard()
        graph = contracted
    return levels


def _random_contraction_step(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the ID that has the smallest seeded hash within ``_RADIUS`` hops."""

    def select_min_hash_label(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy("node").agg(
            min_by("label", xxhash64(lit(seed), "label")).alias("label")
        )

    graph = symmetrize_edges(edges)
    labels = select_min_hash_label(
        graph.select("node", explode(array(*ENDPOINT_COLUMNS)).alias("label"))
    )
    for _ in range(_RADIUS - 1):
        labels = select_min_hash_label(
            lookup_join(graph, labels.toDF("neighbor", "label"), ["neighbor"])
        )
    return labels

"""Community detection on the contact graph by weighted modularity optimization.

Communities are first merged level by level, each into the neighbor with the highest modularity gain. A local
moving phase then reassigns individual accounts. All decisions depend only on weights and hashes of IDs, so
the result is deterministic.
"""

from dataclasses import replace
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from kithrank.functions.numbers import or_zero
from kithrank.functions.rows import alias_columns
from kithrank.graph.contraction import (
    resolve_final_labels,
    label_by_min_id,
    relabel_edges,
)
from kithrank.graph.links import (
    ENDPOINT_COLUMNS,
    symmetrize_edges,
    links,
    to_undirected_edges,
)
from kithrank.operators.skew import first_per_group, lookup_join
from kithrank.sources.reports import publish_report
from kithrank.sources.scratch import Snapshot, materialize, materialized, snapshot

_RANDOM_BUCKETS = 1 << 20


class CommunityResult(NamedTuple):
    """Community assignments (``user_id``, ``community_id``, ``community_size``) and their weighted modularity."""

    members: DataFrame
    modularity: float


def contact_communities(
    contacts: DataFrame, tolerance: float = 0.02
) -> CommunityResult:
    """Assign every non-isolated account to a community and publish the modularity as a report.

    The merge and local moving phases each stop when a step's gain is below ``tolerance`` times the current modularity.
    """
    graph = snapshot(to_undirected_edges(links(contacts)), weight=F.sum("weight"))
    total_volume = 2.0 * (graph.metrics["weight"] or 1)
    merged_labels = _merge_groups(graph.rows, total_volume, tolerance)
    labels, modularity = _run_local_moves(
        graph.rows, merged_labels, total_volume, tolerance
    )
    publish_report(contacts.sparkSession, "communities", {"modularity": modularity})
    return CommunityResult(label_by_min_id(labels, "community"), modularity)


def _volumes(groups: DataFrame, total_volume: float) -> Snapshot:
    """Compute each node's ``volume`` (weighted degree) and the ``modularity``, treating each node as a community."""
    internal_weight = F.sum(when(col("node") == col("neighbor"), col("weight")))
    node_totals = (
        symmetrize_edges(groups)
        .groupBy("node")
        .agg(*alias_columns(volume=F.sum("weight"), inner=or_zero(internal_weight)))
    )
    contribution = col("inner") / total_volume - F.pow(col("volume") / total_volume, 2)
    volumes = snapshot(node_totals, modularity=or_zero(F.sum(contribution)))
    return replace(volumes, rows=volumes.rows.drop("inner"))


@materialized
def _merge_groups(graph: DataFrame, total_volume: float, tolerance: float) -> DataFrame:
    """Merge communities level by level until convergence and return each account's ``label``."""
    levels, previous_snapshots = [], []
    for level in count():
        volumes = _volumes(graph, total_volume)
        proposals = snapshot(
            _propose_merges(graph, volumes.rows, level, total_volume),
            gain=F.sum("gain") / total_volume,
        )
        if (
            not proposals.count
            or proposals.metrics["gain"] < tolerance * volumes.metrics["modularity"]
        ):
            return resolve_final_labels(
                levels or [volumes.rows.select("node", col("node").alias("label"))]
            )
        merge_targets = volumes.rows.join(
            _resolve_merge_conflicts(proposals.rows, level, total_volume),
            "node",
            "left",
        )
        levels.append(
            materialize(
                merge_targets.select(
                    "node", coalesce("neighbor", "node").alias("label")
                )
            )
        )
        contracted = snapshot(
            relabel_edges(graph, levels[-1])
            .groupBy(ENDPOINT_COLUMNS)
            .agg(F.sum("weight").alias("weight"))
        )
        for stale_snapshot in (volumes, proposals, *previous_snapshots):
            stale_snapshot.discard()
        graph = contracted.rows
        previous_snapshots = [contracted]


def _is_randomized_level(level: int) -> bool:
    return level % 3 == 2


def _propose_merges(
    graph: DataFrame, volumes: DataFrame, level: int, total_volume: float
) -> DataFrame:
    """Select the neighbor with the highest positive modularity gain for each community.

    In an unstructured graph such as a clique, every community picks the highest-volume one, which accepts only one
    merge at a time. Randomized levels therefore rank by gain per unit weight, on which all neighbors there tie.
    """
    directed_edges = symmetrize_edges(graph.filter(col("node") != col("neighbor")))
    with_volumes = directed_edges.join(volumes, "node").join(
        volumes.toDF("neighbor", "neighbor_volume"), "neighbor"
    )
    gains = with_volumes.withColumn(
        "gain", _modularity_gain(col("neighbor_volume"), total_volume)
    ).filter(col("gain") > 0)
    score = (
        F.round(col("gain") / col("weight"), 9)
        if _is_randomized_level(level)
        else col("gain")
    )
    # Break ties by edge hash so communities merge pairwise instead of all targeting the same neighbor.
    return first_per_group(
        gains,
        ["node"],
        [score.desc(), xxhash64(least(*ENDPOINT_COLUMNS), greatest(*ENDPOINT_COLUMNS))],
    )


def _resolve_merge_conflicts(
    proposals: DataFrame, level: int, total_volume: float
) -> DataFrame:
    """Return the merge proposals that can be applied simultaneously.

    A community only merges into a higher-volume one that is not itself moving. Every third level uses random
    priority instead of volume to break up chains of increasing volume. When proposals share a target, each is
    accepted only if its gain stays positive after adding the estimated volume of those before it in random order.
    """
    use_volume = lit(int(not _is_randomized_level(level)))

    def merge_priority(node_col: str, volume_col: str) -> Column:
        return struct(
            (col(volume_col) * use_volume).alias("volume"),
            _deterministic_random(node_col, level).alias("lot"),
        )

    to_higher_priority = proposals.filter(
        merge_priority("node", "volume") < merge_priority("neighbor", "neighbor_volume")
    )
    candidates = to_higher_priority.join(
        to_higher_priority.select(col("node").alias("neighbor")),
        "neighbor",
        "left_anti",
    )
    target_stats = to_higher_priority.groupBy("neighbor").agg(
        *alias_columns(
            demand=F.sum("volume"),
            first_lot=F.min(_deterministic_random("node", level)),
        )
    )
    preceding_volume = (_deterministic_random("node", level) - col("first_lot")) * (
        col("demand") - col("volume")
    )
    has_positive_gain = (
        _modularity_gain(col("neighbor_volume") + preceding_volume, total_volume) > 0
    )
    return (
        lookup_join(candidates, target_stats, ["neighbor"])
        .filter(has_positive_gain)
        .select(ENDPOINT_COLUMNS)
    )


def _run_local_moves(
    graph: DataFrame, labels: DataFrame, total_volume: float, tolerance: float
) -> tuple[DataFrame, float]:
    """Move accounts between communities until convergence; return the best labels and their modularity."""
    volumes = _volumes(relabel_edges(graph, labels), total_volume)
    previous_snapshots = []
    for iteration in count():
        modularity = volumes.metrics["modularity"]
        new_labels = snapshot(
            _best_communities(graph, labels, volumes.rows, iteration, total_volume)
        )
        volumes.discard()
        volumes = _volumes(relabel_edges(graph, new_labels.rows), total_volume)
        new_modularity = volumes.metrics["modularity"]
        if new_modularity - modularity <= 1e-9:
            return labels, modularity
        for stale_snapshot in previous_snapshots:
            stale_snapshot.discard()
        labels = new_labels.rows
        previous_snapshots = [new_labels]
        if new_modularity - modularity <= tolerance * new_modularity:
            return labels, new_modularity


def _best_communities(
    graph: DataFrame,
    labels: DataFrame,
    volumes: DataFrame,
    iteration: int,
    total_volume: float,
) -> DataFrame:
    """Select each account's best community. A random 25% keep their label to prevent oscillation between neighbors."""
    directed_edges = symmetrize_edges(graph)
    node_volumes = labels.join(
        directed_edges.groupBy("node").agg(F.sum("weight").alias("volume")), "node"
    )
    neighbor_labels = directed_edges.join(
        labels.toDF("neighbor", "option"), "neighbor"
    ).select("node", "option", "weight")
    current_labels = labels.toDF("node", "option").withColumn("weight", lit(0))
    candidates = (
        neighbor_labels.unionByName(current_labels)
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("weight"))
    )
    with_volumes = lookup_join(candidates, node_volumes, ["node"]).join(
        volumes.toDF("option", "option_volume"), "option"
    )
    is_current = col("option") == col("label")
    gain = _modularity_gain(
        col("option_volume") - when(is_current, col("volume")).otherwise(0),
        total_volume,
    )
    eligible = with_volumes.filter(
        is_current | (_deterministic_random("node", iteration) < 0.75)
    )
    best = first_per_group(
        eligible, ["node"], [gain.desc(), is_current.desc(), "option"]
    )
    return best.select("node", col("option").alias("label"))


def _modularity_gain(target_volume: Column, total_volume: float) -> Column:
    """Return the edge ``weight`` to the target community minus its expected weight under the null model."""
    return col("weight") - col("volume").cast("double") * target_volume / total_volume


def _deterministic_random(node_col: str, seed: int) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the node and the seed."""
    return pmod(xxhash64(lit(seed), node_col), lit(_RANDOM_BUCKETS)) / _RANDOM_BUCKETS

"""Breadth-first search (BFS) over the contact graph, following edges from recipients to senders."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from kithrank.functions.rows import alias_columns
from kithrank.graph.links import ENDPOINT_COLUMNS, links
from kithrank.operators.skew import salted_join
from kithrank.schemas import PAIR_KEY
from kithrank.sources.scratch import Snapshot, materialize, materialized, snapshot

# BFS on a social graph usually ends within about this many levels; deeper levels are mostly long chains.
_LEVELS_BEFORE_SHORTCUTS = 16
# The row budget for shortcut paths is the larger of this value and the graph's edge count.
_MIN_SHORTCUT_ROWS = 5_000_000


def hops_from_top_account(contacts: DataFrame) -> DataFrame:
    """Return the hop count and BFS predecessor of every account reachable from the one with the most senders."""
    edges = snapshot(links(contacts).select(PAIR_KEY).toDF(*ENDPOINT_COLUMNS))
    source = (
        edges.rows.groupBy("node")
        .count()
        .orderBy(desc("count"), "node")
        .limit(1)
        .select("node")
    )
    visited = distances(
        edges.rows, source, shortcut_rows=max(edges.count, _MIN_SHORTCUT_ROWS)
    )
    next_hops = edges.rows.join(visited, "node").groupBy(
        *alias_columns(user_id="neighbor", hops=col("hops") + 1)
    )
    predecessors = next_hops.agg(F.min("node").alias("via_user_id"))
    return visited.toDF("user_id", "hops").join(
        predecessors, ["user_id", "hops"], "left"
    )


@materialized
def distances(steps: DataFrame, sources: DataFrame, shortcut_rows: int) -> DataFrame:
    """Compute the shortest distance in ``hops`` from the sources to each reachable ``node``, with no depth limit.

    ``paths`` holds all paths of up to ``stride`` hops, so one job resolves that many BFS levels exactly. The
    stride starts at 1 and, in deep searches, doubles as long as the paths fit within ``shortcut_rows``.
    """
    levels = [materialize(sources.withColumn("hops", lit(0)))]
    paths = steps.withColumn("length", lit(1))
    stride = 1
    depth = 0
    next_doubling = _LEVELS_BEFORE_SHORTCUTS
    snapshots = []
    for job in count():
        visited = reduce(DataFrame.unionByName, levels)
        if job == next_doubling:
            compacted = snapshot(visited)
            pruned_paths = snapshot(
                paths.join(
                    compacted.rows.toDF("neighbor", "hops"), "neighbor", "left_anti"
                )
            )
            for stale_snapshot in snapshots:
                stale_snapshot.discard()
            visited = compacted.rows
            levels = [compacted.rows]
            paths = pruned_paths.rows
            snapshots = [compacted, pruned_paths]
            if _count_two_jump_paths(paths, stride) <= shortcut_rows:
                snapshots.append(_double_paths(paths, stride))
                paths = snapshots[-1].rows
                stride = 2 * stride
                next_doubling = job + 1
            else:
                next_doubling = job + _LEVELS_BEFORE_SHORTCUTS
        frontier_paths = paths.join(
            levels[-1].filter(col("hops") == depth), "node", "left_semi"
        )
        candidates = (
            frontier_paths.groupBy("neighbor")
            .agg(depth + F.min("length"))
            .toDF("node", "hops")
        )
        discovered = snapshot(
            candidates.join(visited, "node", "left_anti"), farthest=F.max("hops")
        )
        levels.append(discovered.rows)
        snapshots.append(discovered)
        depth += stride
        if discovered.metrics["farthest"] != depth:
            break
    return reduce(DataFrame.unionByName, levels)


def _count_two_jump_paths(paths: DataFrame, stride: int) -> float:
    """Count the rows that the join in ``_double_paths`` would produce."""
    in_degrees = (
        paths.filter(col("length") == stride)
        .groupBy("neighbor")
        .count()
        .toDF("node", "arriving")
    )
    degrees = in_degrees.join(paths.groupBy("node").count(), "node")
    return (
        degrees.agg(F.sum(col("arriving").cast("double") * col("count"))).first()[0]
        or 0.0
    )


def _double_paths(paths: DataFrame, stride: int) -> Snapshot:
    """Build shortest paths of up to ``2 * stride`` hops by extending each full-stride path with a second path."""
    prefixes = paths.filter(col("length") == stride).select(
        "node", col("neighbor").alias("middle")
    )
    suffixes = paths.select(
        *alias_columns(
            middle="node", neighbor="neighbor", length=col("length") + stride
        )
    )
    combined = (
        salted_join(prefixes, suffixes, ["middle"]).drop("middle").unionByName(paths)
    )
    shortest = (
        combined.filter(col("node") != col("neighbor"))
        .groupBy(ENDPOINT_COLUMNS)
        .agg(F.min("length").alias("length"))
    )
    return snapshot(shortest)

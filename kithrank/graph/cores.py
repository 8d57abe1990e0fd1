"""Core numbers by repeated h-indices (Lü, Zhou, Zhang and Stanley, Nature Communications 2016).

Every account starts with its degree as an upper ``bound``. A pass lowers that to the greatest k for which k
neighbors have a bound of at least k. When a pass changes nothing, the bounds are the core numbers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, least, lit

from kithrank.functions.rows import alias_columns
from kithrank.graph.components import contract_components
from kithrank.graph.contraction import resolve_final_labels
from kithrank.graph.links import (
    ENDPOINT_COLUMNS,
    symmetrize_edges,
    links,
    to_undirected_edges,
)
from kithrank.operators.skew import HotKeys, find_hot_keys, lookup_join, salted_join
from kithrank.sources.scratch import materialize, snapshot

_PASSES_PER_JOB = 4
_JOBS_PER_CASCADE = 8
# Once fewer than this share of the bounds still fall, a large graph is only revisited around those.
_LOW_CHANGE_RATIO = 0.02


def contact_core_numbers(contacts: DataFrame, large_from: int = 500_000) -> DataFrame:
    """For each account, the greatest k such that it lies in a group whose members all have k neighbors in it.

    A graph with fewer than ``large_from`` accounts is always passed over whole, which takes fewer jobs.
    """
    graph = materialize(
        symmetrize_edges(to_undirected_edges(links(contacts)).select(ENDPOINT_COLUMNS))
    )
    hot = find_hot_keys(graph, ["node"])
    degrees = graph.groupBy("node").agg(count("*").alias("degree"))
    state = snapshot(
        degrees.select("node", *alias_columns(bound="degree", fell=lit(True))),
        fallen=count_if("fell"),
    )
    jobs = 0
    while state.metrics["fallen"]:
        jobs, bounds = jobs + 1, state.rows.drop("fell")
        if (
            state.count >= large_from
            and state.metrics["fallen"] < _LOW_CHANGE_RATIO * state.count
        ):
            lowered = _run_incremental_pass(
                state.rows.filter("fell"), graph, bounds, hot
            )
        else:
            lowered = _run_full_passes(graph, bounds, hot)
        if jobs % _JOBS_PER_CASCADE == 0:
            lowered = _cascade_bound_updates(graph, bounds, materialize(lowered))
        compared = bounds.join(lowered.toDF("node", "lowered"), "node", "left")
        changes = alias_columns(
            bound=least("bound", "lowered"), fell=col("lowered") < col("bound")
        )
        previous = state
        state = snapshot(compared.select("node", *changes), fallen=count_if("fell"))
        previous.discard()
    cores = degrees.join(state.rows, "node")
    return cores.select(
        *alias_columns(
            user_id="node", degree="degree", core_number=col("bound").cast("int")
        )
    )


def _run_full_passes(graph: DataFrame, bounds: DataFrame, hot: HotKeys) -> DataFrame:
    """New bounds for all accounts, after several passes that run as one job."""
    for _ in range(_PASSES_PER_JOB):
        bounds = _h_indices(graph, bounds, hot)
    return bounds


def _run_incremental_pass(
    fallen: DataFrame, graph: DataFrame, bounds: DataFrame, hot: HotKeys
) -> DataFrame:
    """New bounds for just the neighbors of the accounts whose bounds fell."""
    affected = materialize(
        graph.join(fallen, "node", "left_semi").select("neighbor").distinct()
    )
    return _h_indices(graph.join(affected, "neighbor", "left_semi"), bounds, hot)


def _h_indices(graph: DataFrame, bounds: DataFrame, hot: HotKeys) -> DataFrame:
    """The new bound of every account that is a ``neighbor`` in ``graph``."""
    heard = salted_join(bounds, graph, ["node"], hot)
    # Counted per distinct bound, of which there are at most 2 * sqrt(ties), even a hub is small enough for
    # the window. Without hubs, one shuffle can serve both the count and the window.
    tallies = (
        (heard if hot else heard.repartition("neighbor"))
        .groupBy("neighbor", "bound")
        .count()
    )
    at_least = F.sum("count").over(
        Window.partitionBy("neighbor").orderBy(desc("bound"))
    )
    supported = tallies.select(
        *alias_columns(node="neighbor", bound=least("bound", at_least))
    )
    return supported.groupBy("node").agg(F.max("bound").alias("bound"))


def _cascade_bound_updates(
    graph: DataFrame, earlier: DataFrame, later: DataFrame
) -> DataFrame:
    """Finish the chain reactions that passes would carry along one account at a time.

    An account with bound k is fragile if only k neighbors support that bound. Connected fragile accounts
    with the same bound all fall as soon as one of them has fallen.
    """
    compared = graph.join(earlier, "node").join(
        earlier.toDF("neighbor", "support"), "neighbor"
    )
    supporters = count_if(col("support") >= col("bound")).alias("supporters")
    counted = compared.groupBy("node", "bound").agg(supporters)
    fragile = materialize(
        counted.filter(col("supporters") <= col("bound")).select("node", "bound")
    )
    dependent = graph.join(fragile, "node").join(
        fragile.toDF("neighbor", "bound"), ["neighbor", "bound"]
    )
    levels = contract_components(
        dependent.filter(col("node") < col("neighbor")).select(ENDPOINT_COLUMNS)
    )
    if not levels:
        return later
    groups = resolve_final_labels(levels).join(earlier.toDF("node", "earlier"), "node")
    fallen = (
        groups.join(later, "node")
        .filter(col("bound") < col("earlier"))
        .select("label")
        .distinct()
    )
    doomed = lookup_join(groups, fallen, ["label"])
    return later.join(doomed, "node", "full").select(
        "node", least("bound", col("earlier") - 1).alias("bound")
    )

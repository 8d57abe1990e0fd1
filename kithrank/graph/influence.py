"""Weighted PageRank: influence flows from senders to the accounts they reply to and retweet.

Each iteration propagates damped values along the edges, then adds a uniform teleport amount that restores
the total to 1. A direct implementation would block on a global sum in every iteration. Because the update
is linear, the result can instead be written as a power series, where term k is the all-ones vector after
k damped steps. The terms are computed by joins with no global sum, so several fit into one job, and their
coefficients (the teleport amounts) are derived from the per-term totals.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, when

from kithrank.functions.rows import alias_columns
from kithrank.graph.links import distinct_nodes, links
from kithrank.operators.skew import find_hot_keys, lookup_join, salted_join
from kithrank.sources.scratch import materialize, snapshot

_TERMS_PER_JOB = 5


def influence_rank(
    contacts: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each linked account's ``influence`` after exactly ``iterations`` steps. The scores sum to 1."""
    edges = links(contacts)
    out_weights = edges.groupBy("contacted_user_id").agg(F.sum("weight").alias("sent"))
    transition_weight = damping * col("weight") / col("sent")
    transitions = materialize(
        lookup_join(edges, out_weights, ["contacted_user_id"]).select(
            *alias_columns(
                node="contacted_user_id", recipient="user_id", share=transition_weight
            )
        )
    )
    terms, totals = _power_series_terms(distinct_nodes(edges), transitions, iterations)
    coefficient = get(lit(_teleport_amounts(totals)), col("age"))
    return terms.groupBy(col("node").alias("user_id")).agg(
        F.sum(coefficient * col("value")).alias("influence")
    )


def _power_series_terms(
    nodes: DataFrame, transitions: DataFrame, iterations: int
) -> tuple[DataFrame, list[float]]:
    """Return terms 0 to ``iterations`` as rows of ``node``, ``value`` and ``age`` (term index), plus their totals."""
    hot_keys = find_hot_keys(transitions, ["node"])
    initial = snapshot(nodes.withColumns({"value": lit(1.0), "age": lit(0)}))
    batches = [initial.rows]
    totals = [float(initial.count)]
    while len(totals) <= iterations:
        powers = range(len(totals), min(len(totals) + _TERMS_PER_JOB, iterations + 1))
        term = batches[-1].filter(col("age") == powers[0] - 1).drop("age")
        batch = []
        for power in powers:
            contributions = salted_join(
                term,
                transitions.filter(col("recipient").isNotNull()),
                ["node"],
                hot_keys,
            )
            term = (
                contributions.groupBy("recipient")
                .agg(F.sum(col("value") * col("share")))
                .toDF("node", "value")
            )
            batch.append(term.withColumn("age", lit(power)))
        total_exprs = {
            f"total_{power}": F.sum(when(col("age") == power, col("value")))
            for power in powers
        }
        batch_snapshot = snapshot(reduce(DataFrame.unionByName, batch), **total_exprs)
        batches.append(batch_snapshot.rows)
        totals.extend(batch_snapshot.metrics[name] or 0.0 for name in total_exprs)
    return reduce(DataFrame.unionByName, batches), totals


def _teleport_amounts(totals: Sequence[float]) -> list[float]:
    """Return the per-node teleport amounts, where entry k is the amount added k iterations before the end."""
    amounts: list[float] = []
    for _ in totals:
        propagated_mass = sum(
            amount * total for amount, total in zip(amounts, totals[1:])
        )
        amounts.insert(0, (1 - propagated_mass) / max(totals[0], 1))
    return amounts

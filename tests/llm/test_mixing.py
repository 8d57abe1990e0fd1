"""Test source targets against hand-computed values, and Pareto sampling against its inclusion probabilities."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from kithrank.llm.mixing import apply_mix, cyclic_weights, plan_mix
from tests.llm.texts import EDGE_CASE_ROWS, documents, split, with_clashing_columns
from tests.support.compare import assert_rows_equal, rows


def weights(spark, **weights_by_source):
    return spark.createDataFrame(
        list(weights_by_source.items()), "source string, weight int"
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark,
        [(0, "", "en", source) for source in ("b", None, "B", "\U0001f600", "～", "b")],
    )
    expected = [("B", 3), ("b", 1), ("～", 2), ("\U0001f600", 3), (None, 1)]
    assert_rows_equal(cyclic_weights(docs, (3, 1, 2)), expected)


@pytest.mark.usefixtures("many_partitions")
def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sources = ["a"] * 10 + ["b"] * 35 + ["c"] * 155 + ["d"] * 200
    docs = documents(
        spark,
        [
            (doc_id, "w " * (1 + doc_id % 5 * 2), "en", name)
            for doc_id, name in enumerate(sources)
        ],
    )
    source_weights = weights(spark, a=3, b=1, c=4, d=1)
    plan = plan_mix(docs, source_weights, budget=1.5)
    # Of 3,000 words, a is capped at 100, pushing b from 333 past its cap of 350. c is capped at 1,550; d gets the rest.
    targets = {"a": 100, "b": 350, "c": 1550, "d": 1000}
    assert_rows_equal(plan.select("source", "target").distinct(), targets.items())
    assert_rows_equal(plan.groupBy("source").sum("taken"), targets.items())


def test_sample_has_target_size_follows_priorities_and_is_deterministic(spark):
    docs = documents(spark, [(doc_id, "w w w") for doc_id in range(6000)])
    priority = lit([1, 2, 50])[(col("doc_id") % 3).cast("int")]
    plan = plan_mix(docs, weights(spark, web=1), budget=1.6, priority=priority)
    # Top-priority documents are always sampled. The other 1,600 of the 3,600 extra copies are split 1:2
    # between the two lower priorities, which have 2,000 documents each.
    by_priority = (
        plan.groupBy("inclusion")
        .agg(avg(col("copies") - 1))
        .orderBy("inclusion")
        .collect()
    )
    assert [row[0] for row in by_priority] == pytest.approx([0.8 / 3, 1.6 / 3, 1])
    assert [row[1] for row in by_priority] == pytest.approx(
        [0.8 / 3, 1.6 / 3, 1], abs=0.025
    )
    assert by_priority[-1][1] == 1
    assert plan.agg(F.sum("taken")).first()[0] == 28_800
    assert rows(
        plan_mix(
            docs.repartition(5), weights(spark, web=1), budget=1.6, priority=priority
        )
    ) == rows(plan)


def test_samples_edge_case_rows_according_to_plan(spark):
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, (1, "no weight", "en", "other")])
    )
    plan = plan_mix(docs, weights(spark, web=1), budget=5)
    mixed = apply_mix(docs, plan)
    assert mixed.columns == docs.columns
    assert Counter(tuple(row[:4]) for row in mixed.collect()) == Counter(
        2 * [row for row in EDGE_CASE_ROWS if split(row[1])]
    )
    assert_rows_equal(
        plan.filter("n_rows = 2").select("doc_id", "size", "copies", "taken"),
        [(9006, 60, 2, 240)],
    )
    assert_rows_equal(
        plan.filter("doc_id in (1, 9001)").select("target", "taken"),
        [(0.0, 0), (0.0, 0)],
    )


def test_empty_input_produces_empty_plan(spark):
    docs = documents(spark, [])
    assert plan_mix(docs, cyclic_weights(docs, (1,))).isEmpty()

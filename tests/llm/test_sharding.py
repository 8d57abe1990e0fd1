"""Test prefix sums and shard assignment against running totals computed in Python."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import create_map, lit

from kithrank.llm.prefix_sums import prefix_sums
from kithrank.llm.sharding import assign_shards, write_shards
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal


@pytest.mark.usefixtures("many_partitions")
def test_prefix_sums_span_partitions_with_skewed_and_null_keys(spark):
    rows = [
        (
            ("hot", None, "hot", f"g{position % 7}")[position % 4],
            position,
            position % 11,
        )
        for position in range(2000)
    ]
    df = spark.createDataFrame(rows, "name string, place int, amount int")
    running_totals = Counter()
    totals = Counter()
    expected = []
    for name, _, amount in rows:
        totals[name] += amount
    for name, position, amount in rows:
        expected.append((name, position, amount, running_totals[name], totals[name]))
        running_totals[name] += amount
    assert_rows_equal(prefix_sums(df, ["place"], ["amount"], by=["name"]), expected)


@pytest.mark.usefixtures("many_partitions")
def test_shards_are_contiguous_balanced_and_numbered_without_gaps(spark):
    rng = random.Random(1)
    rows = [(doc_id, "é" * rng.randrange(200)) for doc_id in range(1500)]
    sizes = [len(text.encode()) + 8 for _, text in rows]
    sharded_rows = (
        assign_shards(documents(spark, rows[::-1]), 24).orderBy("doc_id").collect()
    )
    doubled_midpoints = [2 * end - size for end, size in zip(accumulate(sizes), sizes)]
    assert [row.shard for row in sharded_rows] == [
        doubled_midpoint * 24 // (2 * sum(sizes))
        for doubled_midpoint in doubled_midpoints
    ]
    for shard in range(24):
        rows_in_shard = [row for row in sharded_rows if row.shard == shard]
        assert [row.slot for row in rows_in_shard] == list(range(len(rows_in_shard)))
        assert abs(sum(row.size for row in rows_in_shard) - sum(sizes) / 24) < max(
            sizes
        )


def test_edge_case_rows_get_unique_slots(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS)).withColumn(
        "tags", create_map(lit("a"), lit(1))
    )
    sharded_df = assign_shards(docs, 3)
    assert sharded_df.columns == [
        *(name for name in docs.columns if name != "size"),
        "size",
        "shard",
        "slot",
    ]
    rows = sharded_df.orderBy("shard", "slot").collect()
    assert [row.doc_id for row in rows] == [
        None,
        9001,
        9002,
        9003,
        9004,
        9005,
        9006,
        9006,
        9006,
    ]
    assert len({(row.shard, row.slot) for row in rows}) == len(EDGE_CASE_ROWS)
    assert (rows[1].size, rows[2].size, rows[0]["a.b"]) == (8, 8, "extra")
    assert assign_shards(documents(spark, []), 3).isEmpty()


def test_written_shards_read_back_in_order(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(100)]
    write_shards(assign_shards(documents(spark, rows), 3), str(tmp_path / "out"))
    shards = [
        spark.read.parquet(f"{tmp_path}/out/shard={shard}").collect()
        for shard in range(3)
    ]
    assert [(row.doc_id, row.text) for shard in shards for row in shard] == rows

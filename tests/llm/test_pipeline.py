"""Test the corpus pipeline stages on injected bad documents and edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_ITEM = generate_text("benchmark item", 30)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    clean_rows = [
        (doc, generate_text(doc, 200), "en", "abc"[doc % 3]) for doc in range(90)
    ]
    bad_rows = [
        (100, "too short"),
        (101, "again and " * 100),
        (102, " ".join(f"q{number}" for number in range(200))),
        (103, generate_text(1, 200)),
        (104, generate_text(2, 200) + " and a bit"),
        (105, f"{generate_text(105, 150)} {BENCHMARK_ITEM}"),
    ]
    documents(spark, clean_rows + bad_rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_shards_contain_only_clean_documents_in_expected_mix(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert max(row.doc_id for row in rows) < 100
    # The budget equals 135 documents. Source a is capped at twice its 30, and b and c split the rest 1:2.
    assert Counter(row.source for row in rows) == {"a": 60, "b": 25, "c": 50}
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)
    assert {row.shard for row in rows} == set(range(24))


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality", 4),
        ("near_duplicates", 8),
        ("decontamination", 9),
        ("mixing", None),
        ("sharding", 9),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    result = stage(spark, docs, folder)
    assert name == "sharding" or result.dtypes == docs.dtypes
    row_counts = Counter(tuple(row[:4]) for row in result.collect())
    assert row_counts <= Counter(EDGE_CASE_ROWS * (2 if name == "mixing" else 1))
    assert kept in (None, row_counts.total())
    assert stage(spark, docs.filter("false"), folder).isEmpty()

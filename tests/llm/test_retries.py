"""Test that operators using per-partition row numbers or sums are deterministic under task retries."""

import pytest
from pyspark import TaskContext
from kithrank.llm.jaccard_join import near_duplicate_groups
from kithrank.llm.queries import production_mix
from kithrank.llm.sharding import assign_shards
from tests.llm.texts import documents, generate_text
from tests.support.compare import rows


def with_failing_tasks(docs):
    """Return the same rows, but make each task fail on its first attempt after yielding all of its batches."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")

    return docs.mapInArrow(fail_once, docs.schema)


def five_shards(docs):
    return assign_shards(docs, 5)


@pytest.mark.parametrize(
    "operator", [five_shards, production_mix, near_duplicate_groups]
)
def test_task_retries_do_not_change_results(spark, tmp_path, operator):
    path = str(tmp_path / "documents")
    input_rows = [
        (doc_id, generate_text(doc_id % 40, 60 + doc_id % 3), "en", f"site{doc_id % 4}")
        for doc_id in range(100)
    ]
    documents(spark, input_rows).repartition(3).write.parquet(path)
    docs = spark.read.parquet(path)
    expected = rows(operator(docs))
    assert len(expected) == len(input_rows)
    assert rows(operator(with_failing_tasks(docs))) == expected

"""Test the built-in corpus queries on the sample tables against Python and SQL reference implementations."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from kithrank.llm import queries
from kithrank.llm.quality import COUNT_COLUMNS
from tests.llm.brute_force import (
    connected_components,
    shingles,
    text_counts,
    unigram_scorer,
)
from tests.llm.test_personal_data import seed_spans
from tests.llm.texts import split
from tests.support.compare import assert_rows_equal


@pytest.fixture(scope="module")
def folder(folder_of):
    return folder_of("sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{folder}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    }


def test_language_model_scores(spark, folder, texts):
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts
    }
    train_texts = [text for doc_id, text in texts.items() if not is_held_out[doc_id]]
    reference_scorer = unigram_scorer(train_texts)
    scored_df = queries.language_model_scores(spark, folder)
    assert_rows_equal(
        scored_df.drop("train_tokens", "score"),
        [
            (doc_id, is_held_out[doc_id], *reference_scorer(text))
            for doc_id, text in texts.items()
        ],
    )
    held_out_rows = scored_df.filter("held_out").collect()
    assert held_out_rows[0].train_tokens == sum(
        len(split(text)) + 1 for text in train_texts
    )
    assert sum(row.score > row.base_score for row in held_out_rows) > 0.9 * len(
        held_out_rows
    )


def test_quality_verdicts(spark, folder, texts):
    scored_df = queries.quality_verdicts(spark, folder)
    assert_rows_equal(
        scored_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *text_counts(text)) for doc_id, text in texts.items()],
    )
    high_quality_df = scored_df.join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    ).filter("quality = 1 and not base_failed")
    assert high_quality_df.filter("kept").count() >= 0.95 * high_quality_df.count()


def test_license_matches(spark, folder, texts):
    matched_df = (
        queries.license_matches(spark, folder)
        .filter("license is not null")
        .select("doc_id")
    )
    assert_rows_equal(
        matched_df,
        [
            (doc_id,)
            for doc_id, text in texts.items()
            if "icense" in text or "rights reserved" in text
        ],
    )


def test_near_duplicates(spark, folder, texts):
    doc_ids = list(texts)
    shingle_sets = [shingles(text, 4) for text in texts.values()]
    roots = connected_components(
        len(doc_ids),
        lambda a, b: 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 85 * len(shingle_sets[a] | shingle_sets[b])
        > 0,
    )
    expected = [
        (doc_id, len(shingle_set), doc_ids[root])
        for doc_id, shingle_set, root in zip(doc_ids, shingle_sets, roots)
    ]
    assert_rows_equal(
        queries.near_duplicates(spark, folder).drop("component_size"), expected
    )


def test_source_mix(spark, folder, texts):
    plan = queries.source_mix(spark, folder).collect()
    sampled_sizes = Counter()
    assert {row.doc_id: row.size for row in plan} == {
        doc_id: len(split(text)) for doc_id, text in texts.items()
    }
    for row in plan:
        assert (
            row.taken in (0, row.size, 2 * row.size)
            and row.target <= 2 * row.source_size
        )
        sampled_sizes[row.source] += row.taken
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in plan))
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row.size for row in plan if row.source == source) / 2
        )


def test_balanced_shards(spark, folder, texts):
    connection = duckdb.connect()
    sharded_df = queries.balanced_shards(spark, folder)
    connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    assert_rows_equal(
        sharded_df.select("doc_id", "size", "shard", "slot"),
        connection.sql(queries.BALANCED_SHARDS_SQL).fetchall(),
    )
    assert_rows_equal(
        sharded_df.select("doc_id", "text_crc32"),
        [(doc_id, zlib.crc32(text.encode())) for doc_id, text in texts.items()],
    )


def test_personal_data_spans(spark, folder, texts):
    def summarize_spans(text):
        spans = seed_spans(text)
        counts = [
            sum(span[0] == pii_type for span in spans)
            for pii_type in ("email", "ip", "card", "phone")
        ]
        return (
            *counts,
            hashlib.sha256(
                ",".join(":".join(map(str, span)) for span in spans).encode()
            ).hexdigest(),
        )

    assert_rows_equal(
        queries.personal_data_spans(spark, folder).drop("spans"),
        [(doc_id, *summarize_spans(text)) for doc_id, text in texts.items()],
    )


def test_benchmark_contamination(spark, folder, texts):
    benchmark_items = pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist()
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, folder)
        .filter("contaminated")
        .collect()
    }
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_items)
    }
    assert exact_match_ids <= flagged_ids and len(flagged_ids) < 0.1 * len(texts)

"""Test held-out fold scores against the reference Kneser-Ney model across partitioning settings."""

import pickle
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from kithrank.llm import held_out, parcels
from kithrank.llm.kneser_ney import language_key, word_counts
from kithrank.llm.word_batches import split_words
from tests.llm.brute_force import KneserNey
from tests.llm.texts import documents, split, generate_text
from tests.support.compare import assert_rows_equal


@pytest.mark.parametrize(
    "broadcast_words, bucket_tokens", [(10**6, 10**6), (60, 150), (0, 500)]
)
def test_scores_each_fold_with_model_trained_on_other_fold_originals(
    spark, broadcast_words, bucket_tokens
):
    rows = [
        (
            doc,
            generate_text(doc, doc % 60),
            ("en", None)[doc % 3 == 0],
            doc % 2,
            doc % 7 > 0,
        )
        for doc in range(240)
    ]
    unmatched = [
        (-1, "in one fold only", "fr", 0, True),
        (-2, "never counted", "de", 1, False),
    ]
    schema = "doc_id long, text string, lang string, fold int, is_original boolean"
    docs = spark.createDataFrame(rows + unmatched, schema)
    texts = docs.withColumns({"content": col("doc_id"), "language": language_key()})
    words = word_counts(docs.filter("is_original")).rows
    weights = held_out.held_out_weights(texts, words, broadcast_words, bucket_tokens)

    expected = [(-1, None), (-2, None)]
    for lang, fold in {row[2:4] for row in rows}:
        training = [row[1] for row in rows if row[2:] == (lang, 1 - fold, True)]
        reference = KneserNey(
            training, 3, {word for text in training for word in split(text)}
        )
        scored = [row[:2] for row in rows if row[2:4] == (lang, fold)]
        expected += [
            (doc, -float(np.log10(reference.perplexity(text))) * (len(split(text)) + 1))
            for doc, text in scored
        ]
    assert_rows_equal(weights, expected)


def test_reads_texts_once_regardless_of_slice_count(spark):
    reads = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            reads.add(len(batch))
            yield batch

    docs = documents(spark, [(doc, generate_text(doc, 30)) for doc in range(40)])
    scoring_columns = {
        "content": col("doc_id"),
        "fold": col("doc_id") % 2,
        "is_original": lit(True),
    }
    texts = docs.mapInArrow(count_reads, docs.schema).withColumns(
        scoring_columns | {"language": language_key()}
    )
    weights = held_out.held_out_weights(texts, word_counts(docs).rows, bucket_tokens=80)
    assert weights.filter("held_out < 0").count() == reads.value == 40


def test_broadcasts_deserialize_without_kithrank(spark, monkeypatch):
    captured = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: captured.append(value) or broadcast(value),
    )
    docs = documents(spark, [(0, "a b"), (1, "b a")])
    scoring_columns = {
        "content": col("doc_id"),
        "fold": col("doc_id"),
        "is_original": lit(True),
    }
    held_out.held_out_weights(
        docs.withColumns(scoring_columns | {"language": language_key()}),
        word_counts(docs).rows,
    )
    assert captured and b"kithrank" not in pickle.dumps(captured)


def test_payloads_round_trip_integers_in_order():
    rng = np.random.default_rng(1)
    values = rng.integers(-(2**63), 2**63, (3, 999)) >> rng.integers(0, 64, (3, 999))
    buckets = rng.integers(0, 7, 999)
    encoded = pa.table(parcels.encode_payloads(5, buckets, values))
    assert np.array_equal(
        parcels.read_all_payloads(encoded, 5, 3),
        values[:, np.argsort(buckets, kind="stable")],
    )
    assert parcels.read_all_payloads(encoded, 4, 3).shape == (3, 0)


def test_trigram_counts_are_independent_of_chunk_size(monkeypatch):
    rng = np.random.default_rng(2)
    encoded = pa.table(
        parcels.encode_payloads(
            held_out._TOKENS, rng.integers(0, 9, 999), rng.integers(0, 4, (5, 999))
        )
    )
    unchunked = held_out._collect_trigrams(encoded)
    monkeypatch.setattr(parcels, "_CHUNK_ROWS", 200)
    assert len(unchunked.keys) == 64 and all(
        map(np.array_equal, unchunked, held_out._collect_trigrams(encoded))
    )


def test_scoring_decodes_bucket_once_and_is_independent_of_chunk_size(monkeypatch):
    rng = np.random.default_rng(4)
    size = 900
    vocab_size = 12
    decode_calls = []
    decode = parcels.unwrapped
    tokens = np.vstack(
        [
            np.arange(size) // 40,
            rng.integers(0, 4, size),
            rng.integers(0, vocab_size, (3, size)),
        ]
    )
    rows = pa.table(
        parcels.encode_payloads(held_out._TOKENS, np.arange(size) // 100, tokens)
    )
    layout = held_out._PartitionLayout(
        np.zeros(1, np.int64), None, vocab_size, np.full(3, 2), 4
    )
    totals = (
        np.ones((2, vocab_size + 1), np.uint8),
        np.ones((2, 3, 6)),
        np.ones((2, 4, 2, 6)),
        np.full((2, 4, 2, 3), 0.5),
    )
    monkeypatch.setattr(
        parcels,
        "unwrapped",
        lambda payload: decode_calls.append(payload) or decode(payload),
    )
    unchunked = held_out._score_bucket(layout, SimpleNamespace(value=totals), rows)
    assert len(decode_calls) == len(rows)

    monkeypatch.setattr(parcels, "_CHUNK_ROWS", 200)
    chunked = held_out._score_bucket(layout, SimpleNamespace(value=totals), rows)
    costs = [
        np.bincount(*parcels.read_all_payloads(table, held_out._COSTS, 2))
        for table in (unchunked, chunked)
    ]
    assert len(chunked) > len(unchunked) and np.array_equal(*costs)


@pytest.mark.parametrize("step", ["count", "score"])
def test_bucket_peak_memory_is_below_three_times_token_bytes(step):
    rng = np.random.default_rng(3)
    size = 400_000
    vocab_size = 5000
    tokens = np.vstack(
        [
            np.arange(size) // 500,
            rng.integers(0, 2, size),
            rng.integers(0, vocab_size, (3, size)),
        ]
    )
    rows = pa.table(
        parcels.encode_payloads(held_out._TOKENS, np.arange(size) // 4000, tokens)
    )
    layout = held_out._PartitionLayout(
        np.zeros(1, np.int64), None, vocab_size, np.full(3, 2), 4
    )
    totals = (
        np.ones((2, vocab_size + 1), np.uint8),
        np.ones((2, 3, 6)),
        np.ones((2, 4, 2, 6)),
        np.full((2, 4, 2, 3), 0.5),
    )
    tracemalloc.start()
    try:
        if step == "count":
            held_out._count(layout, rows)
        else:
            held_out._score_bucket(layout, SimpleNamespace(value=totals), rows)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 3 * tokens.nbytes


def test_split_words_avoids_arrow_pool_that_retains_freed_memory():
    texts = pa.array([generate_text(doc, 500) for doc in range(100)])
    bytes_before = pa.default_memory_pool().total_bytes_allocated()
    assert split_words(texts).lengths.sum() == 50_000
    bytes_allocated = pa.default_memory_pool().total_bytes_allocated() - bytes_before
    assert (
        bytes_allocated < texts.nbytes
        or pa.default_memory_pool().backend_name == "system"
    )

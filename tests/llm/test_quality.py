"""Test text counts and Kneser-Ney perplexity against reference implementations, and thresholds on corrupted text."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from kithrank.llm.coded_texts import encode_texts
from kithrank.llm.kneser_ney import fit_kneser_ney, language_key, word_counts
from kithrank.llm.quality import COUNT_COLUMNS, drop_low_quality, judge_quality
from kithrank.llm.word_batches import split_words
from tests.llm.brute_force import KneserNey, text_counts
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    split,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal
from tests.support.traffic import measure_scratch_bytes


@pytest.mark.parametrize("order, broadcast_entries", [(3, 10**6), (4, 150), (2, 0)])
def test_perplexities_match_reference_implementation(spark, order, broadcast_entries):
    train_rows = [
        (
            doc_id,
            generate_text(doc_id, doc_id % 50, "wv"[doc_id % 2]),
            ("en", None)[doc_id % 2],
        )
        for doc_id in range(160)
    ]
    test_rows = [
        (
            -doc_id,
            generate_text(-doc_id, 30, "wv"[doc_id % 3 == 0]),
            ("en", None)[doc_id % 2],
        )
        for doc_id in range(1, 13)
    ]
    reference_models = {}
    for lang in ("en", None):
        texts = [text for _, text, doc_lang in train_rows if doc_lang == lang]
        top_words = Counter(word for text in texts for word in split(text)).most_common(
            5
        )
        assert top_words[3][1] > top_words[4][1]
        reference_models[lang] = KneserNey(
            texts, order, {word for word, _ in top_words[:4]}
        )
    symbols = [*reference_models["en"].frequent, "<rare>", "<end>"]
    assert sum(
        reference_models["en"].probability(("<rare>",) * (order - 1), symbol)
        for symbol in symbols
    ) == pytest.approx(1)

    model = fit_kneser_ney(
        documents(spark, train_rows),
        order,
        frequent_words=4,
        broadcast_entries=broadcast_entries,
    )
    scored_df = judge_quality(
        documents(spark, train_rows + test_rows), model=model
    ).select("doc_id", "perplexity")
    assert_rows_equal(
        scored_df,
        [
            (doc_id, reference_models[lang].perplexity(text))
            for doc_id, text, lang in train_rows + test_rows
        ],
    )


def test_vocabulary_includes_all_words_by_default(spark):
    train_rows, test_rows = (
        [(doc_id, generate_text(doc_id, doc_id % 70)) for doc_id in ids]
        for ids in (range(100), range(100, 120))
    )
    texts = [text for _, text in train_rows]
    reference_model = KneserNey(
        texts, 3, {word for text in texts for word in split(text)}
    )
    assert len(reference_model.frequent) > 500
    model = fit_kneser_ney(documents(spark, train_rows), broadcast_entries=300)
    scored_df = judge_quality(
        documents(spark, train_rows + test_rows), model=model
    ).select("doc_id", "perplexity")
    assert_rows_equal(
        scored_df,
        [
            (doc_id, reference_model.perplexity(text))
            for doc_id, text in train_rows + test_rows
        ],
    )


def test_model_fit_on_encoded_originals_covers_all_their_keys(spark):
    rows = [(doc_id, generate_text(doc_id, doc_id % 70)) for doc_id in range(100)]
    metadata_columns = {
        "content": col("doc_id"),
        "fold": lit(0),
        "is_original": col("doc_id") < 80,
    }
    docs = documents(spark, rows).withColumns(
        metadata_columns | {"language": language_key()}
    )
    originals_df = docs.filter("is_original")
    texts = [text for _, text in rows[:80]]
    counts = word_counts(originals_df)
    model = fit_kneser_ney(
        originals_df,
        2,
        frequent_words=1,
        counts=counts,
        coded=encode_texts(docs, counts.rows, 50),
    )

    keys = model.coder.model_keys(
        split_words(pa.array(texts)), np.full(len(texts), docs.first().language)
    )
    lookup_result = model.weights.head._replace(is_complete=False).coded_sums(*keys)
    assert len(lookup_result["missed"].flatten()) == 0
    (top_word, top_count), (_, second_count) = Counter(
        word for text in texts for word in split(text)
    ).most_common(2)
    reference_model = KneserNey(texts, 2, {top_word})
    expected = [
        -np.log10(reference_model.perplexity(text)) * (len(split(text)) + 1)
        for text in texts
    ]
    assert top_count > second_count and lookup_result["weight"] == pytest.approx(
        expected
    )


def test_drops_text_with_shuffled_rare_words_and_its_near_duplicates(spark):
    rng = random.Random(3)

    def generate_phrases():
        common_ids = rng.choices(range(140), k=70)
        rare_ids = rng.choices(range(300), k=70)
        return [
            word
            for a, b in zip(common_ids, rare_ids)
            for word in (f"a{a}", f"b{a}", f"rare{b}", f"rarer{b}")
        ]

    clean_rows = [(doc_id, " ".join(generate_phrases())) for doc_id in range(200)]
    # Synthetic corrupted texts: the first document with its rare words shuffled, plus near-duplicates of the result.
    rare_words = [word for word in split(clean_rows[0][1]) if word.startswith("rare")]
    rng.shuffle(rare_words)
    shuffled_text = " ".join(
        rare_words.pop() if word.startswith("rare") else word
        for word in split(clean_rows[0][1])
    )
    corrupt_rows = [(200, shuffled_text)] + [
        (200 + i, f"{shuffled_text} a{i} b{i} rare{i} rarer{i}") for i in range(1, 9)
    ]
    assert_rows_equal(
        drop_low_quality(documents(spark, clean_rows + corrupt_rows)).select("doc_id"),
        [row[:1] for row in clean_rows],
    )


def test_perplexity_thresholds_are_computed_per_language(spark):
    rng = random.Random(2)
    clean_rows = [
        (doc_id, generate_text(doc_id, rng.randrange(20, 500)), "en")
        for doc_id in range(300)
    ]
    # A small-vocabulary language whose typical perplexity is below the other language's lower threshold.
    clean_rows += [
        (doc_id, " ".join(rng.choices("abcdefghijkl", k=200)), "xx")
        for doc_id in range(300, 400)
    ]
    # A valid text is kept regardless of how many duplicates it has.
    clean_rows += [
        (-doc_id, generate_text("copied", 200) + " extra" * (doc_id % 2), "en")
        for doc_id in range(101, 180)
    ]
    # Deliberately corrupted texts: gibberish, a table, and a text labeled with the wrong language.
    corrupt_rows = [
        (400, " ".join(f"q{rng.random()}" for _ in range(300)), "en"),
        (401, " | ".join(generate_words("table", 150)), "en"),
        (402, generate_text("misplaced", 200), "xx"),
    ]
    # A text with no words from its language's vocabulary is dropped even if it has many duplicates.
    corrupt_rows += [
        (-doc_id, generate_text("copied", 200, "v") + " extra" * (doc_id % 2), "en")
        for doc_id in range(1, 80)
    ]
    assert_rows_equal(
        drop_low_quality(documents(spark, clean_rows + corrupt_rows)).select("doc_id"),
        [row[:1] for row in clean_rows],
    )


@pytest.mark.parametrize("own_words", [0, 2])
def test_filtering_is_unchanged_when_a_third_of_rows_are_duplicates(spark, own_words):
    clean_rows = [
        (doc_id, generate_text(doc_id, 100 + doc_id), "de" if doc_id < 60 else "en")
        for doc_id in range(400)
    ]
    duplicate_rows = [
        (-doc_id, f"{clean_rows[57][1]} {generate_text(-doc_id, own_words)}", "de")
        for doc_id in range(1, 202)
    ]
    # Synthetic, deliberately corrupted texts.
    corrupt_rows = [
        (doc_id, generate_text(doc_id, 150, f"q{doc_id}"), "de")
        for doc_id in (400, 401)
    ]
    filtered_df = drop_low_quality(
        documents(spark, clean_rows + duplicate_rows + corrupt_rows)
    )
    assert_rows_equal(
        filtered_df.select("doc_id"), [row[:1] for row in clean_rows + duplicate_rows]
    )


def test_perplexity_range_has_minimum_width(spark):
    model = fit_kneser_ney(documents(spark, [(0, generate_text(0, 500))]))
    # These texts contain only out-of-vocabulary words, so they all have the same perplexity.
    scored_df = judge_quality(
        documents(
            spark, [(doc_id, generate_text(doc_id, 50, "v")) for doc_id in range(20)]
        ),
        model=model,
    )
    assert (
        scored_df.filter("kept and max_perplexity > 1.2 * min_perplexity").count() == 20
    )


def test_counts_and_quality_flags_for_edge_cases(spark):
    repeated_ngram = "a b c d e f g h "
    unique_words = [f"own{i}" for i in range(60)]
    texts = [
        "<a> #\n \n \n<a> #\n<a> # \nx\r\nx",
        "z " * 9,
        " ".join(unique_words[:19]),
        " ".join(unique_words[:20]),
        repeated_ngram * 3 + " ".join(unique_words[:56]),
        repeated_ngram * 3 + " ".join(unique_words[:55]),
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(texts))
    scored_df = judge_quality(with_clashing_columns(documents(spark, rows)))
    expected_failures = [True, True, True, False, False, True, False, False, True] + [
        True,
        True,
        True,
        False,
        False,
        True,
    ]
    expected = [
        (row[0], *text_counts(row[1]), failed, not failed)
        for row, failed in zip(rows, expected_failures)
    ]
    assert_rows_equal(
        scored_df.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept"), expected
    )
    assert judge_quality(documents(spark, [])).isEmpty()


def test_quality_scoring_writes_few_scratch_bytes_per_word(spark):
    rng = random.Random(8)
    words = [f"word{i}" for i in range(2000)]
    docs = documents(
        spark, [(doc_id, " ".join(rng.choices(words, k=2000))) for doc_id in range(200)]
    )
    assert 0 < measure_scratch_bytes(lambda: judge_quality(docs)) < 10 * 200 * 2000

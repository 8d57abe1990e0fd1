"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from kithrank.llm import jaccard_join
from kithrank.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tests.llm.brute_force import connected_components, shingles
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal


def make_similar_texts():
    """Generate randomly edited texts with sizes on both sides of the band limits, plus texts that share a passage."""
    rng = random.Random(5)
    texts = [
        "a",
        "A",
        "a b",
        "a  B",
        "É",
        "é",
        "a b c d",
        "a b c d e",
        "z z z z z z",
        "z z z z z z z z z",
    ]
    for seed, length in enumerate([12, 20, 35, 36, 66, 70, 131, 135, 260, 520]):
        variants = [generate_words(seed, length)]
        for _ in range(25):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(1, 1 + length // 30)):
                pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
                words[pos : pos + rng.randrange(3)] = generate_words(
                    rng.random(), rng.randrange(3)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    return texts + [
        f"{generate_text('passage', 80)} {generate_text(-suffix_len, suffix_len, 'v')}"
        for suffix_len in range(1, 40)
    ]


@pytest.mark.parametrize(
    "width, threshold, hot_share", [(4, "0.85", 1e-3), (5, "0.8", 1e-5), (2, "0.4", 1)]
)
def test_groups_match_brute_force(spark, monkeypatch, width, threshold, hot_share):
    monkeypatch.setattr(jaccard_join, "_HOT_SHARE", hot_share)
    texts = make_similar_texts()
    sets = [shingles(text, width) for text in texts]
    labels = connected_components(
        len(sets),
        lambda a, b: len(sets[a] & sets[b])
        >= Fraction(threshold) * len(sets[a] | sets[b]),
    )
    groups = near_duplicate_groups(
        documents(spark, list(enumerate(texts))), width, float(threshold)
    )
    expected = [
        (doc, len(sets[doc]), label, labels.count(label), doc == label)
        for doc, label in enumerate(labels)
    ]
    assert_rows_equal(groups.drop("text_hash"), expected)


def test_join_finds_all_similar_pairs_of_distinct_texts(spark):
    texts = make_similar_texts()
    sets = {texts.index(text): shingles(text, 5) for text in texts}
    pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    ]
    assert any(jaccard == 0.8 for _, _, jaccard in pairs)
    docs = with_clashing_columns(documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]))
    assert_rows_equal(similar_pairs(docs), [pair for pair in pairs if pair[2] >= 0.8])


def test_large_near_duplicate_group_avoids_quadratic_comparisons(spark, monkeypatch):
    base = generate_words("base", 150)
    pair_counts = []
    original_verify = jaccard_join._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    rows = [
        (doc, " ".join([*base[: doc % 150], f"own{doc}", *base[doc % 150 + 1 :]]))
        for doc in range(3000)
    ]
    groups = near_duplicate_groups(documents(spark, rows))
    assert_rows_equal(
        groups.select("component_id", "component_size").distinct(), [(0, 3000)]
    )
    assert sum(pair_counts) < 20 * len(rows)


def test_handles_edge_case_rows(spark):
    duplicates = [
        (None, LONG_TEXT + " and more", "en", "web"),
        (9006, generate_text("twice", 60), "de", "other"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, (9007, None), *duplicates])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "text"),
        {row[:2] for row in [*EDGE_CASE_ROWS, (9007, None)]},
    )
    assert near_duplicate_groups(documents(spark, [])).isEmpty()

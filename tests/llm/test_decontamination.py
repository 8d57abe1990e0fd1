"""Test spaced-seed matching against a brute-force comparison of all document and benchmark windows."""

import random

import pytest

from kithrank.llm.decontamination import SeedDesign, contamination_report, find_overlaps
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SeedDesign(masks=("11110011",))


@pytest.mark.usefixtures("many_partitions")
def test_overlaps_match_brute_force(spark):
    rng = random.Random(10)
    items = [
        generate_words(f"item {item}", length)
        for item, length in enumerate([5, 8, 12, 13, 14, 25, 40])
    ]
    texts = []
    for doc_id in range(150):
        mutated = [
            word if rng.random() > 0.12 else "changed" for word in rng.choice(items)
        ]
        texts.append(
            generate_words(doc_id, rng.choice([0, 1, 20]))
            + mutated[rng.choice([0, 0, 2]) :]
            + generate_words(-doc_id, rng.choice([0, 9]))
        )

    expected = []
    for doc_id, words in enumerate(texts):
        for item_id, item in enumerate(items):
            length = min(len(item), 13)
            for start in range(len(words) - length + 1):
                offsets = range(len(item) - length + 1)
                mismatches = min(
                    sum(map(str.__ne__, words[start : start + length], item[offset:]))
                    for offset in offsets
                )
                if mismatches <= 2 * length // 13:
                    expected.append(
                        (doc_id, start, start + length, item_id, mismatches)
                    )

    docs = documents(
        spark,
        [(doc_id, ",\n".join(words).upper()) for doc_id, words in enumerate(texts)],
    )
    overlaps = find_overlaps(
        docs, benchmark(spark, list(enumerate(map(" ".join, items))))
    )
    assert {row[-1] for row in expected} == {0, 1, 2}
    assert_rows_equal(overlaps.drop("text_hash"), expected)


def test_allowed_substitutions_scale_with_item_length(spark):
    items = {
        length: [f"item{length}word{pos}" for pos in range(length)]
        for length in range(1, 13)
    }
    cases = []
    for length, item in items.items():
        for mutated_positions in [
            set(),
            *({pos} for pos in range(length)),
            {0, length - 1},
        ]:
            text = " ".join(
                "changed" if pos in mutated_positions else word
                for pos, word in enumerate(item)
            )
            expected = [length] if len(mutated_positions) <= (length >= 7) else []
            cases += [
                (text, expected),
                (f"{generate_text(length, 20)} {text}", expected),
            ]
    docs = documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    report = contamination_report(
        docs,
        benchmark(spark, [(length, " ".join(item)) for length, item in items.items()]),
    )
    assert_rows_equal(
        report.select("doc_id", "item_ids"),
        [(doc_id, expected) for doc_id, (_, expected) in enumerate(cases)],
    )


def test_handles_edge_case_rows(spark):
    suffix = " ".join(LONG_TEXT.split()[-13:])
    items = [
        (2, suffix),
        (1, suffix),
        (3, None),
        (4, ""),
        (None, generate_text("twice", 60)),
    ]
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    report = contamination_report(
        docs, with_clashing_columns(benchmark(spark, items))
    ).drop("text_hash")
    assert report.count() == len(EDGE_CASE_ROWS)
    assert_rows_equal(
        report.filter("contaminated"),
        [(9004, True, 13, [1]), (9006, True, 60, []), (9006, True, 60, [])],
    )
    assert (
        contamination_report(docs, benchmark(spark, []))
        .filter("contaminated")
        .isEmpty()
    )
    assert contamination_report(documents(spark, []), benchmark(spark, items)).isEmpty()

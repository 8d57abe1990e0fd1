"""Test patience alignment properties, and license detection on embedded and altered license texts."""

import random
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from kithrank.llm import corpus
from kithrank.llm.license_templates import TEMPLATES
from kithrank.llm.licenses import scan_licenses
from kithrank.llm.patience import align, longest_increasing_subsequence
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)


def rises(values) -> bool:
    return all(a < b for a, b in zip(values, values[1:]))


@given(st.permutations(range(8)))
def test_increasing_subsequence_has_maximum_length(values):
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert rises(subsequence) and not any(
        map(rises, combinations(values, len(subsequence) + 1))
    )


@given(st.text("abcdef", max_size=20), st.text("abcdef", max_size=20))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[a] == template[b] for a, b in pairs) and all(
        map(rises, zip(*pairs))
    )


def test_aligns_gaps_on_locally_unique_words():
    text = "x the y ONE z the w TWO".split()
    template = "a the b ONE c the d TWO".split()
    assert align(text, template) == [(1, 1), (3, 3), (5, 5), (7, 7)]


def test_detects_correct_license_for_every_template(spark):
    texts = [
        f"😀 {generate_text(index, 50)}\n# {template.text.upper()}\n{generate_text(-index, 50)}"
        for index, template in enumerate(TEMPLATES)
    ]
    for row in scan_licenses(documents(spark, list(enumerate(texts)))).collect():
        template, (match,) = TEMPLATES[row.doc_id], row.matches
        assert (row.license, row.coverage) == (template.license, 1)
        assert texts[row.doc_id][
            match.start : match.end
        ] == template.text.upper().rstrip(".")


def test_altered_repeated_and_unrelated_texts(spark):
    # The license texts are deliberately altered for the test.
    words = TEMPLATES[0].text.replace("/", " ").split()
    cases = {
        " ".join(
            "other" if pos % 10 == 5 else word for pos, word in enumerate(words)
        ): [("MIT", 0.89)],
        " ".join([*words[:40], generate_text(1, 30), *words[40:]]): [("MIT", 1)],
        " ".join(words * 3): [("MIT", 1)] * 3,
        " ".join(words[:50]): [],
        " ".join(random.Random(3).sample(words, len(words))): [],
        "Released under the Other License. Rights are all reserved": [],
        "Licensed under the GNU General Public License, version 7": [],
        "Licensed under the MIT license; all rights reserved": [
            ("MIT", 0.8),
            ("LicenseRef-Proprietary", 1),
        ],
    }
    results = (
        scan_licenses(documents(spark, list(enumerate(cases))))
        .orderBy("doc_id")
        .collect()
    )
    for row, expected in zip(results, cases.values()):
        assert [
            (match.license, pytest.approx(match.coverage, abs=0.01))
            for match in row.matches
        ] == expected


def test_handles_edge_case_rows(spark):
    rows = EDGE_CASE_ROWS + 2 * [(None, f"{LONG_TEXT} Licensed under CC BY-NC 4.0")]
    results = (
        scan_licenses(with_clashing_columns(documents(spark, rows)))
        .orderBy("coverage")
        .collect()
    )
    assert [(row.license, row.coverage) for row in results] == [(None, 0)] * len(
        EDGE_CASE_ROWS
    ) + [("CC-BY-NC-4.0", 1)] * 2
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_detects_notices_in_every_chunk_of_large_batch(spark, monkeypatch):
    monkeypatch.setattr(corpus, "use_all_cores", lambda docs: docs.coalesce(1))
    notice = "Licensed under CC BY-NC 4.0"
    rows = [(doc_id, f"{'é' * (100_000 + doc_id)} {notice}") for doc_id in range(40)]
    results = scan_licenses(documents(spark, rows)).orderBy("doc_id").collect()
    spans = [
        [(match.license, match.start, match.end) for match in row.matches]
        for row in results
    ]
    assert spans == [
        [("CC-BY-NC-4.0", len(text) - len(notice), len(text))] for _, text in rows
    ]

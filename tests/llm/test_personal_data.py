"""Test PII seed spans against reference regexes, and discovery of injected identifiers. All data is synthetic."""

import random
import re

from kithrank.llm.personal_data import find_personal_data, redact
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + pos % 2), 10))
        for pos, digit in enumerate(reversed(digits(value)))
    )
    return 14 <= len(digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
]


def seed_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]
    return sorted(spans, key=lambda span: span[1])


def test_seed_spans_match_reference_patterns(spark):
    rng = random.Random(8)
    parts = [
        *" .-+@😀(a07\n",
        "4111 1111-1111 1111",
        "a.b@c.de",
        "10.0.0.0255",
        "1.2.3.256",
        "+1 (555) 010-9999",
        "0" * 14,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(3000)]
    for row in find_personal_data(documents(spark, list(enumerate(texts)))).collect():
        spans = [tuple(span[:3]) for span in row.spans]
        assert [span for span in spans if span[0] != "identifier"] == seed_spans(
            texts[row.doc_id]
        ), texts[row.doc_id]
        for kind, start, end in spans:
            assert (
                kind != "identifier"
                or sum(a < end and start < b for _, a, b in spans) == 1
            )


def test_patterns_discover_identifiers_two_hops_from_seeds(spark):
    lines = [f"reach me at person{number}@mail.example" for number in range(40)]
    lines += [f"reach me at KD-77{number}00" for number in range(8)]
    lines += [f"account no: KD-77{number}00" for number in range(8)]
    lines += ["account no: zz_914_xy", "elsewhere KD-77300", "reach me at @some_handle"]
    non_pii = [f"posted at 2021-03-{day:02}" for day in range(1, 29)] + [
        "version 10.2.1",
        "reach me at home",
    ]
    # Duplicate sentences count as evidence only once.
    duplicates = ["shipped with one@mail.example"] * 50
    texts = [
        f"{generate_text(index, 5)} {line}"
        for index, line in enumerate(
            [*lines, *non_pii, *duplicates, "shipped with B52-900"]
        )
    ]
    detections = find_personal_data(documents(spark, list(enumerate(texts)))).collect()
    discovered = [
        (row.doc_id, span)
        for row in detections
        for span in row.spans
        if span.kind == "identifier"
    ]
    expected = {index: lines[index].split()[-1] for index in range(40, len(lines))}
    assert {
        doc_id: texts[doc_id][span.start : span.end] for doc_id, span in discovered
    } == expected
    assert all(0.6 < span.confidence < 1 for _, span in discovered)


def test_detection_and_redaction_handle_edge_case_rows(spark):
    redaction_cases = {
        "😀 a@b.cd, +4111111111111111@x.yz end 1.2.3.4": "😀 <email>, <email><card> end <ip>",
        "1 " * 50_000
        + "a" * 50_000
        + " x@"
        + "y." * 20_000
        + "z": "1 " * 50_000
        + "a" * 50_000
        + " <email>",
        "1.1.1.1, " * 5000: "<ip>, " * 5000,
    }
    docs = with_clashing_columns(
        documents(
            spark, EDGE_CASE_ROWS + 2 * [(None, text) for text in redaction_cases]
        )
    )
    detections = find_personal_data(docs)
    assert sorted(len(row.spans) for row in detections.collect()) == [0] * len(
        EDGE_CASE_ROWS
    ) + [1, 1, 4, 4, 5000, 5000]
    redacted = redact(docs, detections)
    assert redacted.columns == docs.columns
    assert_rows_equal(
        redacted.select("text"),
        [
            (text,)
            for text in [
                *(row[1] for row in EDGE_CASE_ROWS),
                *2 * list(redaction_cases.values()),
            ]
        ],
    )
    assert find_personal_data(documents(spark, [])).isEmpty()

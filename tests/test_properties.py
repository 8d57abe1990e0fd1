"""Laws that hold for any input. The inputs are generated, and the damaged lines are made up for the test."""

import json
import random
import re
import unicodedata
from decimal import Decimal
from itertools import combinations
from urllib.parse import unquote_plus

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lower

from kithrank.analytics.similarity import similar_users_by_hashtags
from kithrank.functions.numbers import exact_id
from kithrank.functions.text import hashtag_hits, phrase_hits, url_decoded
from kithrank.operators.parsing import parse_tweet_lines
from kithrank.plans.build import build_tables
from kithrank.plans.recommendations import recommend
from kithrank.queries.inputs import Inputs
from kithrank.schemas import SERVING_LAYOUTS
from tests.support.builders import create_df, serving_tables, tweet_line
from tests.support.compare import assert_rows_equal, rows

# Each example is a whole table, because a Spark job per value would take too long.
property_test_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def table_strategy(row_strategy):
    return st.lists(row_strategy, min_size=60, max_size=60)


def starts(text: str, substring: str) -> list[int]:
    return [
        position
        for position in range(len(text))
        if text.startswith(substring, position)
    ]


def parse_integer_id(value) -> int | None:
    if type(value) not in (int, Decimal) or not -(2**63) - 1 < value < 2**63:
        return None
    return int(value)


def strict_object(line: str) -> dict | None:
    try:
        parsed = json.loads(line, parse_float=Decimal, parse_constant=int)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


@property_test_settings
@given(
    table_strategy(
        st.tuples(*[st.text("aA#\\EQ.+%2 İΣς𠀀", min_size=1, max_size=3)] * 2)
    )
)
def test_phrase_and_hashtag_hits_match_naive_search(spark, cases):
    input_rows = [
        (f"{term}{term}#{term.upper()}{suffix}#{term}", term) for term, suffix in cases
    ]
    expected = []
    for text, term in input_rows:
        phrase = term if re.search("%(?![0-9A-Fa-f]{2})", term) else unquote_plus(term)
        lowered, tag = text.lower() + " ", f"#{term.lower()}"
        next_chars = [
            lowered[position + len(tag)] for position in starts(lowered[:-1], tag)
        ]
        boundaries = [
            c
            for c in next_chars
            if ord(c) > 0xFFFF or not unicodedata.category(c).startswith(("L", "Nd"))
        ]
        expected.append((text, term, len(starts(text, phrase)), len(boundaries)))
    hits = phrase_hits(col("text"), url_decoded(col("needle"))), hashtag_hits(
        lower("text"), lower("needle")
    )
    assert_rows_equal(
        create_df(spark, "text string, needle string", input_rows).select("*", *hits),
        expected,
    )


@property_test_settings
@given(
    table_strategy(
        st.tuples(
            st.integers(-(10**20), 10**20), st.integers(0, 10**25), st.integers(-22, 22)
        )
    )
)
def test_exact_id_matches_decimal_arithmetic(spark, cases):
    numbers = [f"{whole}.{fraction}e{exponent}" for whole, fraction, exponent in cases]
    ids_df = create_df(
        spark, "number string", [(number,) for number in numbers]
    ).select("*", exact_id(col("number")))
    assert_rows_equal(
        ids_df, [(number, parse_integer_id(Decimal(number))) for number in numbers]
    )


def test_corrupted_lines_are_accepted_iff_valid_json(spark):
    rng, lines = random.Random(5), []
    for _ in range(5000):
        line = tweet_line(
            id=2**53 + 1,
            text="é \\ #a",
            geo=[1.5, None],
            retweeted_status={"user": {"id": 3}},
        )
        for _ in range(rng.randint(1, 2)):
            pos = rng.choice(
                [0, len(line) - 1, len(line), *rng.choices(range(len(line)), k=9)]
            )
            line = (
                line[:pos]
                + rng.choice(["", *"{}[],:\"' \t\\0.e-/"])
                + line[pos + rng.randrange(2) :]
            )
        lines.append(line)
    objects = {
        line_id: parsed
        for line_id, parsed in enumerate(map(strict_object, lines))
        if parsed is not None
    }
    expected = [
        (line_id, parse_integer_id(parsed.get("id")), parsed.get("lang"))
        for line_id, parsed in objects.items()
    ]
    tweets_df = parse_tweet_lines(
        create_df(spark, "line_id long, line string", enumerate(lines))
    )
    assert_rows_equal(tweets_df.select("line_id", "tweet_id", "lang"), expected)


@pytest.mark.parametrize("threshold", [0.5, 0.3])
def test_similar_users_match_brute_force_jaccard_across_tag_set_sizes(spark, threshold):
    rng = random.Random(6)
    sizes = rng.choices(range(3, 45), k=300)
    tag_sets = [set(rng.sample(range(size + size // 2 + 2), size)) for size in sizes]
    expected = [
        (user_a, user_b, len(a & b), len(a & b) / len(a | b), False)
        for (user_a, a), (user_b, b) in combinations(enumerate(tag_sets), 2)
        if min(len(a), len(b)) >= 5 and len(a & b) / len(a | b) >= threshold
    ]
    hashtag_rows = [
        (user_id, str(tag), 1) for user_id, tags in enumerate(tag_sets) for tag in tags
    ]
    tables = serving_tables(
        spark, user_hashtags=[*hashtag_rows, (0, "unused", 0), (1, "unused", None)]
    )
    assert_rows_equal(
        similar_users_by_hashtags(tables.user_hashtags, tables.contacts, threshold),
        expected,
    )


def test_built_tables_have_unique_keys_and_ignore_order_partitioning_and_duplicates(
    spark, folder_of
):
    inputs = Inputs(spark, folder_of("awkward"))
    baseline_tables = build_tables(inputs.tweets, inputs.stop)
    shuffled_tables = build_tables(
        inputs.tweets.union(inputs.tweets).repartition(7), inputs.stop
    )
    for layout in SERVING_LAYOUTS:
        baseline_rows = rows(baseline_tables.rows(layout))
        assert baseline_rows == rows(shuffled_tables.rows(layout))
        assert len({row[: layout.key_width] for row in baseline_rows}) == len(
            baseline_rows
        )
    assert (
        sum(
            replies + retweets
            for *_, replies, retweets in rows(baseline_tables.contacts)
        )
        == inputs.edges.count()
    )


def test_requests_do_not_affect_each_other(spark, folder_of):
    inputs = Inputs(spark, folder_of("awkward"))
    batch_rows = rows(recommend(inputs.requests, inputs.serving_tables))
    for request_id in (batch_rows[0][0], batch_rows[-1][0]):
        isolated_df = recommend(
            inputs.requests.filter(col("request_id") == request_id),
            inputs.serving_tables,
        )
        assert rows(isolated_df) == [row for row in batch_rows if row[0] == request_id]


JSON_FIELD_NAMES = st.sampled_from(
    ["id", "id_str", "text", "user", "entities", "hashtags", "retweeted_status", "lang"]
)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text('{":1.e \\'),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(JSON_FIELD_NAMES, inner, max_size=4),
    max_leaves=8,
)


@property_test_settings
@given(
    st.lists(
        st.tuples(
            st.dictionaries(JSON_FIELD_NAMES, JSON_VALUES, max_size=3), JSON_VALUES
        ),
        min_size=10,
        max_size=30,
    )
)
def test_parsing_ignores_surrounding_whitespace(spark, cases):
    lines = [
        tweet_line(**{"entities": {"hashtags": [{"text": tag}]}} | overrides)
        for overrides, tag in cases
    ]
    unpadded_rows, padded_rows = (
        rows(
            parse_tweet_lines(
                create_df(
                    spark,
                    "line_id long, line string",
                    enumerate(map(template.format, lines)),
                )
            )
        )
        for template in ("{}", " {}\t")
    )
    assert unpadded_rows == padded_rows and len(unpadded_rows) == len(lines)

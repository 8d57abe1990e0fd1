"""Column expressions, case by case. The broken values are made up for the test."""

import math
import sys
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col, lit, lower

from kithrank.functions import json_text, numbers, text, times
from kithrank.functions.scores import interaction_score
from tests.support.builders import create_df


@pytest.fixture
def check(spark):
    """Assert that an expression maps each input (a value or a tuple of arguments) to its expected output."""

    def assert_cases(expression, cases: dict, data_type: str = "string") -> None:
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        column_names = [f"argument_{i}" for i in range(len(inputs[0]))]
        df = create_df(
            spark, ", ".join(f"{name} {data_type}" for name in column_names), inputs
        )
        results = df.select(expression(*map(col, column_names))).collect()
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return assert_cases


def test_whitespace_matches_python_isspace():
    assert text.WHITE_SPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


def test_fold_ascii_lowercases_only_ascii_letters(check):
    check(
        text.fold_ascii, {"AbZ_1": "abz_1", "ÉCOLE": "École", "ТОЗ": "ТОЗ", None: None}
    )


def test_single_line_replaces_only_separators(check):
    check(
        text.single_line,
        {"a\r\nb\tc": "a  b c", ' "C:\\new"\x01\x85 ': ' "C:\\new"\x01\x85 ', None: ""},
    )


def test_url_decoding_runs_once_and_leaves_malformed_input_unchanged(check):
    valid_cases = {
        "a%20b": "a b",
        "a+b": "a b",
        "%2520": "%20",
        "%c3%A9": "é",
        "%FF": "\N{REPLACEMENT CHARACTER}",
    }
    check(
        text.url_decoded,
        valid_cases
        | {
            malformed: malformed
            for malformed in ("100%", "%zz+a", "a+%2", "%+5", "%-0")
        },
    )


def test_phrase_hits_counts_literal_overlapping_matches(check):
    cases = {
        ("aaaa", "aa"): 3,
        ("Cloud cloud", "cloud"): 1,
        ("a.b a+b", "a.b"): 1,
        ("\\E.\\Ex", "\\E."): 1,
        ("a\\\\", "\\"): 2,
        ("😀😀😀", "😀😀"): 2,
        ("", "a"): 0,
        ("x" * 50_000 + "end", "end"): 1,
    }
    check(text.phrase_hits, cases)


def test_hashtag_matches_only_when_not_followed_by_letter_or_digit(check):
    two_matches = dict.fromkeys(["#Spark #SPARK", "#spark#spark"], 2)
    one_match = dict.fromkeys(["#spark_sql", "x#spark", "#spark²", "#spark𠀀"], 1)
    no_match = dict.fromkeys(["#sparkle", "#spark2", "#sparké", "#spark٣", "spark"], 0)
    check(
        lambda line: text.hashtag_hits(lower(line), lit("spark")),
        two_matches | one_match | no_match,
    )


def test_strict_long_parses_only_in_range_integers(check):
    valid_cases = {
        "+5": 5,
        "007": 7,
        "-0": 0,
        "0" * 30 + "1": 1,
        str(-(2**63)): -(2**63),
    }
    check(
        numbers.strict_long,
        valid_cases
        | dict.fromkeys(["", "+", "1.0", " 5", "5\n", "1e3", "٣", str(2**63), None]),
    )


def test_exact_id_truncates_toward_zero_without_precision_loss(check):
    valid_cases = {
        "12.7": 12,
        "-12.7": -12,
        "12." + "9" * 40: 12,
        "1e3": 1000,
        ".5": 0,
        "0.00123E+4": 12,
        "0e999": 0,
        "7e-99999999999": 0,
        "9.007199254740993e15": 2**53 + 1,
        f"{2**63 - 1}.9": 2**63 - 1,
    }
    invalid_inputs = [
        "",
        ".",
        "e3",
        "n/a",
        "true",
        "1_000",
        "0x10",
        "1d",
        "NaN",
        "1e19",
        "1e99999999999",
        str(2**63),
    ]
    check(numbers.exact_id, valid_cases | dict.fromkeys(invalid_inputs))


def test_float_ids_lose_precision_above_2_pow_53(check):
    check(
        numbers.float_id, {str(2**53 + 1): 2**53, "12.7": 12, "1d": None, "1e30": None}
    )
    check(
        numbers.nearest_float,
        {2**53 + 1: 2**53, 2**53 + 3: 2**53 + 4, 2**63 - 2: 2**63 - 1, None: None},
        "long",
    )


def test_posted_second_parses_only_valid_twitter_timestamps(check):
    noon_epoch = int(datetime(2024, 2, 29, 12, tzinfo=timezone.utc).timestamp())
    valid_cases = {
        "Thu Feb 29 12:00:00 +0000 2024": noon_epoch,
        "Sun Feb 29 06:30:00 -0530 2024": noon_epoch,
        "Fri Mar 01 06:00:00 +1800 2024": noon_epoch,
    }
    invalid_inputs = [
        "Wed Feb 29 12:00:00 +0000 2023",
        "Thu Feb 29 12:00:60 +0000 2024",
        "Thu Feb 29 12:00:00 +1830 2024",
        "Thu Feb  9 12:00:00 +0000 2024",
        "Xyz Feb 29 12:00:00 +0000 2024",
        "Thu Feb 29 12:00:00 +0000 2024 ",
    ]
    check(times.posted_second, valid_cases | dict.fromkeys(invalid_inputs))


def test_day_and_week_boundaries_use_utc(check):
    check(
        times.utc_day,
        {-1: date(1969, 12, 31), 86399: date(1970, 1, 1), 86400: date(1970, 1, 2)},
        "long",
    )
    check(
        times.utc_week,
        {4 * 86400 - 1: date(1969, 12, 29), 4 * 86400: date(1970, 1, 5)},
        "long",
    )


def test_line_must_be_exactly_one_strict_json_object(check):
    valid_objects = [
        "{}",
        ' {"a": [1, {"b": null}]}\t',
        '{"seal": {"x": 1}}',
        '{"a": 1, "a": 2}',
    ]
    non_objects = ["", " ", "42", "null", '"{}"', "[{}]"]
    trailing_content = ["{} x", "{}]", "{}{}", "{},{}", '{},{"seal":"0"}]']
    malformed = [
        "{'a': 1}",
        "{a: 1}",
        '{"a": 1,}',
        '{"a": 01}',
        '{"a": NaN}',
        '{"a": "\\x"}',
        '{"a": "\t"}',
        '{"a": 1',
    ]
    check(
        json_text.is_one_object,
        dict.fromkeys(valid_objects, True)
        | dict.fromkeys(non_objects + trailing_content + malformed, False),
    )


def test_interaction_score_does_not_overflow_on_max_long(spark):
    counts_df = create_df(
        spark, "reply_count long, retweet_count long", [(2**63 - 1, None)]
    )
    assert counts_df.select(interaction_score()).first()[0] == pytest.approx(
        64 * math.log(2)
    )

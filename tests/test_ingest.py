"""Parsing, cleaning, quarantine and the daily archive. The corrupt lines are made up for the test."""

from datetime import date

import pytest

from kithrank.analytics.feed import profile_tweet_fields
from kithrank.operators.cleaning import DEDUPE_ORDER, clean_tweets, validate_lines
from kithrank.operators.parsing import parse_tweet_lines
from kithrank.plans import archive, quarantine
from kithrank.queries.inputs import Inputs
from kithrank.schemas import DELIVERY_SCHEMA, TWEET_LINE_SCHEMA
from tests.support.builders import create_df, tweet, tweet_line
from tests.support.compare import assert_rows_equal, rows


def create_tweet_lines_df(spark, lines):
    return create_df(
        spark,
        TWEET_LINE_SCHEMA,
        [
            {"line_id": n, "file_name": "f", "line": line}
            for n, line in enumerate(lines)
        ],
    )


def test_ids_fall_back_to_id_str_fields(spark):
    lines = [
        tweet_line(
            id="abc",
            id_str="7",
            user={"id": None, "id_str": "8"},
            in_reply_to_user_id_str="9",
        ),
        tweet_line(
            id=0, id_str="7", in_reply_to_user_id="abc", in_reply_to_user_id_str="9"
        ),
        '{"id": 9007199254740993.5, "user": {"id" : 9.007199254740995e15}}',
    ]
    parsed_df = parse_tweet_lines(create_tweet_lines_df(spark, lines)).select(
        "tweet_id", "user_id", "reply_to_user_id"
    )
    assert_rows_equal(
        parsed_df, [(7, 8, 9), (0, 2, None), (2**53 + 1, 2**53 + 3, None)]
    )


def test_adjacent_large_ids_collide_in_float_mode(spark):
    lines_df = create_tweet_lines_df(
        spark, [tweet_line(id=2**53), tweet_line(id=2**53 + 1)]
    )
    assert [
        clean_tweets(parse_tweet_lines(lines_df, mode)).count()
        for mode in ("exact", "float")
    ] == [2, 1]
    with pytest.raises(ValueError, match="id_mode"):
        parse_tweet_lines(lines_df, "double")


def test_type_mismatch_does_not_affect_other_fields(spark):
    tags = ["x", {"text": "A"}, {}, None, {"text": 5}, '{"text": "quoted"}']
    line = tweet_line(
        retweeted_status={"user": None},
        entities={"hashtags": tags},
        text='say "id": 1.50',
        lang=7,
    )
    parsed_df = parse_tweet_lines(create_tweet_lines_df(spark, [line])).select(
        "hashtags", "rt_user_id", "text", "lang", "user_id"
    )
    assert_rows_equal(
        parsed_df,
        [([None, "A", None, None, "5", None], None, 'say "id": 1.50', "7", 2)],
    )


@pytest.mark.parametrize("padding", ["", " "])
def test_compact_and_padded_lines_parse_identically(spark, padding):
    cases = {
        '{"entities":{"hashtags":[{"text":"a","text":"b"},{"text":"c"}]}}': (
            None,
            None,
            ["b", "c"],
        ),
        '{"id":2.5,"text":{"id":1.5}}': (2, '{"id":1.5}', None),
        '{"text":":1.5","entities":{"hashtags":[{"text":{"b":1,"a":2}}]}}': (
            None,
            ":1.5",
            ['{"b":1,"a":2}'],
        ),
        '{"id":"\\u00017","id_str":"8","text":"{x"}': (8, "{x", None),
        '{"i\\u0064":9007199254740993.5}': (2**53 + 1, None, None),
    }
    parsed_df = parse_tweet_lines(
        create_tweet_lines_df(spark, [line + padding for line in cases])
    )
    assert_rows_equal(parsed_df.select("tweet_id", "text", "hashtags"), cases.values())


def test_rejection_reason_is_first_failed_rule(spark):
    expected_reasons = {
        tweet_line(): None,
        tweet_line(entities={"hashtags": [{}]}, retweeted_status="gone"): None,
        tweet_line() + " x": "malformed",
        tweet_line(id=True, user=None): "no_tweet_id",
        tweet_line(user="hidden", created_at=""): "no_user_id",
        tweet_line(created_at="", text=""): "no_created_at",
        tweet_line(text="\t\n\N{IDEOGRAPHIC SPACE}", lang="de"): "blank_text",
        tweet_line(entities={"hashtags": {"text": "a"}}, lang="de"): "no_hashtags",
        tweet_line(lang="EN"): "language",
    }
    assert_rows_equal(
        validate_lines(create_tweet_lines_df(spark, expected_reasons)).select(
            "line", "reason"
        ),
        expected_reasons.items(),
    )


def test_quarantine_routes_each_line_to_one_output_and_is_idempotent(spark, tmp_path):
    lines_df = create_tweet_lines_df(spark, [tweet_line(), "", tweet_line(), ""])
    path = str(tmp_path / "lines")
    for _ in range(2):
        rejected_df = quarantine.quarantine_lines(lines_df, path)
    assert rows(rejected_df.select("line_id")) == [(1,), (3,)]
    assert rows(
        quarantine.read_classified_lines(spark, path, quarantine.ACCEPTED).select(
            "line_id"
        )
    ) == [(0,), (2,)]


def test_field_profile_uses_last_value_of_duplicate_key(spark):
    line = '{"a": 1, "\\u0061": "1", "b": {"c": 1, "c": 2}, "long": "%s"}' % (
        "\\n" * 20_000
    )
    profile_df = profile_tweet_fields(create_tweet_lines_df(spark, [line])).select(
        "field_name", "json_type", "line_count"
    )
    assert_rows_equal(
        profile_df, [("a", "string", 1), ("b", "object", 1), ("long", "string", 1)]
    )


def test_deduplication_keeps_smallest_valid_record_regardless_of_order(spark):
    duplicates = [
        tweet(1, text=text, hashtags=[tag])
        for text, tag in (("", None), ("b", None), ("a", ""), ("a", None))
    ]
    for records in (duplicates, duplicates[::-1] * 2):
        assert_rows_equal(
            clean_tweets(create_df(spark, DELIVERY_SCHEMA, records)).select(
                "text", "hashtags"
            ),
            [("a", [None])],
        )


def test_pruning_trailing_dedupe_columns_preserves_remaining_values(spark, folder_of):
    inputs = Inputs(spark, folder_of("awkward"))
    for last_column in DEDUPE_ORDER[1::3]:
        pruned_df = inputs.clean(last_column)
        assert rows(pruned_df) == rows(inputs.clean().select(pruned_df.columns))


def test_archiving_late_tweets_is_idempotent_and_writes_only_affected_partitions(
    spark, tmp_path
):
    day_seconds = 86400
    on_time = tweet(1, text="z")
    late_duplicate = tweet(1, text="a", delay=day_seconds)
    other_tweets = [
        tweet(2, at=day_seconds),
        tweet(3, at=day_seconds, delay=day_seconds),
        tweet(4, created_at="soon"),
    ]
    deliveries_df = create_df(
        spark, DELIVERY_SCHEMA, [on_time, late_duplicate, *other_tweets]
    )
    path = tmp_path / "archive"

    def run_and_list_files(step) -> set:
        step(deliveries_df, str(path))
        return set(path.glob("*/part-*"))

    initial_files, updated_files, rerun_files = map(
        run_and_list_files,
        (archive.archive_on_time, archive.archive_late, archive.archive_late),
    )
    assert initial_files < updated_files == rerun_files
    assert not any("2024-03-06" in str(file) for file in updated_files - initial_files)
    expected = [
        (date(2024, 3, 6), 1, 0, 1, 1),
        (date(2024, 3, 7), 1, 1, 2, 1),
        (None, 0, 1, 1, 1),
    ]
    assert_rows_equal(
        archive.daily_totals(archive.read_archive(spark, str(path))), expected
    )

"""Test report queries against hand-computed results, using small synthetic datasets that cover boundary cases."""

from datetime import date
from math import log

import pytest

from kithrank.queries import all_queries, reports
from tests.support import datasets
from tests.support.builders import timestamp_at, request, tweet, tweet_line
from tests.support.compare import assert_rows_equal

HOUR, DAY = 3600, 86_400
WEDNESDAY = date(2024, 3, 6)

# User 1's contacts are user 2 (reply, weight 2), user 3 (retweet, weight 3) and itself (weight 1).
SERVING_TABLES = {
    "stored_users": [(2, "b", ""), (3, "c", "")],
    "stored_contacts": [(1, 2, 1, None), (1, 3, 0, 3), (1, 1, 0, 1)],
    "stored_contact_tweets": [
        (1, 2, "reply", "aa", "aaa\x01a\x01#T aa"),
        (1, 3, "retweet", "x", None),
        (1, 1, "retweet", "me", "me"),
    ],
    "stored_user_hashtags": [
        (1, "t", 1),
        (1, "u", 1),
        (3, "t", 2),
        (3, "u", 0),
        (2, "T", 1),
    ],
    "requests": [request(1, 1, phrase="aa", hashtag="t")],
}


def score(weight: int, match_count: int = 0, hashtag_factor: float = 1) -> float:
    return round(log(1 + weight) * hashtag_factor * (1 + log(1 + match_count)), 5)


def reply(
    tweet_id: int, sender_id: int, recipient_id: int, at: int = 0, **columns
) -> dict:
    return tweet(tweet_id, sender_id, at, reply_to_user_id=recipient_id, **columns)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on a dataset containing only the given rows."""

    def run_query(query_name: str, **tables):
        records = {
            table: [
                (
                    row
                    if isinstance(row, dict)
                    else dict(zip(datasets.SCHEMAS[table].names, row))
                )
                for row in rows
            ]
            for table, rows in tables.items()
        }
        return all_queries()[query_name](spark, datasets.write(records, tmp_path))

    return run_query


def test_ingest_report_by_file(run):
    lines = [
        ("b", tweet_line()),
        ("a", tweet_line()),
        ("a", "{"),
        ("a", tweet_line(lang="de")),
        ("a", tweet_line(text="")),
    ]
    rows = [
        (line_id, file_name, None, line)
        for line_id, (file_name, line) in enumerate(lines)
    ]
    assert_rows_equal(
        run("ingest_report_by_file", tweet_lines=rows),
        [("a", 4, 1, 1, 1, 1, 0), ("b", 1, 0, 0, 0, 0, 1)],
    )


def test_conflicting_tweet_copies(run):
    duplicates = [
        tweet(1),
        tweet(1, delay=9),
        tweet(1, description="", hashtags=["b"]),
        tweet(2),
        tweet(2, lang="de"),
    ]
    assert_rows_equal(
        run("conflicting_tweet_copies", tweets=duplicates),
        [(1, 3, 2, "description,hashtags")],
    )


def test_float_id_collisions(run):
    float_limit, max_long = 2**53, 2**63 - 1
    tweets = [
        reply(float_limit, max_long, max_long - 1),
        tweet(float_limit + 1),
        tweet(float_limit + 2, user_id=float_limit),
    ]
    expected = [
        ("tweet", float_limit, float_limit, 2),
        ("tweet", float_limit + 1, float_limit, 2),
        ("user", max_long, max_long, 2),
        ("user", max_long - 1, max_long, 2),
    ]
    assert_rows_equal(run("float_id_collisions", tweets=tweets), expected)


def test_arrival_delay_by_day(run):
    tweets = [
        tweet(1, delay=delay, lang=None) for delay in (-0.5, HOUR + 0.9, HOUR + 1, DAY)
    ]
    tweets += [tweet(2, at=DAY, delay=-0.5), tweet(3, created_at="soon")]
    expected = [
        (WEDNESDAY, 4, HOUR, DAY, DAY, 2, 0),
        (date(2024, 3, 7), 1, -1, -1, -1, 0, 0),
    ]
    assert_rows_equal(run("arrival_delay_by_day", tweets=tweets), expected)


def test_hashtag_text_mismatches(run):
    tweets = [
        tweet(1, text="x#É_1 #abc #cd #CD #other", hashtags=["é", "ab", "cd", "", None])
    ]
    assert_rows_equal(
        run("hashtag_text_mismatches", tweets=tweets),
        [(1, "ab", 1, 0), (1, "cd", 1, 2)],
    )


def test_parse_export_lines(run):
    lines = [
        ("part-0", "07\t\\N"),
        ("part-1", "+7\t\tb\textra"),
        ("part-0", " 7\ta\tb"),
        ("_attempt", "8\ta\tb"),
    ]
    parsed_df = run(
        "parse_export_lines",
        export_lines=[(line_id, "users", *line) for line_id, line in enumerate(lines)],
    )
    expected = [(0, "loaded", 7, "\\N", None), (1, "duplicate", 7, "", "b")]
    expected += [(2, "bad_key", None, None, None), (3, "ignored", None, None, None)]
    assert_rows_equal(
        parsed_df.select("line_id", "outcome", "user_id", "screen_name", "description"),
        expected,
    )


def test_contacts_change_feed(run):
    previous_export = [
        (line_id, "contacts", "part-0", line)
        for line_id, line in enumerate(["1\t2\t1\t0", "1\t3\t1\t3", "5\t6\t1"])
    ]
    expected = [
        (1, 1, "insert", None, None, 0, 1),
        (1, 3, "update", 1, 3, 0, 3),
        (5, 6, "delete", 1, 0, None, None),
    ]
    assert_rows_equal(
        run("contacts_change_feed", export_lines=previous_export, **SERVING_TABLES),
        expected,
    )


def test_serving_integrity_audit(run):
    contacts = [(1, 2, 2, 0), (1, 3, None, 0), (1, 4, 1, 1)]
    texts = [
        (1, 2, "reply", "b", "a\x01b"),
        (1, 4, "reply", None, "a\x01b"),
        (9, 2, "reply", "a", "a"),
    ]
    audit_df = run(
        "serving_integrity_audit",
        **SERVING_TABLES
        | {"stored_contacts": contacts, "stored_contact_tweets": texts},
    )
    contact_4_issues = [
        (1, 4, issue)
        for issue in (
            "no_profile",
            "no_reply_text",
            "no_retweet_text",
            "count_mismatch",
        )
    ]
    assert_rows_equal(
        audit_df, [(1, 3, "no_weight"), (9, 2, "no_contact"), *contact_4_issues]
    )


def test_text_load_hazards(run):
    users = [(1, "é" * 255, "a\tb"), (2, "x" * 256, "C:\\new"), (3, None, "\r")]
    expected = [
        ("description", "separator", 2, 1),
        ("description", "backslash", 1, 2),
        ("screen_name", "too_large", 1, 2),
    ]
    assert_rows_equal(
        run("text_load_hazards", stored_users=users).drop("tbl"), expected
    )


def test_stale_contact_texts(run):
    tweets = [
        reply(1, 1, 2),
        reply(2, 1, 2, DAY + 5),
        reply(3, 1, 3),
        reply(4, 1, 3, created_at="zzz"),
        reply(5, 1, 4),
    ]
    assert_rows_equal(
        run("stale_contact_texts", tweets=tweets),
        [(2, 1, "reply", 1, 2, DAY + 5), (3, 1, "reply", 4, 3, None)],
    )


def test_profile_history(run):
    tweets = [
        tweet(1, screen_name="a"),
        tweet(2, at=5, screen_name="a", description=""),
    ]
    tweets += [
        tweet(3, at=9, screen_name="a", rt_user_id=1, rt_screen_name="b"),
        tweet(4, created_at="?"),
    ]
    expected = [
        (1, "a", timestamp_at(0), timestamp_at(9), 2),
        (2, "b", timestamp_at(9), timestamp_at(9), 1),
        (3, "a", timestamp_at(9), None, 1),
    ]
    assert_rows_equal(
        run("profile_history", tweets=tweets).drop("user_id", "description"), expected
    )


def test_upsert_users(run):
    stored_users = [(1, "a", None), (2, "b", "d"), (3, None, None)]
    tweets = [
        tweet(1, 1, screen_name="a"),
        tweet(2, 2, screen_name="b"),
        tweet(3, 4, screen_name="n"),
    ]
    expected = [
        (1, "a", "", "unchanged"),
        (2, "b", "", "updated"),
        (3, None, None, "kept"),
        (4, "n", "", "inserted"),
    ]
    assert_rows_equal(
        run("upsert_users", stored_users=stored_users, tweets=tweets), expected
    )


def test_user_activity_summary(run):
    tweets = [reply(1, 1, 2, lang="fr", rt_user_id=2), reply(2, 1, 1)]
    expected = [(1, 2, 2, 1, 1, 0, 1, 0, "en"), (2, 0, 0, 0, 1, 1, 0, 1, None)]
    assert_rows_equal(run("user_activity_summary", tweets=tweets), expected)


def test_activity_rollup(run):
    tweets = [reply(1, 1, 2, DAY - 1, rt_user_id=2), tweet(2, created_at="?")]
    dated_counts = (1, 1, 1, 1)
    undated_counts = (1, 1, 0, 0)
    total_counts = (2, 1, 1, 1)
    expected = [
        ("day_lang", WEDNESDAY, "en", *dated_counts),
        ("day_lang", None, "en", *undated_counts),
        ("lang", None, "en", *total_counts),
    ]
    expected += [
        ("day", WEDNESDAY, None, *dated_counts),
        ("day", None, None, *undated_counts),
        ("all", None, None, *total_counts),
    ]
    assert_rows_equal(run("activity_rollup", tweets=tweets), expected)


def test_posting_bursts(run):
    time_offsets = [0, HOUR, HOUR, 2 * HOUR - 1, 2 * HOUR, 2 * HOUR + 1]
    tweets = [
        tweet(tweet_id, at=at, text=str(tweet_id % 4))
        for tweet_id, at in enumerate(time_offsets)
    ]
    assert_rows_equal(
        run("posting_bursts", tweets=tweets), [(1, 6, 3, timestamp_at(HOUR), 2)]
    )


def test_reply_response_times(run):
    incoming_replies = [
        reply(tweet_id, 1, 2, at) for tweet_id, at in enumerate((-1, 0, DAY - 5, DAY))
    ]
    result_df = run(
        "reply_response_times", tweets=[*incoming_replies, reply(9, 2, 1, DAY)]
    )
    assert_rows_equal(result_df, [(1, 1, 0, None, None), (2, 4, 2, (DAY + 5) / 2, DAY)])


def test_recent_top_contacts(run):
    tweets = [
        reply(1, 2, 1),
        tweet(2, 3, 7 * DAY, rt_user_id=1),
        tweet(3, 4, -7 * DAY, rt_user_id=1),
        reply(4, 1, 1, 99 * DAY),
    ]
    assert_rows_equal(
        run("recent_top_contacts", tweets=tweets),
        [(1, 1, 3, 1.0), (1, 2, 2, 1.0), (1, 3, 4, 0.25)],
    )


def test_mutual_contacts(run):
    contacts = [
        (1, 2, 2, None),
        (2, 1, None, 1),
        (1, 3, 1, 1),
        (3, 1, 0, 0),
        (4, 4, 1, 1),
    ]
    assert_rows_equal(
        run("mutual_contacts", stored_contacts=contacts), [(1, 2, 1, 4, log(6), 0.25)]
    )


def test_paged_contact_texts(run):
    pages_df = run(
        "paged_contact_texts",
        tweets=[reply(i, 1, 2, -i, text=f"t{i}") for i in range(101)],
    )
    assert_rows_equal(
        pages_df,
        [
            (2, 1, "reply", 1, "\x01".join(f"t{i}" for i in range(100))),
            (2, 1, "reply", 2, "t100"),
        ],
    )


def test_stop_list_impact(run):
    tweets = [tweet(1, hashtags=["News", "news", "É"]), tweet(2, hashtags=["NEWS"])]
    result_df = run(
        "stop_list_impact",
        tweets=tweets,
        stop_hashtags=[("news",), (" NEWS\x1f",), ("é",), ("#news",), (" ",)],
    )
    assert_rows_equal(
        result_df, [("news", 2, 3, 2, 1), ("é", 1, 0, 0, 0), ("#news", 1, 0, 0, 0)]
    )


def test_propose_stop_list(run, tmp_path, monkeypatch):
    monkeypatch.setattr(reports, "scratch_path", lambda *_: str(tmp_path / "proposal"))
    rare_tags = [f"t{i:03}" for i in range(100)]
    tweets = [
        tweet(1, 1, hashtags=["Z", *rare_tags]),
        tweet(2, 2, hashtags=["z"]),
        tweet(3, 2, hashtags=["z"]),
    ]
    proposal_df = run("propose_stop_list", tweets=tweets, stop_hashtags=[("Z ",)])
    assert_rows_equal(
        proposal_df,
        [
            ("z", 1, 2, 1.0, True),
            *((tag, rank, 1, 0.5, False) for rank, tag in enumerate(rare_tags[:99], 2)),
        ],
    )
    assert [
        part_file.read_text().split()
        for part_file in (tmp_path / "proposal").glob("part-*")
    ] == [["z", *rare_tags[:99]]]


def test_trending_hashtags(run):
    hashtag_uses = [
        (1, 0, "a"),
        (1, 7, "a"),
        (1, 7, "b"),
        (1, 8, "a"),
        (2, 8, "A"),
        (2, 8, "a"),
        (1, 8, "stop"),
    ]
    tweets = [
        tweet(tweet_id, user_id, day * DAY, hashtags=[tag])
        for tweet_id, (user_id, day, tag) in enumerate(hashtag_uses)
    ]
    expected = [
        (WEDNESDAY, 1, "a", 1, 0, 1.0),
        (date(2024, 3, 14), 1, "a", 2, 1, 14 / 8),
    ]
    expected += [
        (date(2024, 3, 13), 1, "b", 1, 0, 1.0),
        (date(2024, 3, 13), 2, "a", 1, 1, 7 / 8),
    ]
    assert_rows_equal(
        run("trending_hashtags", tweets=tweets, stop_hashtags=[("stop",)]), expected
    )


def test_hashtag_spread(run):
    tweets = [
        tweet(1, 2),
        tweet(2, 1),
        tweet(3, 3, at=1),
        tweet(4, 2, at=9),
        tweet(5, 4, at=9),
    ]
    assert_rows_equal(
        run("hashtag_spread", tweets=tweets, **SERVING_TABLES),
        [("tag", 4, 1, timestamp_at(0), 1)],
    )


def test_top_users_per_hashtag(run):
    hashtag_counts = [
        (0, "a", 4),
        *((user_id, "a", 1) for user_id in range(1, 7)),
        (9, "a", 0),
        (9, "A", None),
    ]
    expected = [
        ("a", 1, 0, 4, 7, 0.4),
        *(("a", rank, 8 - rank, 1, 7, 0.1) for rank in range(2, 6)),
    ]
    assert_rows_equal(
        run("top_users_per_hashtag", stored_user_hashtags=hashtag_counts), expected
    )


def test_recommend_over_all_texts(run):
    expected = [
        (1, 1, 2, 4, score(2, 4)),
        (1, 2, 3, 0, score(3)),
        (1, 3, 1, 0, score(1)),
    ]
    assert_rows_equal(run("recommend_over_all_texts", **SERVING_TABLES), expected)


def test_recommend_with_hashtag_factor(run):
    factor = 1 + log(2)
    expected = [
        (1, 1, 3, factor, score(3, 0, factor)),
        (1, 2, 2, 1.0, score(2, 1)),
        (1, 3, 1, 1.0, score(1)),
    ]
    assert_rows_equal(run("recommend_with_hashtag_factor", **SERVING_TABLES), expected)


def test_paged_responses(run):
    contacts = [(1, sender_id, 1, 0) for sender_id in range(51)]
    texts = [(1, sender_id, "reply", "hi", None) for sender_id in range(51)]
    pages_df = run(
        "paged_responses",
        requests=[request(1, 1)],
        stored_contacts=contacts,
        stored_contact_tweets=texts,
    )
    assert_rows_equal(
        pages_df,
        [
            (1, 1, "\n".join(f"{sender_id}\t\t\thi" for sender_id in range(50, 0, -1))),
            (1, 2, "0\t\t\thi"),
        ],
    )


def test_request_traffic_by_hour(run):
    requests = [
        request(1, 1),
        request(2, "+01", at=HOUR - 0.5),
        request(3, 1, phrase=""),
        request(4, 404, at=HOUR),
    ]
    expected = [
        (timestamp_at(0), 3, 2, 0, 1, 1, 6, 3),
        (timestamp_at(HOUR), 1, 0, 1, 0, 0, 0, 0),
    ]
    assert_rows_equal(
        run("request_traffic_by_hour", **SERVING_TABLES | {"requests": requests}),
        expected,
    )


def test_frequent_request_keys(run):
    requests = [
        request(1, 10, phrase="a+b"),
        request(2, "010", phrase="a%20b"),
        request(3, 10),
        request(4, 9),
        request(5, "x"),
    ]
    expected = [(1, 10, "a b", 2, 0.5), (2, 9, "zz", 1, 0.75), (3, 10, "zz", 1, 1.0)]
    assert_rows_equal(
        run("frequent_request_keys", requests=requests).drop("contact_type", "hashtag"),
        expected,
    )


def test_contacts_as_of_request(run):
    tweets = [reply(5, 2, 1, rt_user_id=1), reply(4, 3, 1), reply(6, 1, 1, at=10)]
    requests = [
        request(1, 1, at=-0.5),
        request(2, 1),
        request(3, 1, at=10),
        request(4, 1, contact_type="x"),
    ]
    expected = [
        (1, 0, 0, 0, None, None),
        (2, 2, 1, 2, 2, timestamp_at(0)),
        (3, 3, 1, 3, 1, timestamp_at(10)),
    ]
    assert_rows_equal(
        run("contacts_as_of_request", tweets=tweets, requests=requests), expected
    )


def test_phrase_reach(run):
    tweets = [
        tweet(1, text="aaaaa\té" + "x" * 17),
        tweet(2, text="aa AA"),
        tweet(2, text="aa AA"),
    ]
    phrases = ["aa", "%61a", "aaaa", "a+é", "%09", "x" * 16, "aaaab"]
    result_df = run(
        "phrase_reach",
        tweets=tweets,
        requests=[
            request(request_id, 1, phrase=phrase)
            for request_id, phrase in enumerate(phrases)
        ],
    )
    expected = [
        ("aa", 2, 2, 5),
        ("aaaa", 1, 1, 2),
        ("a é", 1, 1, 1),
        ("x" * 16, 1, 1, 2),
        ("\t", 1, 0, 0),
        ("aaaab", 1, 0, 0),
    ]
    assert_rows_equal(result_df, expected)


def test_recommendation_exposure(run):
    requests = [*SERVING_TABLES["requests"], request(2, 1), request(3, "01")]
    expected = [
        (1, 3, 3, 0, 1, 3.0, score(1)),
        (2, 3, 3, 1, 1, 5 / 3, score(2, 1)),
        (3, 3, 3, 2, 1, 4 / 3, score(3)),
    ]
    assert_rows_equal(
        run("recommendation_exposure", **SERVING_TABLES | {"requests": requests}),
        expected,
    )


def test_approx_score_quantiles(run):
    scores_by_percentile = {
        25: score(1),
        50: score(3),
        75: score(2, 1),
        90: score(2, 1),
        99: score(2, 1),
    }
    assert_rows_equal(
        run("approx_score_quantiles", **SERVING_TABLES),
        [("both", *entry, 3) for entry in scores_by_percentile.items()],
    )


def test_ranking_backtest(run):
    result_df = run(
        "ranking_backtest",
        tweets=[reply(1, 1, 2), reply(2, 1, 9), reply(3, 1, 1)],
        **SERVING_TABLES,
    )
    assert_rows_equal(
        result_df,
        [(1, 1, 0, 0.0, 0.0, 0.0), *((k, 1, 1, 1 / k, 0.5, 0.5) for k in (3, 5, 10))],
    )


def test_answers_changed_by_merge(run):
    # After the merge, user 2's displayed text lacks the phrase, and new contact 4 ranks first with two phrase matches.
    tweets = [reply(1, 2, 1, screen_name="b"), reply(2, 4, 1, text="aaa")]
    assert_rows_equal(
        run("answers_changed_by_merge", tweets=tweets, **SERVING_TABLES),
        [(1, 1, 0, 3, 1, True)],
    )


def test_answers_changed_by_time_order(run):
    tweets = [
        reply(1, 2, 1, text="aa"),
        reply(2, 2, 1, DAY),
        *(reply(tweet_id, 3, 1) for tweet_id in (3, 4, 5)),
    ]
    requests = [
        request(1, 1, phrase="aa"),
        request(2, 1),
        request(3, 1, contact_type="retweet"),
    ]
    result_df = run("answers_changed_by_time_order", tweets=tweets, requests=requests)
    assert_rows_equal(result_df, [(1, 0, 0, 2, 1, True), (2, 0, 0, 0, 1, False)])

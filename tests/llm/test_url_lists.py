"""Test the as-of join against a reference that replays the URL list's change log for each capture."""

import random

import pytest
from pyspark.sql.functions import lit, timestamp_seconds, unix_seconds

from kithrank.llm.url_lists import (
    ACTIONS,
    VERDICT_COLUMNS,
    filter_captures,
    validity_intervals,
)
from tests.llm.texts import with_clashing_columns
from tests.support.compare import assert_rows_equal


def make_entries(spark, rows):
    df = spark.createDataFrame(
        rows,
        "pattern string, action string, category string, listed_at long, expires_at long",
    )
    return df.withColumns(
        {name: timestamp_seconds(name) for name in ("listed_at", "expires_at")}
    )


def make_captures(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, fetched_at long")
    return df.withColumn("fetched_at", timestamp_seconds("fetched_at"))


def test_entries_become_disjoint_intervals(spark):
    entries = [
        ("Bad.example.", "block", "spam", 10, None),
        ("bad.example", "remove", None, 20, None),
        ("bad.example", "allow", "tie", 90_000, None),
        ("bad.example", "block", "tie", 90_000, 95_000),
        ("bad.example", "block", "tie", 90_000, 95_000),
        ("https://bad.example/a/", "BLOCK", None, 5, None),
        ("early.example", "block", "expired", 50, 50),
        *[
            (None, "block", "", 1, None),
            ("x.example", None, "", 1, None),
            ("x.example", "block", "", None, None),
        ],
    ]
    intervals_df = validity_intervals(make_entries(spark, entries))
    expected = [
        ("bad.example", "block", 10, 20),
        ("bad.example", "block", 90_000, 95_000),
        ("bad.example/a", "block", 5, None),
    ]
    assert_rows_equal(
        intervals_df.select(
            "rule", "action", unix_seconds("valid_from"), unix_seconds("valid_to")
        ),
        expected,
    )


@pytest.mark.usefixtures("many_partitions")
def test_verdicts_match_change_log_replay(spark):
    rng = random.Random(4)
    hosts = ["a.example", "www.a.example", "x.www.a.example", "wa.example"]
    paths = ["", "/p", "/p/q", "/pq"]

    def random_timestamp():
        return rng.randrange(-20, 60) * 1200

    entries = [
        (
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(ACTIONS),
            "c",
            random_timestamp(),
            rng.choice([None, random_timestamp()]),
        )
        for _ in range(120)
    ]
    pages = [
        (
            page_id,
            rng.choice(hosts),
            rng.choice(paths),
            random_timestamp() + rng.randint(-1, 1),
        )
        for page_id in range(1500)
    ]

    def get_expected_verdict(host, path, fetched_at):
        matching_rules = [
            rule_host + rule_path
            for rule_host in sorted(hosts, key=len, reverse=True)
            for rule_path in sorted(paths, key=len, reverse=True)
            if f".{host}".endswith(f".{rule_host}")
            and f"{path}/".startswith(f"{rule_path}/")
        ]
        for rule in matching_rules:
            history = [
                (
                    listed_at,
                    ACTIONS.index(action),
                    1e9 if expires_at is None else expires_at,
                )
                for pattern, action, _, listed_at, expires_at in entries
                if pattern == rule and listed_at <= fetched_at
            ]
            _, action_index, expires_at = max(history, default=(0, 0, 0))
            if ACTIONS[action_index] != "remove" and fetched_at < expires_at:
                return ACTIONS[action_index] == "block", rule
        return False, None

    captures_df = make_captures(
        spark,
        [
            (page_id, f"https://{host}{path}?x=/p", fetched_at)
            for page_id, host, path, fetched_at in pages
        ],
    )
    verdicts_df = filter_captures(captures_df, make_entries(spark, entries)).select(
        "page_id", "blocked", "rule"
    )
    assert_rows_equal(
        verdicts_df,
        [(page_id, *get_expected_verdict(*fields)) for page_id, *fields in pages],
    )


def test_filter_captures_handles_edge_cases(spark):
    # The credentials in this URL are fake.
    blocked_urls = [
        "HTTP://me:pw@WWW.Bad.Example.:8080/x#y",
        "bad.example",
        "//bad.example" + "/deep" * 20_000,
    ]
    allowed_urls = [
        None,
        "",
        "not a url",
        "http://good.example/bad.example",
        "http://bad.example@good.example/",
        "http://[::1]/",
    ]
    rows = [
        (None, url, 100) for url in [*blocked_urls, *allowed_urls, blocked_urls[0]]
    ] + [(1, blocked_urls[0], None)]
    captures_df = with_clashing_columns(make_captures(spark, rows)).withColumn(
        "Blocked", lit("old")
    )
    verdicts_df = filter_captures(
        captures_df, make_entries(spark, [("bad.example", "block", "spam", 100, None)])
    )
    assert verdicts_df.columns == [*captures_df.columns[:-1], *VERDICT_COLUMNS]
    assert_rows_equal(
        verdicts_df.select("url", "blocked"),
        [
            (url, url in blocked_urls and fetched_at is not None)
            for _, url, fetched_at in rows
        ],
    )
    assert filter_captures(captures_df, make_entries(spark, [])).filter(
        "not blocked"
    ).count() == len(rows)
    assert filter_captures(
        make_captures(spark, []),
        make_entries(spark, [("a.example", "block", "", 0, None)]),
    ).isEmpty()

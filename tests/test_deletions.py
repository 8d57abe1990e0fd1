"""Tests for deleting tweets and closed accounts, including recovery from failures. Malformed lines are synthetic."""

import json
from pathlib import Path

import pytest

from kithrank.plans.build import build_tables
from kithrank.plans.deletions import ServingStore
from kithrank.plans.migration import reconcile_legacy_build
from kithrank.schemas import TWEET_SCHEMA
from kithrank.sources import files
from tests.support.builders import create_df, serving_tables, tweet
from tests.support.compare import assert_rows_equal, rows

TWEETS = [
    tweet(1, user_id=1, reply_to_user_id=2, text="first", screen_name="old"),
    tweet(2, user_id=1, at=5, reply_to_user_id=2, text="second", screen_name="new"),
    tweet(3, user_id=3, at=1, rt_user_id=1, rt_screen_name="seen", screen_name="c"),
]


def notices(spark, *payloads):
    return create_df(
        spark,
        "line string",
        [(line,) for line in [*map(json.dumps, payloads), "", '{"delete": {"status"']],
    )


def deletion(tweet_id):
    return {"delete": {"status": {"id": None, "id_str": str(tweet_id)}}}


@pytest.fixture
def no_stop_list(spark):
    return create_df(spark, "hashtag string", [])


@pytest.fixture
def stopped_once(monkeypatch):
    """Run a job with a failure injected just before it commits the contacts table."""

    def run_with_failure(job):
        create_marker = files.create_marker
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(
                files,
                "create_marker",
                lambda *args: (
                    1 / 0 if "/contacts/" in args[1] else create_marker(*args)
                ),
            )
            job()

    return run_with_failure


def test_deleting_tweets_recomputes_tables_from_remaining_tweets(
    spark, tmp_path, no_stop_list, stopped_once
):
    def apply_deletes(batch_id, *tweet_ids):
        notices_df = notices(spark, *map(deletion, tweet_ids))
        return (
            ServingStore(spark, str(tmp_path))
            .apply_delete_notices(notices_df, no_stop_list, batch_id)
            .filter("outcome != 'kept'")
        )

    store = ServingStore(spark, str(tmp_path))
    store.build(create_df(spark, TWEET_SCHEMA, TWEETS), no_stop_list)
    stopped_once(lambda: apply_deletes("monday", 2, 404))
    expected_changes = [
        ("users", "updated", "1\tseen\t"),
        ("contacts", "updated", "2\t1\t1\t0"),
        ("contact_tweets", "updated", "2\t1\treply\tfirst\tfirst"),
        ("user_hashtags", "updated", "1\ttag\t1"),
    ]
    assert_rows_equal(apply_deletes("monday", 2, 404), expected_changes)
    assert apply_deletes("again", 2).isEmpty()
    assert apply_deletes("tuesday", 3).filter("outcome = 'deleted'").count() == 4
    assert list(map(rows, store.read())) == list(
        map(
            rows, build_tables(create_df(spark, TWEET_SCHEMA, TWEETS[:1]), no_stop_list)
        )
    )


def test_account_erasure_purges_rows_and_preserves_receipts(
    spark, tmp_path, stopped_once
):
    contacts = [(1, 1, 1, 0), (1, 2, None, 0), (3, 1, 0, 1), (3, 4, None, None)]
    store = ServingStore(spark, str(tmp_path))
    store.initialize(
        serving_tables(
            spark, users=[(1, "a", ""), (3, None, "likes 1")], contacts=contacts
        )
    )
    notices_df = notices(
        spark,
        *({"user_delete": {"id": account}} for account in (1, 2, 2, 9)),
        deletion(3),
    )
    stopped_once(lambda: store.erase_closed_accounts(notices_df, "monday"))
    for batch_id in ("monday", "again"):
        assert_rows_equal(
            store.erase_closed_accounts(notices_df, batch_id),
            [(1, 1, 3, 0, 0), (2, 0, 1, 0, 0), (9, 0, 0, 0, 0)],
        )
    assert list(map(rows, store.read())) == [
        [(3, None, "likes 1")],
        [(3, 4, None, None)],
        [],
        [],
    ]
    assert [len(list((tmp_path / name).iterdir())) for name in store.tables] == [
        1,
        1,
        1,
        1,
    ]


def test_superseded_versions_from_previous_run_are_listed_but_not_deleted(
    spark, tmp_path
):
    ServingStore(spark, str(tmp_path)).initialize(
        serving_tables(spark, users=[(1, "a", "")])
    )
    reopened_store = ServingStore(spark, str(tmp_path))
    reopened_store.erase_closed_accounts(
        notices(spark, {"user_delete": {"id": 1}}), "monday"
    )
    assert reopened_store.read().users.isEmpty()
    assert [
        Path(folder).is_dir() for folder in reopened_store.superseded_folders()
    ] == [True] * 4


def test_legacy_reconciliation_reports_id_precision_loss_and_weekday_ordering(
    spark, tmp_path, no_stop_list
):
    large_id = 2**53
    wednesday_tweet = tweet(1, screen_name="wed")
    thursday_tweet = tweet(2, at=86_400, screen_name="thu")
    tweets_df = create_df(
        spark,
        TWEET_SCHEMA,
        [
            wednesday_tweet,
            thursday_tweet,
            tweet(3, user_id=large_id + 1, screen_name="odd"),
        ],
    )
    expected = [
        ("changed", "1\twed\t", "1\tthu\t"),
        ("only_legacy", f"{large_id}\todd\t", None),
        ("only_corrected", None, f"{large_id + 1}\todd\t"),
    ]
    assert_rows_equal(
        reconcile_legacy_build(tweets_df, no_stop_list, str(tmp_path))
        .filter("tbl = 'users'")
        .drop("tbl"),
        expected,
    )

"""Tests for streaming jobs with explicit micro-batch boundaries and a restart between batches."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from kithrank.operators.skew import HOT_KEY_SETTING
from kithrank.schemas import DELIVERY_SCHEMA, REQUEST_SCHEMA, TWEET_LINE_SCHEMA
from kithrank.session import temporary_settings
from kithrank.sources import files
from kithrank.sources.batch_tables import AppendTable
from kithrank.streaming import requests, sessions, tweets
from kithrank.streaming.replay import replay
from tests.support.builders import (
    timestamp_at,
    create_df,
    request,
    serving_tables,
    tweet,
    tweet_line,
)
from tests.support.compare import assert_rows_equal, rows

SECONDS_PER_DAY = 86400


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that recreates the job to simulate a restart, runs one batch and reads the output table."""

    def run_batch(job_factory, schemas, *batches):
        streams = []
        for index, (schema, batch) in enumerate(zip(schemas, batches)):
            input_dir = str(tmp_path / f"inbox-{index}")
            create_df(spark, schema, batch).write.mode("append").parquet(input_dir)
            streams.append(spark.readStream.schema(schema).parquet(input_dir))
        job = job_factory(*streams, str(tmp_path / "table"))
        job.catch_up()
        return job.table.read()

    return run_batch


@pytest.fixture
def crash_after_next_commit(monkeypatch):
    """Fail the job once, after a table commits a batch but before Spark records it in the checkpoint."""
    create_marker = files.create_marker

    def commit_and_crash(spark, path):
        create_marker(spark, path)
        monkeypatch.undo()
        raise OSError("lost")

    monkeypatch.setattr(files, "create_marker", commit_and_crash)


def test_ingest_keeps_first_valid_line_per_tweet(feed):
    run_batch = partial(feed, tweets.ingest_tweet_lines, [TWEET_LINE_SCHEMA])
    run_batch(
        [
            {"line_id": 1, "line": tweet_line(id=7, text="")},
            {"line_id": 2, "line": tweet_line(id=8)},
        ]
    )
    second_batch = [
        {"line_id": n, "line": tweet_line(id=tweet_id)}
        for n, tweet_id in ((5, 7), (4, 7), (3, 8))
    ]
    assert_rows_equal(
        run_batch(second_batch).select("tweet_id", "line_id"), [(7, 4), (8, 2)]
    )


def test_contact_counts_recover_from_crash_and_ignore_late_duplicates(
    feed, crash_after_next_commit
):
    run_batch = partial(feed, tweets.contact_counts, [DELIVERY_SCHEMA])
    with pytest.raises(StreamingQueryException):
        run_batch([tweet(1, reply_to_user_id=2, rt_user_id=2)])
    duplicate = tweet(1, reply_to_user_id=2, delay=90 * SECONDS_PER_DAY)
    late_tweet = tweet(2, at=-SECONDS_PER_DAY, reply_to_user_id=2)
    assert_rows_equal(run_batch([duplicate, late_tweet]), [(2, 1, 2, 1)])


def test_state_store_uses_rocksdb_without_changing_session_config(
    spark, feed, tmp_path
):
    feed(tweets.contact_counts, [DELIVERY_SCHEMA], [tweet(1, rt_user_id=2)])
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "table" / "_checkpoint" / "offsets" / "0").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_out_of_order_tweet_does_not_overwrite_newer_profile(feed):
    run_batch = partial(feed, tweets.latest_profiles, [DELIVERY_SCHEMA])
    run_batch([tweet(1, at=SECONDS_PER_DAY, screen_name="new\tname")])
    profiles_df = run_batch(
        [
            tweet(2, delay=2 * SECONDS_PER_DAY, screen_name="old"),
            tweet(3, created_at="zzz", screen_name="undated"),
        ]
    )
    assert_rows_equal(
        profiles_df, [(1, "new name", "", timestamp_at(SECONDS_PER_DAY), 1)]
    )


def test_watermark_keeps_rows_within_allowed_lateness(spark, feed):
    run_batch = partial(
        feed,
        partial(tweets.hashtag_windows, stop=create_df(spark, "hashtag string", [])),
        [DELIVERY_SCHEMA],
    )
    run_batch([tweet(1, at=1799), tweet(2, at=8999, delay=-3600, hashtags=["early"])])
    run_batch([tweet(1, at=1799, delay=3600)])
    windows_df = run_batch(
        [
            tweet(1, at=1799, delay=3600),
            tweet(3, at=1799, delay=3600),
            tweet(4, at=1799, delay=3600.5),
        ]
    )
    assert_rows_equal(
        windows_df.filter("hashtag = 'tag'"),
        [(timestamp_at(-1800), "tag", 2), (timestamp_at(0), "tag", 2)],
    )


def test_late_reply_merges_two_sessions(feed):
    run_batch = partial(feed, sessions.reply_sessions, [DELIVERY_SCHEMA])
    first_batch = [
        tweet(n, at=offset, reply_to_user_id=2)
        for n, offset in enumerate((0, 3600, 5401))
    ]
    assert run_batch(first_batch).count() == 3
    sessions_df = run_batch(
        [
            first_batch[0],
            *(
                tweet(offset, user_id=2, at=offset, reply_to_user_id=1)
                for offset in (1800, -5)
            ),
        ]
    )
    assert_rows_equal(
        sessions_df,
        [
            (1, 2, timestamp_at(-5), timestamp_at(3600), 2, 2),
            (1, 2, timestamp_at(5401), timestamp_at(5401), 1, 0),
        ],
    )


def test_user_pairs_sharing_state_key_keep_separate_sessions(spark, feed, tmp_path):
    def build_replies(*offsets):
        return [
            tweet(10_000 * user + offset, at=offset, reply_to_user_id=user)
            for user in range(2, 40)
            for offset in offsets
        ]

    feed(
        partial(sessions.reply_sessions, groups=3),
        [DELIVERY_SCHEMA],
        build_replies(0, 3600, 9000),
    )
    # A restarted job reuses the number of state groups from its first run.
    sessions_df = feed(
        sessions.reply_sessions, [DELIVERY_SCHEMA], build_replies(1800)[:20]
    )
    separate_spans = [(0, 0, 1), (3600, 3600, 1), (9000, 9000, 1)]
    merged_spans = [(0, 3600, 3), (9000, 9000, 1)]
    spans = [
        (user, *span)
        for user in range(2, 40)
        for span in (merged_spans if user < 22 else separate_spans)
    ]
    assert_rows_equal(
        sessions_df,
        [
            (1, user, timestamp_at(start), timestamp_at(end), count, 0)
            for user, start, end, count in spans
        ],
    )
    assert (
        spark.read.format("statestore").load(f"{tmp_path}/table/_checkpoint").count()
        == 3
    )


def test_follow_ups_are_matched_across_batches_and_appended_once(feed):
    run_batch = partial(
        feed, requests.request_follow_ups, [REQUEST_SCHEMA, DELIVERY_SCHEMA]
    )
    run_batch(
        [request(1, 1), request(2, 1, contact_type="x")],
        [tweet(n, at=n, rt_user_id=9) for n in (-1, 0)],
    )
    run_batch(
        [request(3, 5, at=SECONDS_PER_DAY - 2)],
        [tweet(5, user_id=6, at=SECONDS_PER_DAY - 2, rt_user_id=9)],
    )
    duplicate = tweet(0, delay=SECONDS_PER_DAY - 1, rt_user_id=9)
    outside_window = tweet(7, at=SECONDS_PER_DAY, rt_user_id=8)
    last_batch = [
        duplicate,
        tweet(6, at=SECONDS_PER_DAY - 1, reply_to_user_id=8),
        outside_window,
    ]
    assert_rows_equal(
        run_batch([], last_batch), [(1, 0, "retweet", 9), (1, 6, "reply", 8)]
    )


def test_crash_between_table_commits_does_not_duplicate_responses(
    spark, feed, tmp_path, crash_after_next_commit
):
    tables = serving_tables(
        spark, contacts=[(1, 2, 0, 1)], contact_tweets=[(1, 2, "retweet", "hi", "hi")]
    )
    run_batch = partial(
        feed, partial(requests.recommendations, tables=tables), [REQUEST_SCHEMA]
    )
    with pytest.raises(StreamingQueryException):
        run_batch([request(1, 1)])
    assert_rows_equal(
        run_batch([request(2, 2)]),
        [(1, "OK", 1, 2, "", 0.69315), (2, "INVALID", 0, None, None, None)],
    )
    assert rows(requests.ranked_lists(spark, str(tmp_path / "table")).read()) == [
        (1, 1, 2, "", "", "hi", 0.69315)
    ]


@pytest.mark.parametrize(
    "define, schema",
    [
        (tweets.ingest_tweet_lines, TWEET_LINE_SCHEMA),
        (sessions.reply_sessions, DELIVERY_SCHEMA),
    ],
)
def test_micro_batches_do_not_read_previous_output(
    spark, monkeypatch, tmp_path, define, schema
):
    def build_record(line_id: int) -> dict:
        """Build a record so that each batch has one new tweet and a duplicate of the first tweet."""
        tweet_id = line_id * (line_id % 2)
        return tweet(tweet_id, reply_to_user_id=2 + tweet_id) | {
            "line_id": line_id,
            "line": tweet_line(id=tweet_id),
        }

    for batch_id in range(20):
        create_df(
            spark, schema, map(build_record, (2 * batch_id, 2 * batch_id + 1))
        ).coalesce(1).write.parquet(f"{tmp_path}/in", "append")
    job = define(
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/in"),
        f"{tmp_path}/out",
    )
    with monkeypatch.context() as patch, temporary_settings(
        spark, {"spark.sql.shuffle.partitions": 1}
    ):
        patch.delattr(AppendTable, "_read")
        query = job.start(availableNow=True)
        query.awaitTermination()
    update_counts = [
        sum(op.numRowsUpdated for op in progress.stateOperators)
        for progress in query.recentProgress
    ]
    assert len(update_counts) == 20 and max(update_counts) == update_counts[0]
    assert job.table.read().count() == 21


def test_hot_author_is_distributed_across_state_partitions(spark, feed, tmp_path):
    hot_author_tweets = [
        tweet(tweet_id, at=tweet_id, rt_user_id=9) for tweet_id in range(400)
    ]
    with temporary_settings(
        spark, {HOT_KEY_SETTING: 10, "spark.sql.shuffle.partitions": 8}
    ):
        hot_authors_df = requests.find_hot_authors(
            create_df(
                spark, DELIVERY_SCHEMA, [*hot_author_tweets, tweet(-1, user_id=2)]
            )
        )
        assert rows(hot_authors_df) == [(1, 40)]
        assert (
            feed(
                partial(requests.request_follow_ups, busy=hot_authors_df),
                [REQUEST_SCHEMA, DELIVERY_SCHEMA],
                [request(1, 1)],
                hot_author_tweets,
            ).count()
            == 400
        )
    state_df = (
        spark.read.format("statestore")
        .options(operatorId=1, joinSide="right")
        .load(f"{tmp_path}/table/_checkpoint")
    )
    assert state_df.select("partition_id").distinct().count() == 8
    # A job restarted without the hot author list still matches those authors' tweets.
    assert (
        feed(
            requests.request_follow_ups,
            [REQUEST_SCHEMA, DELIVERY_SCHEMA],
            [request(2, 1, at=300)],
            [],
        ).count()
        == 500
    )


def test_replay_adds_batches_instead_of_increasing_batch_size(spark):
    jobs = []

    def create_job(*args):
        jobs.append(tweets.ingest_tweet_lines(*args))
        return jobs[0]

    lines_df = create_df(
        spark,
        TWEET_LINE_SCHEMA,
        [{"line_id": i, "line": tweet_line(id=i)} for i in range(50)],
    )
    assert replay(create_job, [lines_df], "line_id", rows_per_wave=10).count() == 50
    assert [jobs[0].table.read_batch(batch_id).count() for batch_id in range(5)] == [
        10
    ] * 5

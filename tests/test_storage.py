"""Round-trip and failure recovery tests for files, catalog tables, databases and batch tables."""

import unicodedata
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark import TaskContext

from kithrank.plans import load, merge
from kithrank.queries import storage
from kithrank.schemas import (
    CONTACT_TWEETS,
    CONTACTS,
    REQUEST_SCHEMA,
    SERVING_LAYOUTS,
    USER_HASHTAGS,
    USERS,
)
from kithrank.sources import catalog, files, scratch, text_files
from kithrank.sources.batch_tables import KeyedTable
from tests.support.builders import (
    create_df,
    read_part_files,
    request,
    serving_tables,
    write_text,
)
from tests.support.compare import assert_rows_equal, duck, rows


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def stop(*_):
    raise SimulatedJobFailure


def test_tsv_round_trip_preserves_values_except_delimiters_and_nulls(spark, tmp_path):
    path = str(tmp_path / "users")
    special_chars = ' "C:\\new" \\N 日本😀\x01\x85 '
    text_files.write_tsv(
        create_df(
            spark,
            USERS.schema,
            [(-(2**63), special_chars, "a\tb\r\nc"), (2**63 - 1, None, "")],
        ),
        path,
    )
    loaded_df = text_files.read_tsv(spark, path, USERS).drop("line_id")
    assert_rows_equal(
        loaded_df, [(-(2**63), special_chars, "a b  c"), (2**63 - 1, "", "")]
    )


def test_load_deduplicates_by_key_keeping_first_line(spark, tmp_path):
    for layout in SERVING_LAYOUTS:
        (tmp_path / layout.name).mkdir()
    write_text(
        tmp_path / "contacts" / "part-00001", ["1\t2\t0\t0", "3\t4", "x\t5\t1\t1", ""]
    )
    write_text(
        tmp_path / "contacts" / "part-00000", ["01\t+2\t9\tmany\textra", "1\t2\t5\t5"]
    )
    write_text(tmp_path / "contacts" / "leftover", ["8\t9\t1\t1"])
    counts_df = load.load_serving_tables(spark, str(tmp_path), "first_line")
    assert_rows_equal(
        counts_df,
        [("users", 0), ("contacts", 2), ("contact_tweets", 0), ("user_hashtags", 0)],
    )
    assert_rows_equal(spark.table("first_line.contacts"), [(1, 2, 9, 0), (3, 4, 0, 0)])


def test_load_rejects_missing_or_partial_export(spark, tmp_path):
    write_text(tmp_path / "users" / "part-00000", ["1\ta\tb"])
    for path in (tmp_path / "typo", tmp_path):
        with pytest.raises(FileNotFoundError, match="contacts"):
            load.load_serving_tables(spark, str(path), "never_created")


def test_failed_write_preserves_existing_output_and_overwrite_keeps_backup(
    spark, tmp_path
):
    target_dir = tmp_path / "users"
    write_text(target_dir / "part-00000", ["old"])
    with pytest.raises(SimulatedJobFailure), files.staged_folder(
        spark, str(target_dir)
    ) as staging_dir:
        write_text(Path(staging_dir.removeprefix("file:")) / "part-00000", ["half"])
        stop()
    assert read_part_files(target_dir) == ["old"]
    text_files.write_lines(create_df(spark, "line string", [("new",)]), str(target_dir))
    assert read_part_files(target_dir) == ["new"]
    assert [
        read_part_files(backup_dir) for backup_dir in tmp_path.glob("_replaced-*")
    ] == [["old"]]


def test_task_retries_write_each_row_exactly_once(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    users_df = spark.range(0, 30_000, 1, 2).selectExpr(
        "id AS user_id", "'a' AS screen_name", "'b' AS description"
    )
    flaky_df = users_df.mapInArrow(fail_on_first_attempt, users_df.schema)
    text_files.write_tsv(flaky_df, str(tmp_path / "files"))
    table = KeyedTable(spark, str(tmp_path / "table"), USERS)
    table.upsert(flaky_df, "only")
    snapshot = scratch.snapshot(flaky_df)
    assert len(read_part_files(tmp_path / "files")) == snapshot.count == 30_000
    assert rows(table.read()) == rows(snapshot.rows) == rows(users_df)


def test_interrupted_refresh_resumes_and_reports_same_changes(spark, monkeypatch):
    old_tables = serving_tables(
        spark, users=[(1, "a", ""), (2, "b", "")], user_hashtags=[(1, "é", 1)]
    )
    catalog.publish_tables(old_tables, "stops")
    new_tables = serving_tables(
        spark,
        users=[(2, "c", "")],
        contacts=[(1, 2, 1, 0)],
        user_hashtags=[(1, "e", 1)],
    )
    original_stage_table = catalog.stage_table
    stage_calls = []

    def stage_or_fail(table, name, layout, *args):
        stage_calls.append(layout.name)
        return (
            stop()
            if len(stage_calls) == 3
            else original_stage_table(table, name, layout, *args)
        )

    monkeypatch.setattr(catalog, "stage_table", stage_or_fail)
    with pytest.raises(SimulatedJobFailure):
        load.refresh_serving_tables(spark, lambda: new_tables, "stops", "week 1")
    assert list(map(rows, catalog.read_tables(spark, "stops"))) == list(
        map(rows, old_tables)
    )
    assert (
        next(load.refresh_steps(spark, lambda: new_tables, "stops", "week 1"))
        == "users"
    )
    assert stage_calls == [
        "users",
        "contacts",
        "contact_tweets",
        "contact_tweets",
        "user_hashtags",
    ]
    assert rows(spark.table("stops.users")) == [(2, "c", "")]
    assert rows(spark.table("stops.user_hashtags")) == [(1, "é", 1)]

    # Recovering from a failure between dropping a table and renaming its replacement needs no rebuild.
    spark.sql("DROP TABLE stops.contacts")
    report_df = load.refresh_serving_tables(spark, stop, "stops", "week 1")
    changes = [(2, 1, 0, 1), (0, 1, 1, 0), (0, 0, 0, 0), (1, 1, 1, 1)]
    assert_rows_equal(
        report_df,
        [(layout.name, *counts) for layout, counts in zip(SERVING_LAYOUTS, changes)],
    )
    assert list(map(rows, catalog.read_tables(spark, "stops"))) == list(
        map(rows, new_tables)
    )


def test_keyed_table_applies_batches_on_top_of_full_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), USER_HASHTAGS, batches_per_copy=3)
    table.initialize(create_df(spark, USER_HASHTAGS.schema, [(1, "a", 1), (2, "a", 1)]))
    steps = [
        ("a/1", (1, "a", 0, "deleted"), [(2, "a", 1)]),
        ("a*", (1, "a", 7, "inserted"), [(1, "a", 7), (2, "a", 1)]),
        ("copy", (2, "a", 0, "deleted"), [(1, "a", 7)]),
        ("a/1", (1, "a", 0, "deleted"), [(1, "a", 7)]),
        ("a", (1, "a", 8, "updated"), [(1, "a", 8)]),
    ]
    for batch_id, change, expected in steps:
        table.upsert(
            create_df(
                spark,
                "user_id long, hashtag string, tag_count int, outcome string",
                [change],
            ),
            batch_id,
        )
        assert rows(table.read()) == expected
    assert len(list(tmp_path.glob("*-full-*"))) == 2


def test_merge_interrupted_before_commit_is_applied_once_on_restart(
    spark, tmp_path, monkeypatch
):
    def run_merge():
        table = KeyedTable(spark, str(tmp_path), CONTACT_TWEETS)
        table.initialize(
            create_df(spark, CONTACT_TWEETS.schema, [(1, 2, "reply", "old", "old")])
        )
        merge.merge_contact_tweets(
            table,
            create_df(spark, CONTACT_TWEETS.schema, [(1, 2, "reply", "new", "new")]),
            "b",
        )
        return rows(merge.merge_report(table, "b"))

    create_marker = files.create_marker
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(
            files,
            "create_marker",
            lambda *args: stop() if "-batch-" in args[1] else create_marker(*args),
        )
        run_merge()
    assert (
        run_merge() == run_merge() == [(1, 2, "reply", "new", "old\x01new", "updated")]
    )


def test_merge_deletes_and_reports_stop_listed_hashtags(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), USER_HASHTAGS)
    table.initialize(
        create_df(spark, USER_HASHTAGS.schema, [(1, "news", 4), (1, "a", None)])
    )
    batch_df = create_df(spark, USER_HASHTAGS.schema, [(1, "a", 2), (1, "news", 1)])
    merge.merge_user_hashtags(
        table,
        batch_df,
        "b",
        stop=create_df(spark, "hashtag string", [("news",), ("news",)]),
    )
    assert rows(table.read()) == [(1, "a", 2)]
    assert rows(merge.merge_report(table, "b")) == [
        (1, "a", 2, "updated"),
        (1, "news", 0, "deleted"),
    ]


def test_scratch_tables_are_stored_in_checkpoint_directory(spark):
    snapshot = scratch.snapshot(spark.range(3))
    root = scratch.scratch_root(spark).removeprefix("file:")
    assert snapshot.count == 3 and all(
        root in file for file in snapshot.rows.inputFiles()
    )
    snapshot.discard()
    assert not files.exists(spark, snapshot.folder.path)


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer = scratch.snapshot(spark.range(1))
    with scratch.scratch_scope():
        inner = scratch.snapshot(outer.rows)
    assert [
        files.exists(spark, snapshot.folder.path) for snapshot in (outer, inner)
    ] == [True, False]


def test_hashtag_key_collisions_match_reference_grouping(spark, data_dir):
    groups = defaultdict(list)
    for user_id, tag, count in (
        duck(data_dir).sql("FROM stored_user_hashtags").fetchall()
    ):
        normalized = "".join(
            c
            for c in unicodedata.normalize("NFD", tag)
            if unicodedata.category(c) != "Mn"
        ).lower()
        groups[user_id, normalized].append((-(count or 0), tag))
    expected = []
    for key, spellings in groups.items():
        total, (negated_top_count, top_spelling) = -sum(
            count for count, _ in spellings
        ), min(spellings)
        expected += [
            (*key, len(spellings), top_spelling, total, total + negated_top_count)
        ] * (len(spellings) > 1)
    assert_rows_equal(storage.hashtag_key_collisions(spark, data_dir), expected)

"""Properties of the physical plans that small data would not reveal."""

import re

import pytest

from kithrank.operators.candidates import filter_by_users
from kithrank.operators.requests import filter_valid_requests
from kithrank.operators.skew import HOT_KEY_SETTING
from kithrank.plans import recommendations
from kithrank.plans.recommendations import recommend
from kithrank.queries import ingest, reports, requests, sql, tables
from kithrank.queries.inputs import Inputs, scratch_database
from kithrank.session import temporary_settings
from kithrank.sources import scratch
from kithrank.sources.catalog import publish_tables
from tests.support.compare import assert_matches_sql, get_physical_plan


@pytest.fixture
def small(spark, folder_of):
    plans_in_full = {
        "spark.sql.maxMetadataStringLength": 2000,
        "spark.sql.debug.maxToStringFields": 200,
    }
    with temporary_settings(spark, plans_in_full):
        yield folder_of("sf0.001")


@pytest.fixture
def nothing_is_small(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def get_scanned_columns(physical: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (\S+)", physical)))
    )


def test_cleaning_filters_in_the_scan_and_drops_copies_before_its_only_shuffle(
    spark, small
):
    physical = get_physical_plan(ingest.clean_tweets(spark, small))
    assert physical.count("Exchange") == 1
    assert re.search(
        r"Exchange.*WindowGroupLimit.*Partial.*PushedFilters.*In\(lang",
        physical,
        re.DOTALL,
    )


def test_validation_does_not_parse_a_line_again(spark, small):
    parsed, cleaned = (
        get_physical_plan(query(spark, small))
        for query in (ingest.parse_tweet_lines, ingest.dedupe_tweets)
    )
    assert cleaned.count("from_json") == parsed.count("from_json")


def test_hashtag_counts_read_no_profiles_and_broadcast_the_small_stop_list(
    spark, small
):
    physical = get_physical_plan(tables.user_hashtag_counts(spark, small))
    assert get_scanned_columns(physical) == {
        "tweet_id",
        "created_at",
        "lang",
        "text",
        "hashtags",
        "user_id",
        "line",
    }
    assert re.search(r"BroadcastHashJoin.*LeftAnti", physical)


def test_nothing_is_broadcast_without_a_check_of_its_size(
    spark, small, nothing_is_small
):
    for query in (tables.user_hashtag_counts, requests.answer_requests):
        assert "Broadcast" not in get_physical_plan(query(spark, small))


def test_recommendations_never_read_the_text_histories(spark, small):
    assert "all_tweet_texts" not in get_scanned_columns(
        get_physical_plan(requests.recommend_contacts(spark, small))
    )


def test_published_tables_are_joined_in_place(spark, small, nothing_is_small):
    data = Inputs(spark, small)
    physical = get_physical_plan(
        recommend(
            data.requests, publish_tables(data.serving_tables, scratch_database(spark))
        )
    )
    assert sorted(
        re.findall(r"FileScan parquet \S+\.(\w+)\[.*Bucketed: true", physical)
    ) == ["contact_tweets", "contacts", "users"]


def test_a_small_batch_of_requests_is_pushed_into_the_scans(spark, small):
    data = Inputs(spark, small)
    assert re.search(
        r"PushedFilters: [^\n]*In\(user_id",
        get_physical_plan(
            filter_by_users(data.contacts, filter_valid_requests(data.requests))
        ),
    )


@pytest.mark.parametrize(
    "query", [requests.recommend_contacts, requests.answer_requests]
)
def test_a_hot_user_causes_no_further_scans(
    spark, folder_of, nothing_is_small, monkeypatch, query
):
    plans, store = [], scratch._store

    def recording(rows, schema):
        plans.append(get_physical_plan(rows))
        return store(rows, schema)

    monkeypatch.setattr(scratch, "_store", recording)
    with temporary_settings(
        spark, {HOT_KEY_SETTING: 60, "spark.sql.maxMetadataStringLength": 2000}
    ):
        result = query(spark, folder_of("awkward"))
        counting, *working = [*plans, get_physical_plan(result)]
    assert any("_slice" in step for step in working)
    assert (
        counting.count("stored_contacts.parquet"),
        counting.count("stored_contact_tweets.parquet"),
    ) == (1, 0)
    assert " ".join(working).count("stored_contact_tweets.parquet") == 1
    assert " ".join(working).count("stored_contacts.parquet") <= 2
    assert_matches_sql(
        result, sql.build_statement(query.__name__), folder_of("awkward")
    )


def test_large_tables_are_sieved_for_the_requested_users(spark, small, monkeypatch):
    monkeypatch.setattr(recommendations, "_WORTH_SIEVING_BYTES", 1)
    result = requests.recommend_contacts(spark, small)
    assert (
        len(re.findall(r"BroadcastHashJoin.*LeftSemi", get_physical_plan(result))) == 2
    )
    assert_matches_sql(result, sql.build_statement("recommend_contacts"), small)


def test_phrases_are_searched_without_python(spark, small):
    assert not re.search(
        "Arrow|Python", get_physical_plan(reports.phrase_reach(spark, small))
    )

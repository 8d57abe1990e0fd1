"""Tests that approximate results stay within their error bounds."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import array, col, format_string, lit, when

from kithrank.analytics import similarity, sketches
from kithrank.analytics.similarity import interest_neighbors
from kithrank.queries import reports
from kithrank.schemas import USER_HASHTAGS
from tests.support import brute_force
from tests.support.builders import create_df
from tests.support.compare import duck, rows, run_sql_statement


def assert_near_neighbors(actual: list[tuple], tag_rows: list[tuple]) -> None:
    accounts, vectors = brute_force.build_tfidf_matrix(tag_rows)
    cosines = vectors @ vectors.T
    account_index = {account: i for i, account in enumerate(accounts)}
    np.fill_diagonal(cosines, 0)
    scores_by_account = defaultdict(list)
    for account, rank, neighbor, similarity in actual:
        assert (
            0
            < similarity
            == pytest.approx(cosines[account_index[account], account_index[neighbor]])
        )
        scores_by_account[account].append(similarity)
        assert rank == len(scores_by_account[account]) <= 5
    assert len({(row[0], row[2]) for row in actual}) == len(actual)
    assert all(
        scores == sorted(scores, reverse=True) for scores in scores_by_account.values()
    )
    assert (
        sum(map(sum, scores_by_account.values()))
        >= 0.9 * np.sort(cosines, axis=1)[:, -5:].sum()
    )


def test_interest_neighbors_capture_most_of_exact_top_k_similarity(spark, data_dir):
    tag_rows = duck(data_dir).sql("FROM stored_user_hashtags").fetchall()
    assert_near_neighbors(
        rows(reports.approx_interest_neighbors(spark, data_dir)), tag_rows
    )


def build_skewed_tag_rows(scale: int, own_tags: bool) -> list[tuple]:
    """Build rows where single-interest accounts rank highest for each of 12 tags, above accounts using three of them."""
    rng = random.Random(2)
    tags = [f"tag{i}" for i in range(12)]
    accounts = range(1200 * scale)
    single_interest_rows = [
        (account, tags[account % 12], 20 + account // 12 if own_tags else 1)
        for account in accounts
    ]
    unique_tag_rows = [
        (account, f"own{account}", 1) for account in accounts if own_tags
    ]
    multi_interest_rows = [
        (-account, tag, rng.randint(2, 3))
        for account in range(1, 1500 * scale)
        for tag in rng.sample(tags, 3)
    ]
    return [
        *single_interest_rows,
        *unique_tag_rows,
        *multi_interest_rows,
        (50_000, "alone", 4),
        (50_001, "tag0", None),
        (50_002, "tag0", 0),
    ]


@pytest.mark.parametrize("own_tags", [False, True])
def test_interest_neighbors_stay_accurate_with_skewed_tags(spark, own_tags):
    tag_rows = build_skewed_tag_rows(1, own_tags)
    assert_near_neighbors(
        rows(interest_neighbors(create_df(spark, USER_HASHTAGS.schema, tag_rows))),
        tag_rows,
    )
    assert (
        spark.table("interest_neighbors_report")
        .filter("figure = 'proven_share'")
        .first()
        .value
        >= 0.9
    )


def test_candidate_pair_count_scales_linearly_with_accounts(spark, monkeypatch):
    pair_counts = Counter()
    original_cosines = similarity._cosines

    def cosines_spy(*args):
        cosines_df = original_cosines(*args)
        pair_counts[scale] += cosines_df.count()
        return cosines_df

    monkeypatch.setattr(similarity, "_cosines", cosines_spy)
    for scale in (1, 4):
        interest_neighbors(
            create_df(
                spark, USER_HASHTAGS.schema, build_skewed_tag_rows(scale, own_tags=True)
            )
        )
    assert pair_counts[4] < 5 * pair_counts[1]


def test_per_tag_join_is_only_used_for_accounts_with_many_tags(spark, monkeypatch):
    joined_pairs = []
    original_common_tags = similarity.common_tags

    def common_tags_spy(pairs_df, *args):
        joined_pairs.extend(rows(pairs_df))
        return original_common_tags(pairs_df, *args)

    monkeypatch.setattr(similarity, "common_tags", common_tags_spy)
    tag_rows = [
        (account, f"tag{account + tag}", 1 + tag)
        for account in range(60)
        for tag in range(3)
    ]
    tag_rows += [(-1, f"tag{tag}", 1) for tag in range(200)]
    assert_near_neighbors(
        rows(interest_neighbors(create_df(spark, USER_HASHTAGS.schema, tag_rows))),
        tag_rows,
    )
    assert joined_pairs and all(-1 in pair for pair in joined_pairs)


def test_approx_weekly_audience_is_close_to_exact_count(spark, data_dir):
    estimated = rows(reports.approx_weekly_audience(spark, data_dir))
    exact = sorted(run_sql_statement("exact_weekly_audience", data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2:] for row in estimated] == [
        pytest.approx(row[2:], rel=0.05, abs=1) for row in exact
    ]


def test_large_audience_sketches_are_compact_and_mergeable(spark, tmp_path):
    week_start_day = when(col("id") < 200_000, "04").otherwise("11")
    edges_df = spark.range(400_000).select(
        lit(1).alias("recipient_id"),
        (col("id") % 300_000).alias("sender_id"),
        format_string("Mon Mar %s 00:00:00 +0000 2024", week_start_day).alias(
            "created_at"
        ),
    )
    sketches_df = sketches.write_audience_sketches(edges_df, str(tmp_path / "sketches"))
    assert all(len(row.sketch) < 17_000 for row in sketches_df.collect())
    expected = [
        pytest.approx((200_000, 200_000), rel=0.03),
        pytest.approx((200_000, 300_000), rel=0.03),
    ]
    assert [row[2:] for row in rows(sketches.weekly_audience(sketches_df))] == expected


def test_heavy_hitters_include_all_frequent_hashtags_and_no_rare_ones(spark, data_dir):
    lang_by_tweet = dict(run_sql_statement("clean_tweets", data_dir, "tweet_id, lang"))
    occurrences = [
        (lang_by_tweet[tweet_id], tag)
        for tweet_id, _, tag in run_sql_statement("extract_hashtags", data_dir)
    ]
    exact_counts = Counter(occurrences)
    lang_totals = Counter(lang for lang, _ in occurrences)
    actual = rows(reports.approx_heavy_hashtags(spark, data_dir))
    assert {row[:2] for row in actual} >= {
        key for key, count in exact_counts.items() if 100 * count >= lang_totals[key[0]]
    }
    for lang, tag, estimate, total in actual:
        assert total == lang_totals[lang]
        assert exact_counts[lang, tag] >= 0.008 * total
        assert estimate == pytest.approx(exact_counts[lang, tag], abs=0.002 * total)


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    tag = (
        when(bucket < 10, "heavy")
        .when(bucket < 17, "light")
        .otherwise(col("id").cast("string"))
    )
    tweets_df = spark.range(300_000).select(
        lit("en").alias("lang"), array(tag).alias("hashtags")
    )
    assert rows(sketches.heavy_hitter_hashtags(tweets_df)) == [
        ("en", "heavy", pytest.approx(3000, abs=300), 300_000)
    ]

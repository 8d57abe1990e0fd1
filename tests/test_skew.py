"""Tests that skew-aware plans match the results of standard plans and distribute hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from kithrank.analytics.trends import hashtag_cooccurrence
from kithrank.graph.neighborhoods import second_degree_suggestions
from kithrank.operators import skew
from kithrank.operators.hashtags import shared_hashtag_overlap
from kithrank.queries.inputs import Inputs
from kithrank.schemas import CONTACTS, TWEET_SCHEMA
from kithrank.session import temporary_settings
from tests.support.builders import create_df, tweet
from tests.support.compare import (
    assert_rows_equal,
    get_executed_plan,
    rows,
    run_sql_statement,
)


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with temporary_settings(spark, {skew.HOT_KEY_SETTING: 100}):
        yield


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows, a third of which have the hot key -1."""
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 500)
    return spark.range(3000).select(
        "id", key.alias("key"), (F.hash("id") % 3).alias("score")
    )


def test_only_high_frequency_keys_are_hot(skewed):
    hot_group_keys = skew.find_hot_keys(skewed, ["key"])
    hot_join_keys = skew.find_hot_join_keys(skewed.filter("id < 7"), skewed, ["key"])
    assert (hot_group_keys.tasks, hot_join_keys.tasks) == (10, 30)
    for hot_keys in (hot_group_keys, hot_join_keys):
        assert rows(hot_keys.crowded(skewed).groupBy("key").count()) == [(-1, 1000)]
    assert not skew.find_hot_keys(skewed, ["id", "key"])


@pytest.mark.parametrize("broadcast_keys", [10, 10_000])
def test_all_hot_keys_are_split_regardless_of_broadcast_limit(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(skew, "_BROADCAST_KEYS", broadcast_keys)
    df = spark.range(301_000).select(
        "id", when(col("id") < 300_000, col("id") % 1200).alias("key")
    )
    hot_keys = skew.find_hot_keys(df, ["key"])
    assert hot_keys.tasks == 3 * 1200
    assert rows(
        hot_keys.crowded(df).groupBy("_right_parts").agg(count_distinct("key"))
    ) == [(3, 1200)]
    assert hot_keys.ordinary(df).count() == 1000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_distributes_hot_key_without_aqe(spark, skewed, how):
    lookup_df = skewed.filter("key < 100").groupBy("key").count()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, settings | {"spark.sql.shuffle.partitions": 16}):
        joined_df = skew.salted_lookup(skewed, lookup_df, ["key"], ["id"], how)
        assert rows(joined_df) == rows(skewed.join(lookup_df, "key", how))
        assert (
            len(
                {
                    partition
                    for key, partition in joined_df.select(
                        "key", spark_partition_id()
                    ).collect()
                    if key == -1
                }
            )
            >= 8
        )


def test_salted_join_distributes_hot_key_across_partitions(skewed):
    left_df = skewed.filter("id < 12").select("key", col("id").alias("asker"))
    joined_df = skew.salted_join(left_df, skewed, ["key"])
    assert rows(joined_df) == rows(left_df.join(skewed, "key"))
    partition_sizes_df = (
        joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) < 4000 / 5


def test_hot_key_row_numbers_match_window_row_number(skewed):
    order_by = [desc("score"), "id"]
    numbered_df = skew.number_rows(
        skewed, ["key"], order_by, "position", skew.find_hot_keys(skewed, ["key"])
    )
    expected_df = skewed.select(
        "id", row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert rows(numbered_df.select("id", "position")) == rows(expected_df)


def test_position_and_next_match_window_functions_across_slice_boundaries(skewed):
    order_by = ["score", "id"]
    window = Window.partitionBy("key").orderBy(*order_by)
    expected = rows(
        skewed.select("id", row_number().over(window), lead("id").over(window))
    )
    sliced_df = skew.assign_slices(
        skewed, ["key"], order_by, skew.find_hot_keys(skewed, ["key"])
    )
    for df in (skewed, sliced_df):
        assert (
            rows(
                skew.with_position_and_next(df, ["key"], order_by, col("id")).select(
                    "id", "position", "next"
                )
            )
            == expected
        )


def test_concat_preserves_all_values_and_order_for_hot_keys(skewed):
    texts_df = skewed.select("key", "id", col("id").cast("string").alias("text"))
    concatenated_df = skew.concat_in_order(
        texts_df, ["key"], "id", "text", " ", skew.find_hot_keys(texts_df, ["key"])
    )
    hot_key_text = " ".join(map(str, range(0, 3000, 3)))
    assert rows(concatenated_df.filter("key < 1")) == [
        (-1, hot_key_text, 2997),
        (0, "500 1000 2000 2500", 2500),
    ]


def test_cooccurrence_counts_tweet_with_many_hashtags_without_pair_explosion(spark):
    tags = [f"t{i:05}" for i in range(20_000)]
    single_tag_tweets = [
        tweet(tweet_id, hashtags=[tag]) for tweet_id, tag in enumerate(tags)
    ]
    tweets_df = create_df(
        spark,
        TWEET_SCHEMA,
        [
            *single_tag_tweets,
            tweet(-1, hashtags=tags),
            tweet(-2, hashtags=[tags[0], tags[-1]]),
        ],
    )
    pairs_df = hashtag_cooccurrence(tweets_df, create_df(spark, "hashtag string", []))
    assert_rows_equal(pairs_df, [(tags[0], tags[-1], 2, 3, 3, 2 * 20_002 / 9)])


def test_hashtag_overlap_avoids_join_explosion_for_user_with_many_tags_and_contacts(
    spark,
):
    neighbors_df = spark.range(1, 50_001)
    contacts_df = neighbors_df.select(
        lit(0).cast("long").alias("user_id"), col("id").alias("contacted_user_id")
    )
    tags_df = neighbors_df.selectExpr(
        "explode(array(0, id)) AS user_id", "string(id) AS hashtag", "1 AS tag_count"
    )
    overlap_df = (
        shared_hashtag_overlap(contacts_df, tags_df)
        .groupBy("shared_tags", "shared_uses", "jaccard")
        .count()
    )
    assert_rows_equal(overlap_df, [(1, 2, 1 / 50_000, 50_000)])


def test_suggestions_avoid_pair_explosion_with_one_hub(spark):
    symmetric_edges_expr = (
        "inline(array(struct(0L AS a, id AS b), struct(id AS a, 0L AS b)))"
    )
    contacts_df = (
        spark.range(1, 30_001)
        .selectExpr(symmetric_edges_expr, "0", "1")
        .toDF(*CONTACTS.columns)
    )
    with temporary_settings(spark, {skew.HOT_KEY_SETTING: 20_000}):
        suggestion_counts = rows(
            second_degree_suggestions(contacts_df, limit=1)
            .groupBy("candidate_id")
            .count()
        )
    assert suggestion_counts == [(29_999, 1), (30_000, 29_999)]


def test_suggestions_avoid_pair_explosion_with_three_hubs(spark):
    symmetric_edges_expr = (
        "inline(array(struct(star AS a, id AS b), struct(id AS a, star AS b)))"
    )
    hub_edges_df = spark.range(1, 30_001).selectExpr(
        "id", "explode(array(-1L, -2L, -3L)) AS star"
    )
    contacts_df = hub_edges_df.selectExpr(symmetric_edges_expr, "0", "1 + id % 2").toDF(
        *CONTACTS.columns
    )
    with temporary_settings(spark, {skew.HOT_KEY_SETTING: 20_000}):
        suggestion_counts_df = (
            second_degree_suggestions(contacts_df, limit=1)
            .groupBy("candidate_id", "via_count", "strength")
            .count()
        )
        expected_for_hubs = [(-2, 30_000, 45_000, 1), (-1, 30_000, 45_000, 2)]
        expected_for_neighbors = [
            (29_997, 3, 6, 1),
            (29_999, 3, 3, 1),
            (29_999, 3, 6, 14_999),
            (30_000, 3, 3, 14_999),
        ]
        assert rows(suggestion_counts_df) == expected_for_hubs + expected_for_neighbors


@pytest.mark.parametrize("large_from", [1, 8])
def test_large_contact_threshold_does_not_change_suggestions(
    spark, folder_of, large_from
):
    with temporary_settings(spark, {skew.HOT_KEY_SETTING: 20_000}):
        suggestions_df = second_degree_suggestions(
            Inputs(spark, folder_of("awkward")).contacts, large_from=large_from
        )
    assert_rows_equal(
        suggestions_df,
        run_sql_statement("second_degree_suggestions", folder_of("awkward")),
    )


def test_aqe_splits_skewed_lookup_join(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    events_df = spark.range(0, 50_000, 1, 8).withColumn(
        "key", when(col("id") % 50 > 0, 0).otherwise(col("id"))
    )
    with temporary_settings(spark, settings):
        assert "skew=true" in get_executed_plan(
            skew.lookup_join(events_df, events_df.groupBy("key").count(), ["key"])
        )

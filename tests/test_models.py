"""Tests that models beat their baselines on held-out data and recover known structure from synthetic data."""

import random
from collections import Counter, defaultdict
from itertools import combinations, islice

import numpy as np
import pytest
from pyspark.sql.functions import col, log1p, sqrt

from kithrank.learning import new_contacts
from kithrank.learning.clusters import user_interest_clusters
from kithrank.learning.embeddings import user_graph_embeddings
from kithrank.learning.new_contacts import learned_contact_suggestions
from kithrank.learning.repeat_contact import predict_repeat_contact
from kithrank.learning.tag_suggestions import suggest_hashtags
from kithrank.learning.topics import hashtag_topics
from kithrank.operators.skew import HOT_KEY_SETTING
from kithrank.queries import models
from kithrank.queries.inputs import Inputs
from kithrank.schemas import TWEET_SCHEMA, USER_HASHTAGS
from kithrank.session import temporary_settings
from tests.support import brute_force
from tests.support.builders import create_contacts_df, create_df, tweet
from tests.support.compare import assert_rows_equal, duck, rows, run_sql_statement
from tests.support.traffic import measure_scratch_bytes

EDGE_SCHEMA = "recipient_id long, sender_id long"


def load_contact_edges(data_dir: str) -> set[tuple]:
    return set(run_sql_statement("contact_edges", data_dir, "recipient_id, sender_id"))


def build_clustered_tag_rows(groups: int, size: int) -> list[tuple]:
    """Build rows where each account uses four of its group's eight tags, plus rows with zero and null counts."""
    rng = random.Random(3)
    tag_rows = [
        (account, f"{account // size}-{tag}", rng.randint(1, 5))
        for account in range(groups * size)
        for tag in rng.sample(range(8), 4)
    ]
    return [*tag_rows, (0, "never", 0), (1, "unknown", None)]


def assert_clusters_converged(actual: list[tuple], tag_rows: list[tuple]) -> None:
    accounts, vectors = brute_force.build_tfidf_matrix(tag_rows)
    assert [row[:2] for row in actual] == list(zip(accounts, (vectors > 0).sum(axis=1)))
    if not accounts:
        return
    cluster_ids, assignments, sizes = np.unique(
        [row[2] for row in actual], return_inverse=True, return_counts=True
    )
    centroids = np.array(
        [
            vectors[assignments == index].mean(axis=0)
            for index in range(len(cluster_ids))
        ]
    )
    cosines = vectors @ (centroids / np.linalg.norm(centroids, axis=1, keepdims=True)).T
    assigned_cosines = cosines[np.arange(len(accounts)), assignments]
    assert [row[3] for row in actual] == pytest.approx(assigned_cosines.tolist())
    assert (cosines.max(axis=1) - assigned_cosines <= 0.001).mean() >= 0.95
    assert set(cluster_ids) <= set(range(20))
    if len(np.unique(vectors, axis=0)) >= 400:
        assert len(cluster_ids) == 20 and sizes.max() <= len(accounts) / 2


def test_contact_suggestions_exclude_existing_contacts_and_beat_activity_baseline(
    spark, data_dir
):
    links = run_sql_statement("links", data_dir)
    observed_edges = load_contact_edges(data_dir)
    existing_contacts = set(
        run_sql_statement("weighted_contacts", data_dir, "user_id, contacted_user_id")
    )
    sent_counts = Counter(sender for _, sender, _ in links)
    ranked_senders = sorted(
        sent_counts, key=lambda sender: (sent_counts[sender], sender), reverse=True
    )
    suggestions = defaultdict(list)
    for user, rank, candidate, score, is_hit in rows(
        models.learned_contact_suggestions(spark, data_dir)
    ):
        assert (
            candidate in sent_counts
            and candidate != user
            and (user, candidate) not in existing_contacts
        )
        assert is_hit == ((user, candidate) in observed_edges)
        suggestions[user].append((score, candidate, is_hit))
        assert (
            rank == len(suggestions[user]) and score <= suggestions[user][rank - 2][0]
        )

    baseline_hits = 0
    users = {user for user, _, _ in links}
    for user in users:
        baseline = list(
            islice(
                (
                    sender
                    for sender in ranked_senders
                    if sender != user and (user, sender) not in existing_contacts
                ),
                10,
            )
        )
        baseline_hits += sum((user, sender) in observed_edges for sender in baseline)
        assert len({candidate for _, candidate, _ in suggestions[user]}) == len(
            baseline
        )
    assert suggestions.keys() == users
    if len(links) >= 1000:
        assert (
            sum(entry[2] for entries in suggestions.values() for entry in entries)
            >= 1.5 * baseline_hits
        )


def test_all_candidates_are_returned_when_graph_is_too_small_to_train(spark):
    contacts_df = create_contacts_df(
        spark, {(1, 2): 1, (3, 4): 1, (3, 2): 0, (5, 5): 1}
    )
    result = learned_contact_suggestions(
        contacts_df, create_df(spark, EDGE_SCHEMA, [(1, 4)])
    )
    assert_rows_equal(result.rows.drop("score"), [(1, 1, 4, True)])
    assert result.report == {"hits": 1, "baseline_hits": 1}
    assert_rows_equal(
        spark.table("contact_suggestions_report").select("figure", "value"),
        result.report.items(),
    )


def test_candidates_are_found_via_hub_with_equal_edge_weights(spark, monkeypatch):
    monkeypatch.setattr(
        new_contacts, "_fit", lambda *_: sqrt("closeness") / 1000 + log1p("links_sent")
    )
    hub_edges = {(0, follower): 1 for follower in range(1, 201)}
    active_sender_edges = {
        (1000 + offset, sender): 1 for sender in range(500, 540) for offset in range(3)
    }
    contacts_df = create_contacts_df(
        spark, hub_edges | active_sender_edges | {(1, 900): 1}
    )
    suggestions_df = learned_contact_suggestions(
        contacts_df, create_df(spark, EDGE_SCHEMA, []), limit=2
    ).rows
    assert_rows_equal(
        suggestions_df.filter("user_id = 1").select("rank", "candidate_id"),
        [(1, 200), (2, 199)],
    )


def test_pruned_candidate_search_matches_exhaustive_search_scores(
    spark, folder_of, monkeypatch
):
    inputs = Inputs(spark, folder_of("sf0.01"))
    results = []
    monkeypatch.setattr(
        new_contacts, "_fit", lambda *_: sqrt("closeness") / 3000 + log1p("links_sent")
    )
    for initial_depth in (2, 10**6):
        monkeypatch.setattr(new_contacts, "_FIRST_DEPTH", initial_depth)
        results.append(
            learned_contact_suggestions(inputs.contacts, inputs.edges).rows.select(
                "user_id", "rank", "score"
            )
        )
    assert_rows_equal(results[0], rows(results[1]))


def test_repeat_contact_model_beats_edge_weight_baseline(spark, data_dir):
    weights = {row[:2]: row[2] for row in run_sql_statement("links", data_dir)}
    observed_edges = load_contact_edges(data_dir)
    predictions = rows(models.predict_repeat_contact(spark, data_dir))
    assert [row[:4] for row in predictions] == [
        (*pair, pair[1] % 5 == 0, pair in observed_edges) for pair in sorted(weights)
    ]
    assert all(0 <= row[4] <= 1 for row in predictions)
    test_scores = {row[:2]: row[4] for row in predictions if row[2]}

    def compute_auc(scores: dict) -> float:
        return brute_force.compute_roc_auc(
            [scores[pair] for pair in test_scores.keys() & observed_edges],
            [scores[pair] for pair in test_scores.keys() - observed_edges],
        )

    if len(test_scores) >= 200:
        assert compute_auc(test_scores) >= compute_auc(weights)
        assert np.mean(list(test_scores.values())) == pytest.approx(
            len(test_scores.keys() & observed_edges) / len(test_scores), abs=0.1
        )


def test_held_out_labels_affect_metrics_but_do_not_leak_into_predictions(
    spark, folder_of
):
    inputs = Inputs(spark, folder_of("awkward"))
    with_labels, without_labels = (
        predict_repeat_contact(inputs.contacts, inputs.user_hashtags, edges_df)
        for edges_df in (inputs.edges, inputs.edges.filter(col("sender_id") % 5 != 0))
    )
    assert_rows_equal(
        without_labels.rows.drop("repeated"), rows(with_labels.rows.drop("repeated"))
    )
    held_out = rows(with_labels.rows.filter("held_out"))
    scores_by_label = (
        [row[4] for row in held_out if row[3] == label] for label in (True, False)
    )
    assert with_labels.report["auc"] == pytest.approx(
        brute_force.compute_roc_auc(*scores_by_label), abs=0.001
    )
    assert without_labels.report["auc"] is None


def test_hashtag_suggestions_beat_frequency_baseline(spark, data_dir):
    train_tag_counts = Counter()
    held_out_tags = defaultdict(set)
    for tag, tweet_id, author in set(run_sql_statement("drop_stop_hashtags", data_dir)):
        if author % 5:
            train_tag_counts[tag] += 1
        else:
            held_out_tags[tweet_id].add(tag)
    labels = sorted(train_tag_counts, key=lambda tag: (-train_tag_counts[tag], tag))[
        :200
    ]
    test_ids = sorted(
        tweet_id
        for tweet_id, tags in held_out_tags.items()
        if tags.intersection(labels)
    )

    predictions = rows(models.suggest_hashtags_from_text(spark, data_dir))
    assert [row[:2] for row in predictions] == [
        (tweet_id, rank) for tweet_id in test_ids for rank in (1, 2, 3)
    ]
    assert len({(row[0], row[2]) for row in predictions}) == len(predictions)
    assert all(
        tag in labels and is_hit == (tag in held_out_tags[tweet_id])
        for tweet_id, _, tag, is_hit in predictions
    )
    if len(test_ids) >= 200:
        baseline_hits = sum(
            bool(held_out_tags[tweet_id].intersection(labels[:3]))
            for tweet_id in test_ids
        )
        assert len({row[0] for row in predictions if row[3]}) >= 1.2 * baseline_hits


def test_hashtag_suggestions_use_words_and_ignore_inline_hashtags(spark):
    train_tweets = [tweet(n, text="bark #dog", hashtags=["Dog"]) for n in range(6)]
    train_tweets += [
        tweet(10 + n, text="purr\N{EM SPACE}#cat", hashtags=["cat", "news", None])
        for n in range(4)
    ]
    test_tweets = [
        tweet(20, user_id=5, text="purr #dog", hashtags=["dog"]),
        tweet(21, user_id=-5, hashtags=["other"]),
    ]
    result = suggest_hashtags(
        create_df(spark, TWEET_SCHEMA, train_tweets + test_tweets),
        create_df(spark, "hashtag string", [("news",)]),
    )
    assert_rows_equal(result.rows, [(20, 1, "cat", False), (20, 2, "dog", True)])
    assert result.report == {"tweets": 1, "hits": 1, "baseline_hits": 1}


def test_low_confidence_rules_are_not_pruned(spark):
    train_tweets = [
        tweet(n, text="word", hashtags=["rare" if n == 0 else "usual"])
        for n in range(200)
    ]
    train_tweets += [
        tweet(200 + n, text="other", lang="fr", hashtags=["default"]) for n in range(50)
    ]
    tweets_df = create_df(
        spark,
        TWEET_SCHEMA,
        [*train_tweets, tweet(999, user_id=5, text="word", hashtags=["rare"])],
    )
    result = suggest_hashtags(
        tweets_df, create_df(spark, "hashtag string", []), limit=2
    )
    assert_rows_equal(result.rows, [(999, 1, "usual", False), (999, 2, "rare", True)])


def test_clustering_raises_when_not_converged(spark, folder_of):
    with pytest.raises(RuntimeError, match="not settled"):
        user_interest_clusters(
            Inputs(spark, folder_of("sf0.01")).user_hashtags, max_iterations=1
        )


def test_interest_clusters_converge_and_are_balanced(spark, data_dir):
    tag_rows = duck(data_dir).sql("FROM stored_user_hashtags").fetchall()
    assert_clusters_converged(
        rows(models.user_interest_clusters(spark, data_dir)), tag_rows
    )


def test_dominant_tag_does_not_produce_oversized_cluster(spark):
    dominant_tag_rows = [(account, "big", 9) for account in range(1000, 2500)]
    tag_rows = build_clustered_tag_rows(groups=25, size=20) + dominant_tag_rows
    assert_clusters_converged(
        rows(user_interest_clusters(create_df(spark, USER_HASHTAGS.schema, tag_rows))),
        tag_rows,
    )


def test_topic_weights_sum_to_one_for_every_account_with_tags(spark, data_dir):
    weight_sums_df = (
        models.hashtag_topics(spark, data_dir)
        .filter("kind = 'account'")
        .groupBy("user_id")
        .sum("weight")
    )
    accounts = (
        duck(data_dir)
        .sql("SELECT DISTINCT user_id FROM stored_user_hashtags WHERE tag_count > 0")
        .fetchall()
    )
    assert_rows_equal(weight_sums_df, [(account, 1.0) for (account,) in accounts])


def test_topics_recover_synthetic_interest_groups(spark):
    model = hashtag_topics(
        create_df(spark, USER_HASHTAGS.schema, build_clustered_tag_rows(3, 60)),
        topics=6,
        tags_per_topic=1,
    )
    top_tags_df = (
        model.mixes.filter("rank = 1")
        .join(model.hashtags, "topic_id")
        .select("user_id", "hashtag")
    )
    assert (
        np.mean(
            [tag.startswith(f"{account // 60}-") for account, tag in rows(top_tags_df)]
        )
        >= 0.9
    )


def test_rare_tag_topic_is_recovered_from_large_vocabulary(spark):
    rng = random.Random(6)
    common_rows = [
        (account, f"common{rng.randrange(60_000)}-{tag % 2}", 1)
        for account in range(3000)
        for tag in range(30)
    ]
    common_rows += [
        (account, f"popular{tag}", 9) for account in range(3000) for tag in range(3)
    ]
    niche_rows = [
        (-account, f"niche{tag}", 9)
        for account in range(1, 300)
        for tag in rng.sample(range(200), 12)
    ]
    tag_rows = list({row[:2]: row for row in common_rows + niche_rows}.values())
    assert len({tag for _, tag, _ in tag_rows}) > 50_000
    topic_tags = rows(
        hashtag_topics(
            create_df(spark, USER_HASHTAGS.schema, tag_rows), topics=4
        ).hashtags
    )
    assert [row[:2] for row in topic_tags] == [
        (topic, rank) for topic in range(4) for rank in range(1, 11)
    ]
    assert (
        10
        in Counter(
            topic for topic, _, tag, _ in topic_tags if tag.startswith("niche")
        ).values()
    )


def test_topics_are_independent_of_block_partitioning(spark):
    tag_rows = build_clustered_tag_rows(3, 30) + [
        (-1, f"own{tag}", 2) for tag in range(90)
    ]

    def fit_topic_distributions(**options):
        return hashtag_topics(
            create_df(spark, USER_HASHTAGS.schema, tag_rows), 3, passes=9, **options
        ).mixes.drop("rank")

    single_block_rows = rows(fit_topic_distributions())
    with temporary_settings(spark, {HOT_KEY_SETTING: 60}):
        assert_rows_equal(
            fit_topic_distributions(block_rows=len(tag_rows) // 9), single_block_rows
        )


def test_topic_iterations_do_not_materialize_per_row_responsibilities(spark):
    rng = random.Random(7)
    tag_rows = [
        (user, f"tag{tag}", rng.randint(1, 9))
        for user in range(500)
        for tag in rng.sample(range(200), 6)
    ]
    scratch_bytes = measure_scratch_bytes(
        lambda: hashtag_topics(
            create_df(spark, USER_HASHTAGS.schema, tag_rows), passes=7
        )
    )
    assert 0 < scratch_bytes < 2 * len(tag_rows) * 20 * 8


def test_every_account_has_unit_norm_embedding(spark, data_dir):
    embeddings = dict(rows(models.user_graph_embeddings(spark, data_dir)))
    contact_ids_sql = "SELECT unnest([user_id, contacted_user_id]) FROM stored_contacts"
    accounts = (
        duck(data_dir)
        .sql(f"{contact_ids_sql} UNION SELECT user_id FROM stored_user_hashtags")
        .fetchall()
    )
    assert embeddings.keys() == {account for (account,) in accounts}
    assert all(
        len(vector) == 32 and np.linalg.norm(vector) == pytest.approx(1)
        for vector in embeddings.values()
    )


def test_embeddings_of_unlinked_accounts_are_closer_within_communities(spark):
    rng = random.Random(4)
    pairs = list(combinations(range(120), 2))
    links = {
        (a, b): 1
        for a, b in pairs
        if rng.random() < (0.2 if a // 20 == b // 20 else 0.005)
    }
    user_hashtags_df = create_df(
        spark, USER_HASHTAGS.schema, build_clustered_tag_rows(3, 20)
    )
    embeddings = dict(
        rows(
            user_graph_embeddings(
                create_contacts_df(spark, links | {(-1, a): 1 for a in range(120)}),
                user_hashtags_df,
            )
        )
    )
    cosines = defaultdict(list)
    for a, b in set(pairs) - links.keys():
        cosines[a // 20 == b // 20].append(np.dot(embeddings[a], embeddings[b]))
    assert brute_force.compute_roc_auc(cosines[True], cosines[False]) >= 0.9

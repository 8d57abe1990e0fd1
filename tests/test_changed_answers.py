"""Test diffing recommendations between two snapshots of the serving tables."""

from kithrank.analytics import evaluation
from kithrank.schemas import REQUEST_SCHEMA
from tests.support.builders import create_df, request, serving_tables
from tests.support.compare import assert_rows_equal


def test_duplicate_requests_are_evaluated_once_per_snapshot(spark, monkeypatch):
    request_counts = []
    original_recommend = evaluation.recommend

    def recommend_spy(requests, tables, **options):
        request_counts.append(requests.count())
        return original_recommend(requests, tables, **options)

    def build_snapshot(text):
        return serving_tables(
            spark,
            contacts=[(1, 2, 0, 1)],
            contact_tweets=[(1, 2, "retweet", text, text)],
        )

    monkeypatch.setattr(evaluation, "recommend", recommend_spy)
    requests_df = create_df(
        spark,
        REQUEST_SCHEMA,
        [request(request_id, 1 + request_id // 30) for request_id in range(40)],
    )
    diff_df = evaluation.diff_recommendations(
        requests_df, build_snapshot("hi"), build_snapshot("hello")
    )
    assert_rows_equal(
        diff_df, [(request_id, 0, 0, 0, 1, False) for request_id in range(30)]
    )
    assert request_counts == [2, 2]

"""Test that interest clustering limits scratch writes per iteration and is independent of block size."""

import random
from functools import partial

import pytest

from kithrank.learning import clusters
from kithrank.operators.blocks import in_blocks
from kithrank.operators.skew import HOT_KEY_SETTING
from kithrank.schemas import USER_HASHTAGS
from kithrank.session import temporary_settings
from tests.support.builders import create_df
from tests.support.compare import assert_rows_equal, rows
from tests.support.traffic import measure_scratch_bytes


def test_iteration_does_not_materialize_all_account_centroid_similarities(spark):
    rng = random.Random(1)
    tag_rows = [
        (user_id, f"t{tag}", rng.randint(1, 9))
        for user_id in range(3000)
        for tag in rng.sample(range(300), 4)
    ]

    def run_single_pass():
        with pytest.raises(RuntimeError, match="not settled"):
            clusters.user_interest_clusters(
                create_df(spark, USER_HASHTAGS.schema, tag_rows), 40, max_iterations=0
            )

    assert 0 < measure_scratch_bytes(run_single_pass) < 3000 * 40 * 4


def test_clusters_are_independent_of_block_size(spark, monkeypatch):
    tag_rows = [
        (user_id, f"t{user_id % 5}-{tag}", 9 - tag)
        for user_id in range(50)
        for tag in range(1 + user_id % 3)
    ]
    tags_df = create_df(
        spark,
        USER_HASHTAGS.schema,
        tag_rows + [(-1, f"own{tag}", 1) for tag in range(40)],
    )
    single_block_rows = rows(clusters.user_interest_clusters(tags_df, 3))
    monkeypatch.setattr(clusters, "in_blocks", partial(in_blocks, block_rows=20))
    with temporary_settings(spark, {HOT_KEY_SETTING: 30}):
        assert_rows_equal(
            clusters.user_interest_clusters(tags_df, 3), single_block_rows
        )

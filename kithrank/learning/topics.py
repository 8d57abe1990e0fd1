"""Find overlapping topics in accounts' hashtags with latent Dirichlet allocation (LDA).

The model is fitted by collapsed variational updates (CVB0; Asuncion, Welling, Smyth and Teh, 2009). Each tag occurrence
has a distribution over topics, which every pass updates from the topic sums for its account and its tag. Those sums
are exchanged between blocks of accounts, so all accounts and tags are included regardless of their number.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    lit,
    pmod,
    posexplode,
    sort_array,
    transform,
    xxhash64,
    zip_with,
)

from kithrank.functions.rows import optimization_barrier, alias_columns, named_struct
from kithrank.learning.topic_passes import ACCOUNT_PRIOR, TAG_PRIOR, update_topic_shares
from kithrank.operators.blocks import BLOCK_ROWS, in_blocks
from kithrank.operators.hashtags import filter_used_tags
from kithrank.operators.skew import find_hot_keys, salted_join, top_per_group
from kithrank.sources.scratch import snapshot


class Topics(NamedTuple):
    """Each topic's top tags (``hashtags``) and each account's topic distribution (``mixes``), which sums to 1.

    Both have ``topic_id``, ``rank`` and ``weight`` columns, plus ``hashtag`` or ``user_id`` respectively.
    """

    hashtags: DataFrame
    mixes: DataFrame


def hashtag_topics(
    user_hashtags: DataFrame,
    topics: int = 20,
    tags_per_topic: int = 10,
    passes: int = 20,
    block_rows: int = BLOCK_ROWS,
) -> Topics:
    """Fit an LDA model with ``topics`` topics, treating accounts as documents and hashtag occurrences as words.

    Each task holds about ``block_rows`` rows, which has no effect on the model beyond rounding.
    """
    tag_counts = filter_used_tags(user_hashtags)
    topic_ids = range(topics)
    sums = array(
        *(F.sum(col("tag_count") * col("shares")[topic]) for topic in topic_ids)
    )

    # Bias the initialization so that accounts with the same most frequent tag favor the same topic.
    top_tag = F.max(named_struct(uses="tag_count", lot=xxhash64("hashtag")))
    seed_topics = tag_counts.groupBy("user_id").agg(
        pmod(top_tag.lot, lit(topics)).alias("leaning")
    )
    noise = [
        1 + pmod(xxhash64("hashtag", lit(topic)), lit(100)) / 100 for topic in topic_ids
    ]
    init_weights = [
        noise[topic] + topics * (col("leaning") == topic).cast("int")
        for topic in topic_ids
    ]
    blocks, num_blocks = in_blocks(
        tag_counts.select("user_id", "hashtag", "tag_count"), block_rows
    )
    seeded = salted_join(
        seed_topics, blocks, ["user_id"], find_hot_keys(tag_counts, ["user_id"])
    )
    weighted = seeded.select(
        *blocks.columns, optimization_barrier(array(*init_weights)).alias("odds")
    )
    weighted = weighted.withColumn(
        "total", optimization_barrier(sum(col("odds")[topic] for topic in topic_ids))
    )
    init_shares = array(
        *(col("odds")[topic] / col("total") for topic in topic_ids)
    ).alias("shares")

    account_sums, tag_sums, topic_sizes = map(
        col, ("of_user_id", "of_hashtag", "sizes")
    )
    smoothing = TAG_PRIOR * tag_counts.select("hashtag").distinct().count()
    state = snapshot(
        update_topic_shares(
            weighted.select(*blocks.columns, init_shares), num_blocks, passes, smoothing
        ),
        sizes=sums,
    )

    def with_topic_sizes(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "sizes",
            optimization_barrier(lit(state.metrics["sizes"]).cast("array<double>")),
        )

    def sum_by(key: str) -> DataFrame:
        return state.rows.groupBy(key).agg(sums.alias(f"of_{key}"))

    weights = zip_with(
        tag_sums,
        topic_sizes,
        lambda count, total: F.round((count + TAG_PRIOR) / (total + smoothing), 12),
    )
    tag_weights = with_topic_sizes(sum_by("hashtag")).select(
        "hashtag", posexplode(weights).alias("topic_id", "weight")
    )
    topic_tags = top_per_group(
        tag_weights, ["topic_id"], [desc("weight"), "hashtag"], tags_per_topic
    )

    account_totals = sum_by("user_id").withColumn(
        "total", optimization_barrier(sum(account_sums[k] for k in topic_ids))
    )
    total = col("total") + topics * ACCOUNT_PRIOR
    shares = transform(
        account_sums,
        lambda count, topic: named_struct(
            weight=(count + ACCOUNT_PRIOR) / total, topic_id=topic
        ),
    )
    mixes = account_totals.select("user_id", posexplode(sort_array(shares, asc=False)))
    return Topics(
        topic_tags.select("topic_id", "rank", "hashtag", "weight"),
        mixes.select(
            "user_id",
            *alias_columns(
                rank=col("pos") + 1, topic_id="col.topic_id", weight="col.weight"
            ),
        ),
    )

"""Recommendation evaluation: exposure, score distributions and ranking backtests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    when,
    xxhash64,
)

from kithrank.functions.numbers import or_zero
from kithrank.functions.rows import alias_columns, named_struct, explode_structs
from kithrank.graph.links import links
from kithrank.operators.quantiles import histogram, percentile
from kithrank.operators.requests import (
    QUERY_KEY,
    dedupe_requests,
    filter_valid_requests,
)
from kithrank.operators.skew import lookup_join, top_per_group
from kithrank.plans.recommendations import Candidates, recommend
from kithrank.schemas import PAIR_KEY, ServingTables
from kithrank.sources.scratch import materialize


def recommendation_exposure(requests: DataFrame, tables: ServingTables) -> DataFrame:
    """Compute each account's recommendation frequency, rank statistics and distinct user reach."""
    calls, rank = col("calls"), col("rank")
    agg_exprs = alias_columns(
        listed=F.sum(calls),
        in_top_ten=F.sum(when(rank <= 10, calls).otherwise(0)),
        ranked_first=F.sum(when(rank == 1, calls).otherwise(0)),
        users_reached=count_distinct("user_id"),
        mean_rank=F.sum(rank.cast("double") * calls) / F.sum(calls),
        best_score=F.max("score"),
    )
    return (
        _weighted_candidates(requests, tables)
        .ranked.groupBy("contacted_user_id")
        .agg(*agg_exprs)
    )


def score_quantiles(
    requests: DataFrame,
    tables: ServingTables,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute score percentiles per request type to help choose thresholds.

    Scores are small and rounded, so a histogram of distinct scores has bounded size. Unlike a sketch,
    it is exact and supports weights, which avoids rescoring duplicate requests.
    """
    scores = histogram(
        _weighted_candidates(requests, tables).scored,
        ["contact_type"],
        "score",
        "calls",
    )
    quantiles = array(
        *(
            named_struct(percent=lit(percent), score=percentile("score", percent))
            for percent in percentiles
        )
    )
    summary = scores.groupBy("contact_type").agg(
        *alias_columns(points=quantiles, score_count=F.sum("weight"))
    )
    return summary.select("contact_type", inline("points"), "score_count")


def ranking_backtest(
    contacts: DataFrame,
    holdout_edges: DataFrame,
    cutoffs: Sequence[int] = (1, 3, 5, 10),
) -> DataFrame:
    """Evaluate top-weighted contacts against later outgoing interactions: precision, recall and MRR at each cutoff."""
    order = [desc("weight"), desc("contacted_user_id")]
    predicted = top_per_group(links(contacts), ["user_id"], order, max(cutoffs))
    outgoing = holdout_edges.filter(col("sender_id") != col("recipient_id"))
    targets = (
        outgoing.select("sender_id", "recipient_id", lit(True))
        .toDF(*PAIR_KEY, "is_target")
        .distinct()
    )
    hit_rank = when(col("is_target"), col("rank"))
    user_stats = (
        predicted.join(targets, PAIR_KEY, "full")
        .groupBy("user_id")
        .agg(
            *alias_columns(
                links=count("rank"),
                targets=count("is_target"),
                first_hit=F.min(hit_rank),
            ),
            *(count_if(hit_rank <= k).alias(f"hits_{k}") for k in cutoffs),
        )
    )

    def metrics_at_k(k: int) -> Column:
        hits = col(f"hits_{k}")
        first_hit = col("first_hit")
        return named_struct(
            k=lit(k),
            users_tested=count("*"),
            hits=or_zero(F.sum(hits)),
            precision_at_k=avg(hits / k),
            recall_at_k=avg(hits / col("targets")),
            mrr=avg(when(first_hit <= k, 1 / first_hit).otherwise(0.0)),
        ).alias(f"at_{k}")

    summary = user_stats.filter((col("links") > 0) & (col("targets") > 0)).agg(
        *map(metrics_at_k, cutoffs)
    )
    return summary.select(explode_structs(*summary.columns))


def diff_recommendations(
    requests: DataFrame, before: ServingTables, after: ServingTables
) -> DataFrame:
    """Summarize changes for each request whose recommendations differ between two versions of the serving tables.

    Counts contacts that ``entered`` or ``dropped`` from the list, ``moved`` to another rank, or were ``reworded``
    (their name, description or text changed, as detected by a 64-bit hash). Requests with the same query key
    are compared once, and the result is copied to the duplicates.
    """
    valid_requests = filter_valid_requests(requests).select("request_id", *QUERY_KEY)
    # Results of rows that share a request ID are merged, so those rows cannot represent other requests.
    has_unique_id = count("request_id").over(Window.partitionBy("request_id")) == 1
    unique_id_requests = materialize(
        valid_requests.withColumn("is_alone", has_unique_id)
        .filter("is_alone")
        .drop("is_alone")
    )
    canonical_requests = dedupe_requests(unique_id_requests).select(
        *QUERY_KEY, col("request_id").alias("first_id")
    )
    id_mapping = lookup_join(unique_id_requests, canonical_requests, QUERY_KEY).select(
        "request_id", "first_id"
    )
    duplicates = materialize(id_mapping.filter(col("request_id") != col("first_id")))
    deduped_requests = materialize(requests.join(duplicates, "request_id", "left_anti"))

    def get_recommendations(tables: ServingTables, alias: str) -> DataFrame:
        entry = named_struct(
            rank="rank", shown=xxhash64("screen_name", "description", "tweet_text")
        )
        recommendations = recommend(deduped_requests, tables, hashed=True)
        return recommendations.select(
            "request_id", "contacted_user_id", entry.alias(alias)
        )

    old, new = col("old"), col("new")
    joined = get_recommendations(before, "old").join(
        get_recommendations(after, "new"), ["request_id", "contacted_user_id"], "full"
    )
    agg_exprs = alias_columns(
        entered=count_if(old.isNull()),
        dropped=count_if(new.isNull()),
        moved=count_if(old.rank != new.rank),
        reworded=count_if(old.shown != new.shown),
        top_changed=bool_or(old.rank.eqNullSafe(1) != new.rank.eqNullSafe(1)),
    )
    changes = materialize(
        joined.filter(~old.eqNullSafe(new)).groupBy("request_id").agg(*agg_exprs)
    )
    propagated_changes = duplicates.join(
        changes.withColumnRenamed("request_id", "first_id"), "first_id"
    )
    return changes.unionByName(propagated_changes.drop("first_id"))


def _weighted_candidates(requests: DataFrame, tables: ServingTables) -> Candidates:
    """Build candidates for each distinct query, with its request count in ``calls``."""
    return Candidates.of(dedupe_requests(filter_valid_requests(requests)), tables)

"""Predict which contacts will interact with the same user again: a learned alternative to the fixed interaction score."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from kithrank.functions.numbers import or_zero
from kithrank.functions.rows import alias_columns, named_struct, explode_structs
from kithrank.graph.links import links
from kithrank.learning.fitting import (
    EvaluationResult,
    publish_evaluation,
    fit_logistic_regression,
    is_held_out,
)
from kithrank.operators.contacts import edges_to_pairs
from kithrank.operators.hashtags import common_tags, filter_used_tags
from kithrank.operators.quantiles import histogram
from kithrank.schemas import PAIR_KEY
from kithrank.sources.scratch import materialize, snapshot

# These counts are log-transformed before being passed to the model.
_COUNT_FEATURES = (
    "weight",
    "reply_count",
    "retweet_count",
    "weight_back",
    "shared_tags",
    "sender_links",
    "sender_weight",
    "sender_tag_uses",
    "recipient_links",
    "recipient_weight",
)


def predict_repeat_contact(
    contacts: DataFrame, user_hashtags: DataFrame, future_edges: DataFrame
) -> EvaluationResult:
    """Predict the probability that each link appears in ``future_edges``, which is used only for labels.

    The train/test split is by sender, so no sender's behavior appears in both sets.
    """
    labels = (
        edges_to_pairs(future_edges)
        .select(*PAIR_KEY, lit(True).alias("repeated"))
        .distinct()
    )
    labelled = (
        _build_features(contacts, filter_used_tags(user_hashtags))
        .join(labels, PAIR_KEY, "left")
        .fillna(False)
    )
    examples = materialize(
        labelled.withColumn("held_out", is_held_out(col("contacted_user_id")))
    )
    features = {
        name: log1p(greatest(or_zero(name), lit(0))) for name in _COUNT_FEATURES
    }
    held_out = col("held_out")
    probability = fit_logistic_regression(
        examples.filter(~held_out), features, col("repeated")
    )
    predictions = snapshot(
        examples.select(
            *PAIR_KEY,
            "held_out",
            "repeated",
            probability.alias("probability"),
            "weight"
        ),
        held_out_links=count_if(held_out),
        share_repeated=avg(when(held_out, col("repeated").cast("int"))),
        mean_probability=avg(when(held_out, col("probability"))),
    )
    auc_metrics = _areas_under_roc(predictions.rows.filter(held_out))
    return publish_evaluation(
        "repeat_contacts",
        predictions.rows.drop("weight"),
        **predictions.metrics,
        **auc_metrics
    )


def _build_features(contacts: DataFrame, tags: DataFrame) -> DataFrame:
    graph = links(contacts, keep=["reply_count", "retweet_count"])
    weight = col("weight")
    is_sender = col("sends")
    endpoints = explode_structs(
        *(
            named_struct(user_id=key, sends=lit(key == "contacted_user_id"))
            for key in PAIR_KEY
        )
    )
    sender_aggs = alias_columns(
        sender_links=count_if(is_sender),
        sender_weight=F.sum(when(is_sender, weight)),
        sender_tag_uses=F.sum("tag_count"),
    )
    recipient_aggs = alias_columns(
        recipient_links=count_if(~is_sender),
        recipient_weight=F.sum(when(~is_sender, weight)),
    )
    activity = graph.select(endpoints, "weight").unionByName(
        tags, allowMissingColumns=True
    )
    totals = materialize(activity.groupBy("user_id").agg(*sender_aggs, *recipient_aggs))

    senders = totals.select(
        col("user_id").alias("contacted_user_id"), totals.colRegex("`sender_.*`")
    )
    recipients = totals.select("user_id", totals.colRegex("`recipient_.*`"))
    reverse_links = graph.select(
        *alias_columns(
            user_id="contacted_user_id",
            contacted_user_id="user_id",
            weight_back="weight",
        )
    )
    shared_tags = (
        common_tags(graph.select(PAIR_KEY), tags, "tag_count")
        .groupBy(PAIR_KEY)
        .agg(count("*").alias("shared_tags"))
    )
    with_user_features = graph.join(senders, "contacted_user_id").join(
        recipients, "user_id"
    )
    return with_user_features.join(reverse_links, PAIR_KEY, "left").join(
        shared_tags, PAIR_KEY, "left"
    )


def _areas_under_roc(predictions: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC for the model and the weight baseline, using rank sums of scores rounded to five decimals."""
    scores = {"auc": col("probability"), "baseline_auc": log("weight")}
    unpivoted = explode_structs(
        *(
            named_struct(name=lit(name), score=F.round(score, 5))
            for name, score in scores.items()
        )
    )
    scored = predictions.select(unpivoted, "repeated")
    bins = histogram(scored, ["name"], "score", lit(1), positives=count_if("repeated"))
    positives = F.sum("positives").cast("double")
    rank_sum = F.sum(col("positives") * (col("weight_up_to") - (col("weight") - 1) / 2))
    auc = try_divide(
        rank_sum - positives * (positives + 1) / 2,
        positives * (F.sum("weight") - positives),
    )
    return dict.fromkeys(scores) | dict(bins.groupBy("name").agg(auc).collect())

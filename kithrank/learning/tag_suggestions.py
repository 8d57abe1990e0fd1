"""Suggest hashtags from a tweet's words.

The model is a table of word-to-hashtag association rules. A tag's score is the sum of the squared
confidences of its matching rules, so one highly predictive word outweighs many weak ones. The rules are
applied with a distributed join, so the vocabulary can be of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    inline,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
)

from kithrank.functions.rows import optimization_barrier, alias_columns, named_struct
from kithrank.functions.text import WHITE_SPACE
from kithrank.learning.fitting import EvaluationResult, publish_evaluation, is_held_out
from kithrank.operators.hashtags import drop_stop_hashtags, normalized_tags
from kithrank.operators.skew import salted_lookup, top_per_group
from kithrank.sources.scratch import materialize, snapshot

# Pseudocount added to each word's tweet count to lower the confidence of rules for rare words.
_SMOOTHING = 5
# Scores are summed as integers, so that the order of summation cannot change a ranking.
_VOTE_SCALE = 10**12


def suggest_hashtags(
    tweets: DataFrame, stop: DataFrame, label_count: int = 200, limit: int = 3
) -> EvaluationResult:
    """Train on the ``label_count`` most frequent tags from 80% of the authors, and suggest tags for the rest."""
    example_cols = alias_columns(
        held_out=is_held_out(col("user_id")), tags=array_distinct(normalized_tags())
    )
    examples = materialize(tweets.select("tweet_id", "lang", "text", *example_cols))
    labels = _most_frequent_tags(examples.filter(~col("held_out")), stop, label_count)
    with_labels = examples.withColumn(
        "tags",
        optimization_barrier(array_intersect(_string_array_literal(labels), "tags")),
    )
    labelled = materialize(with_labels.filter(size("tags") > 0))
    test_df = labelled.filter("held_out")
    suggestions = apply_rules(
        test_df, learn_rules(labelled.filter(~col("held_out"))), labels[:limit]
    )

    evaluated = suggestions.join(test_df, "tweet_id").withColumn(
        "correct", array_contains("tags", col("hashtag"))
    )
    is_top_ranked = col("rank") == 1
    result = snapshot(
        evaluated.select("tweet_id", "rank", "hashtag", "correct", "tags"),
        tweets=count_if(is_top_ranked),
        baseline_hits=count_if(
            is_top_ranked
            & arrays_overlap("tags", _string_array_literal(labels[:limit]))
        ),
    )
    hits = result.rows.filter("correct").select("tweet_id").distinct().count()
    return publish_evaluation(
        "hashtag_suggestions", result.rows.drop("tags"), hits=hits, **result.metrics
    )


def learn_rules(train_df: DataFrame) -> DataFrame:
    """Learn each ``word``'s ``rules`` and their ``votes`` from rows of ``lang``, ``text`` and ``tags``."""
    tag = col("hashtag")
    # Append a null tag to every tweet; its count gives the total number of tweets containing the word.
    occurrences = train_df.select(
        explode(_feature_tokens()).alias("word"),
        array_append("tags", lit(None)).alias("tags"),
    )
    counts = materialize(
        occurrences.withColumn("hashtag", explode("tags"))
        .groupBy("word", "hashtag")
        .count()
    )
    totals = counts.filter(tag.isNull()).select("word", col("count").alias("tweets"))
    rules = counts.filter(tag.isNotNull()).join(totals, "word")
    confidence = col("count") / (col("tweets") + _SMOOTHING)
    votes = ceil(_VOTE_SCALE * confidence * confidence).alias("votes")
    return rules.groupBy("word").agg(
        collect_list(struct("hashtag", votes)).alias("rules")
    )


def apply_rules(
    tweets: DataFrame, rules: DataFrame, default_tags: list[str]
) -> DataFrame:
    """Return the top ``len(default_tags)`` tags per tweet, falling back to ``default_tags`` if too few rules match."""
    words = tweets.select("tweet_id", explode(_feature_tokens()).alias("word"))
    # Shuffle a word's rules (at most one per label) as a single array, and explode them after partitioning by tweet.
    matched = salted_lookup(words, rules, ["word"], ["tweet_id"], "left").repartition(
        "tweet_id"
    )
    fallback = transform(
        _string_array_literal(default_tags),
        lambda tag: named_struct(hashtag=tag, votes=lit(0).cast("long")),
    )
    candidates = matched.select(
        "tweet_id", inline(coalesce(concat("rules", fallback), fallback))
    )
    scores = candidates.groupBy("tweet_id", "hashtag").agg(
        F.sum("votes").alias("votes")
    )
    order = [
        desc("votes"),
        array_position(
            _string_array_literal(default_tags[::-1]), col("hashtag")
        ).desc(),
        "hashtag",
    ]
    return top_per_group(scores, ["tweet_id"], order, len(default_tags)).drop("votes")


def _feature_tokens() -> Column:
    """Return the model's only features: the distinct words that contain no #, plus a language token."""
    words = regexp_extract_all(
        "text", lit(f"(?<![^{WHITE_SPACE}])[^{WHITE_SPACE}#]++(?!#)"), 0
    )
    return array_append(array_distinct(words), concat(lit("#"), "lang"))


def _most_frequent_tags(
    train_df: DataFrame, stop: DataFrame, label_count: int
) -> list[str]:
    occurrences = drop_stop_hashtags(
        train_df.select(explode("tags").alias("hashtag")), stop
    )
    tag_counts = (
        occurrences.groupBy("hashtag").count().orderBy(desc("count"), "hashtag")
    )
    return [row.hashtag for row in tag_counts.head(label_count)]


def _string_array_literal(values: list[str]) -> Column:
    return lit(values).cast("array<string>")

"""Link prediction: rank the new senders most likely to contact each user.

The model is trained to recover held-out edges from four features: the reverse edge weight (user to candidate), the
closeness of common neighbors to the candidate, the candidate's out-degree and the user's in-degree. Every edge
contributes to closeness in proportion to its share of the neighbor's interactions.

Expanding all edges would cross join the neighbors of every hub. Instead, each adjacency list is scanned by descending
closeness, and the senders by descending activity. The score is non-decreasing in every feature, so the values just past
the scan depth give an upper bound for all unseen candidates. The depth increases for each user until that bound
confirms their top-k list (Fagin's threshold algorithm).
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    log1p,
    sqrt,
    xxhash64,
)

from kithrank.functions.numbers import or_zero
from kithrank.functions.rows import alias_columns
from kithrank.graph.links import symmetrize_edges, links, to_undirected_edges
from kithrank.learning.fitting import (
    EvaluationResult,
    publish_evaluation,
    fit_logistic_regression,
    is_held_out,
)
from kithrank.operators.hashtags import common_tags
from kithrank.operators.skew import (
    find_hot_keys,
    lookup_join,
    number_rows,
    salted_join,
    join_top_n,
    top_per_group,
)
from kithrank.schemas import PAIR_KEY
from kithrank.sources.scratch import materialize, materialized, snapshot

_SUGGESTION_KEYS = ["user_id", "candidate_id"]
# Closeness is summed as fixed-point integers so that summation order cannot affect rankings.
_FIXED_POINT_SCALE = 10**9
_FIRST_DEPTH = 32
_DEPTH_GROWTH_FACTOR = 8


def learned_contact_suggestions(
    contacts: DataFrame,
    future_edges: DataFrame,
    limit: int = 10,
    examples_per_neighbor: int = 32,
) -> EvaluationResult:
    """Predict the most likely new senders for each recipient. ``future_edges`` is used only for evaluation.

    ``examples_per_neighbor`` caps the training pairs contributed by each of a user's neighbors, closest first.
    Features are still computed over all edges, for both training and scoring.
    """
    edges = materialize(links(contacts))
    known = contacts.select(PAIR_KEY).toDF(*_SUGGESTION_KEYS)
    score = _fit(edges, known, examples_per_neighbor)
    graph = _CandidateGraph(edges, known)
    by_activity = [desc("links_sent"), desc("candidate_id")]
    ground_truth = (
        future_edges.select("recipient_id", "sender_id", lit(True))
        .toDF(*_SUGGESTION_KEYS, "came_true")
        .distinct()
    )

    suggestions = (
        graph.best(score, by_activity, limit)
        .join(ground_truth, _SUGGESTION_KEYS, "left")
        .fillna(False)
    )
    predictions = suggestions.select(
        "user_id", "rank", "candidate_id", "score", "came_true"
    )
    result = snapshot(predictions, hits=count_if("came_true"))
    baseline = top_per_group(
        graph.strangers(graph.most_active(graph.users, limit)),
        ["user_id"],
        by_activity,
        limit,
    )
    baseline_hits = baseline.join(ground_truth, _SUGGESTION_KEYS).count()
    return publish_evaluation(
        "contact_suggestions",
        result.rows,
        **result.metrics,
        baseline_hits=baseline_hits
    )


def _fit(edges: DataFrame, known: DataFrame, examples_per_neighbor: int) -> Column:
    """Hold out 20% of the edges and train a classifier to distinguish them from other candidate pairs."""
    graph = _CandidateGraph(
        edges.filter(~is_held_out(xxhash64(*PAIR_KEY))),
        known.filter(~is_held_out(xxhash64(*_SUGGESTION_KEYS))),
    )
    examples = graph.described(
        graph.signs(graph.users, examples_per_neighbor), examples_per_neighbor
    )
    labelled = examples.join(
        edges.toDF(*_SUGGESTION_KEYS, "hidden_weight"), _SUGGESTION_KEYS, "left"
    )
    features = {
        "addressed_by_user": log1p("weight_back"),
        "close_to_neighbors": sqrt(col("closeness") / _FIXED_POINT_SCALE),
        "links_sent": log1p("links_sent"),
        "links_received": log1p("links_received"),
    }
    return fit_logistic_regression(
        labelled, features, col("hidden_weight").isNotNull(), increasing=True
    )


class _CandidateGraph:
    """Candidate index: recipient ``users``, ``senders`` ranked by activity and adjacency ``lists`` ranked by closeness."""

    def __init__(self, edges: DataFrame, known: DataFrame):
        self.graph, self.known = edges, known
        self.users = materialize(
            edges.groupBy("user_id").agg(count("*").alias("links_received"))
        )
        by_sender = edges.groupBy(
            *alias_columns(candidate_id="contacted_user_id", ranking=lit(0))
        )
        by_activity = [desc("links_sent"), desc("candidate_id")]
        self.senders = _with_position(
            by_sender.agg(count("*").alias("links_sent")), "ranking", by_activity
        ).drop("ranking")

        self.neighbors = materialize(symmetrize_edges(to_undirected_edges(edges)))
        weighted_degrees = self.neighbors.groupBy("node").agg(
            F.sum("weight").alias("volume")
        )
        closeness = ceil(col("weight") / col("volume") * _FIXED_POINT_SCALE)
        with_degrees = lookup_join(self.neighbors, weighted_degrees, ["node"])
        normalized_edges = with_degrees.select(
            "node", *alias_columns(candidate_id="neighbor", closeness=closeness)
        )
        sender_edges = normalized_edges.join(
            self.senders.drop("position"), "candidate_id"
        )
        self.lists = _with_position(
            sender_edges, "node", [desc("closeness"), *by_activity]
        )

    def best(self, score: Column, tie_breakers: list[Column], limit: int) -> DataFrame:
        """Return each user's top ``limit`` new senders by ``score``."""
        results = []
        users = self.users
        depth = _FIRST_DEPTH
        while True:
            top_candidates = self._best_within(users, depth, score, tie_breakers, limit)
            min_scores = (
                top_candidates.groupBy("user_id")
                .agg(F.min("score").alias("last"))
                .join(users, "user_id")
            )
            below_bound = min_scores.join(self._unseen(depth, limit), "user_id").filter(
                score > col("last")
            )
            pending_users = snapshot(below_bound.select(users.columns))
            results.append(
                top_candidates.join(pending_users.rows, "user_id", "left_anti")
            )
            if not pending_users.count:
                return reduce(DataFrame.unionByName, results)
            users = pending_users.rows
            depth = depth * _DEPTH_GROWTH_FACTOR

    def signs(self, users: DataFrame, depth: int) -> DataFrame:
        """Return feature signals: one row per outgoing edge of a user and per edge in each neighbor's top ``depth``."""
        user_neighbors = self.neighbors.select(
            "node", col("neighbor").alias("user_id")
        ).join(users, "user_id", "left_semi")
        top_edges = self.lists.filter(col("position") <= depth).select(
            "node", "candidate_id", "closeness"
        )
        outgoing = self.graph.select(
            *alias_columns(
                user_id="contacted_user_id",
                candidate_id="user_id",
                weight_back="weight",
            )
        )
        two_hop_pairs = salted_join(user_neighbors, top_edges, ["node"]).drop("node")
        return two_hop_pairs.unionByName(
            outgoing.join(users, "user_id", "left_semi"), allowMissingColumns=True
        )

    def most_active(self, users: DataFrame, min_new_senders: int) -> DataFrame:
        """Pair each user with enough of the most active senders to include ``min_new_senders`` non-contacts."""
        known_pairs = self.known.join(users, "user_id", "left_semi")
        limits = known_pairs.groupBy("user_id").agg(
            (min_new_senders + 1 + count("*")).alias("wanted")
        )
        return join_top_n(
            limits, self.senders.select("candidate_id", "position"), []
        ).select(_SUGGESTION_KEYS)

    def strangers(self, pairs: DataFrame) -> DataFrame:
        """Keep recipient-sender pairs that are neither self-pairs nor known contacts, and add both accounts' degrees."""
        new_pairs = pairs.filter(col("user_id") != col("candidate_id")).join(
            self.known, _SUGGESTION_KEYS, "left_anti"
        )
        return new_pairs.join(self.senders.drop("position"), "candidate_id").join(
            self.users, "user_id"
        )

    def described(self, signals: DataFrame, depth: int) -> DataFrame:
        """Compute exact features for each pair, looking up the edges beyond ``depth`` that ``signals`` omits."""
        sums = (
            or_zero(F.sum(name)).alias(name) for name in ("weight_back", "closeness")
        )
        pairs = materialize(
            self.strangers(signals.groupBy(_SUGGESTION_KEYS).agg(*sums))
        )
        tail = self.lists.filter(col("position") > depth)
        tail_edges = tail.select(
            "node", col("candidate_id").alias("neighbor"), "closeness"
        )
        high_degree_edges = self.neighbors.join(
            self.lists.filter(col("position") == depth + 1), "node", "left_semi"
        )
        # Treat neighbors as hashtags so that common_tags can find common neighbors.
        with_closeness = high_degree_edges.join(
            tail_edges, ["node", "neighbor"], "left"
        )
        as_tags = with_closeness.select(
            *alias_columns(user_id="neighbor", hashtag="node"), "closeness"
        )
        common_neighbors = common_tags(
            pairs.select(_SUGGESTION_KEYS), materialize(as_tags), "closeness"
        )
        tail_sums = common_neighbors.groupBy(_SUGGESTION_KEYS).agg(
            F.sum("second_value").alias("rest")
        )
        return pairs.join(tail_sums, _SUGGESTION_KEYS, "left").withColumn(
            "closeness", col("closeness") + or_zero("rest")
        )

    @materialized
    def _best_within(
        self,
        users: DataFrame,
        depth: int,
        score: Column,
        tie_breakers: list[Column],
        limit: int,
    ) -> DataFrame:
        active_senders = self.most_active(users, _active_depth(depth, limit))
        signals = self.signs(users, depth).unionByName(
            active_senders, allowMissingColumns=True
        )
        scored = self.described(signals, depth).withColumn("score", score)
        top_candidates = top_per_group(
            scored, ["user_id"], [desc("score"), *tie_breakers], limit
        )
        return top_candidates.select(*_SUGGESTION_KEYS, "rank", "score")

    def _unseen(self, depth: int, limit: int) -> DataFrame:
        """Return feature upper bounds for unseen candidates, per user with a neighbor whose list exceeds ``depth``.

        Without such a neighbor, an unseen candidate's only signal is activity, which ``limit`` seen ones match or exceed.
        """
        max_exprs = (F.max(name).alias(name) for name in ("closeness", "links_sent"))
        tail_maxima = (
            self.lists.filter(col("position") > depth).groupBy("node").agg(*max_exprs)
        )
        less_active = self.senders.filter(col("position") > _active_depth(depth, limit))
        activity_bound = least(
            F.max("links_sent"),
            lit(less_active.agg(F.max("links_sent")).first()[0] or 0),
        )
        upper_bounds = alias_columns(
            closeness=F.sum("closeness"), links_sent=activity_bound, weight_back=lit(0)
        )
        return (
            lookup_join(self.neighbors, tail_maxima, ["node"])
            .groupBy(col("neighbor").alias("user_id"))
            .agg(*upper_bounds)
        )


def _active_depth(depth: int, limit: int) -> int:
    return limit * depth // _FIRST_DEPTH


def _with_position(rows: DataFrame, key: str, order: list[Column]) -> DataFrame:
    return materialize(
        number_rows(rows, [key], order, "position", find_hot_keys(rows, [key]))
    )

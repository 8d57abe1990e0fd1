"""Test the network against reference equations and numerical gradients, and the trained model on held-out text."""

import math
import random

import numpy as np
import pytest

from kithrank.llm.language_model import (
    TrainingConfig,
    score_documents,
    train_recurrent_model,
)
from kithrank.llm.recurrent import END_TOKEN, Network, NetworkShape
from tests.llm.brute_force import unigram_scorer
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal

TINY_SHAPE = NetworkShape(classes=3, members=4, embedding=3, hidden=5)


def random_network() -> Network:
    return Network(
        TINY_SHAPE,
        np.random.default_rng(1).normal(0, 0.7, len(Network(TINY_SHAPE).parameters)),
    )


def reference_log_likelihood(network: Network, symbols) -> float:
    """Compute the log-likelihood one symbol at a time from the GRU and class-factored softmax equations."""
    state = np.zeros(TINY_SHAPE.hidden)
    previous = END_TOKEN
    total = 0.0
    for symbol in symbols:
        state = state * (previous != END_TOKEN)
        input_proj = np.split(
            network.from_input @ network.embedding[previous] + network.gate_bias[:, 0],
            3,
        )
        hidden_proj = np.split(network.from_state @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(symbol, TINY_SHAPE.members)
        for weights, target in (
            (network.to_class, class_id),
            (network.to_member[class_id].T, member_id),
        ):
            scores = np.exp(weights @ np.append(state, 1))
            total += math.log(scores[target] / scores.sum())
        previous = symbol
    return total


def test_hidden_state_carries_across_windows():
    network = random_network()
    rng = np.random.default_rng(2)
    docs = [
        np.append(rng.integers(1, TINY_SHAPE.symbols, length), END_TOKEN)
        for length in (5, 0, 9000, 40, 700, 40)
    ]
    actual = network.log_likelihoods(
        np.concatenate(docs), np.array(list(map(len, docs)))
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network, doc) for doc in docs]
    )


def test_large_logits_do_not_overflow():
    network = random_network()
    doc = np.array([3, 7, END_TOKEN])
    expected = reference_log_likelihood(network, doc)
    network.to_class[:, -1] += 1000
    assert network.log_likelihoods(doc, np.array([3])) == pytest.approx([expected])


def test_backpropagation_matches_numerical_gradient():
    network = random_network()
    targets = np.array([[3, 7, END_TOKEN, 11, 5, 2], [9, 9, 4, 1, END_TOKEN, 6]]).T
    inputs = np.vstack([[END_TOKEN, END_TOKEN], targets[:-1]])
    gradient, _ = network.gradient(
        inputs, targets, np.ones(targets.shape), network.empty_state(2)
    )

    def loss(delta):
        return -sum(
            reference_log_likelihood(
                Network(TINY_SHAPE, network.parameters + delta), seq
            )
            for seq in targets.T
        )

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_training_learns_a_dependency_across_several_words(spark):
    def make_tagged_text(seed, tags_match=True):
        rng = random.Random(seed)
        tags = [rng.randrange(4) for _ in range(30)]
        return " ".join(
            f"open{tag} {' '.join(rng.choices('xyz', k=3))} close{(tag + (not tags_match)) % 4}"
            for tag in tags
        )

    training = documents(
        spark, [(doc, make_tagged_text(doc)) for doc in range(2000)]
    ).repartition(2)
    model = train_recurrent_model(
        training, NetworkShape(classes=4, members=8), TrainingConfig(lanes=32)
    )
    held_out = documents(
        spark,
        [
            (doc, make_tagged_text(-1 - doc // 2, tags_match=doc % 2 == 0))
            for doc in range(20)
        ],
    )
    scored = score_documents(held_out, model).orderBy("doc_id").collect()
    for matched, mismatched in zip(scored[::2], scored[1::2]):
        assert matched.score > matched.base_score + 60
        assert matched.score > mismatched.score + 20
        # The score is bounded by the generator's entropy: 30 draws of one of 4 tags and three of 3 filler words.
        assert matched.score < -30 * math.log10(4 * 27) + 3


@pytest.mark.parametrize("broadcast_entries", [10**6, 40])
def test_untrained_model_matches_unigram_reference_on_edge_case_rows(
    spark, broadcast_entries
):
    training = EDGE_CASE_ROWS + [
        (doc, generate_text(doc, 50).title()) for doc in range(20)
    ]
    rows = training + [
        (doc, generate_text(doc, 50, "wv"[doc % 2])) for doc in range(20, 30)
    ]
    model = train_recurrent_model(
        with_clashing_columns(documents(spark, training)),
        TINY_SHAPE,
        TrainingConfig(steps=0),
    )
    scored = score_documents(
        with_clashing_columns(documents(spark, rows)), model, broadcast_entries
    )
    reference = unigram_scorer(row[1] for row in training)
    assert_rows_equal(
        scored.select("doc_id", "n_tokens", "n_known", "base_score"),
        [(row[0], *reference(row[1])) for row in rows],
    )
    assert all(
        row.score == pytest.approx(row.base_score, rel=1e-3) for row in scored.collect()
    )


def test_empty_tables(spark):
    model = train_recurrent_model(documents(spark, []), TINY_SHAPE)
    assert score_documents(documents(spark, []), model).isEmpty()
    row = score_documents(documents(spark, [(1, "never seen")]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert row.score == pytest.approx(-3 * math.log10(TINY_SHAPE.symbols))

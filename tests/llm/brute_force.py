"""Brute-force reference implementations of the corpus operators."""

import math
from collections import Counter, defaultdict
from itertools import combinations

from tests.llm.texts import fold, split


def connected_components(num_nodes: int, has_edge) -> list[int]:
    """Label each node with the smallest node in its connected component."""
    labels = list(range(num_nodes))
    for a, b in combinations(range(num_nodes), 2):
        if labels[a] != labels[b] and has_edge(a, b):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split(fold(text))
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
        }
        if words
        else set()
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        previous, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[-1] + 1, previous[j + 1] + 1, previous[j] + (char_a != char_b))
            )
    return row[-1]


def text_counts(text: str | None) -> tuple:
    """Count words, characters in words, symbols, duplicate lines, and words in repeated 8-grams."""
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def unigram_scorer(training_texts):
    """Return a scorer giving a text's token count, in-vocabulary count and log10 probability with add-0.5 smoothing."""
    counts = Counter(
        token for text in training_texts for token in [*split(fold(text)), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)

    def score(text):
        freqs = [counts[token] for token in [*split(fold(text)), None]]
        return (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((count + 0.5) / total) for count in freqs),
        )

    return score


class KneserNey:
    """Recursive reference Kneser-Ney model for one language. Words outside ``frequent`` share one rare-word class."""

    def __init__(self, texts, order, frequent):
        self.order, self.frequent = order, frequent
        self.rare = Counter(
            word for text in texts for word in split(text) if word not in frequent
        )
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[length - 1] = [
                0,
                *(self.discount(Counter(counts.values()), k) for k in (1, 2, 3)),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def discount(freq_of_freqs, k):
        if not freq_of_freqs[k] or not freq_of_freqs[1] + freq_of_freqs[2]:
            return k / 2
        value = (
            k
            - (k + 1)
            * freq_of_freqs[1]
            / (freq_of_freqs[1] + 2 * freq_of_freqs[2])
            * freq_of_freqs[k + 1]
            / freq_of_freqs[k]
        )
        return value if 0 < value < k else k / 2

    def ngrams(self, text):
        symbols = [word if word in self.frequent else "<rare>" for word in split(text)]
        padded = ["<start>"] * (self.order - 1) + symbols + ["<end>"]
        return [
            tuple(padded[start : start + self.order])
            for start in range(len(symbols) + 1)
        ]

    def probability(self, context, symbol):
        lower_order_prob = (
            self.probability(context[1:], symbol)
            if context
            else 1 / (len(self.frequent) + 2)
        )
        successors = self.followers.get(context)
        discounts = self.discounts[len(context)]
        if not successors:
            return lower_order_prob
        count = successors.get(symbol, 0)
        backoff_mass = sum(discounts[min(freq, 3)] for freq in successors.values())
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(successors.values())

    def perplexity(self, text):
        rare_total = self.rare.total() + 0.5 * (len(self.rare) + 1)
        ngram_probs = [
            self.probability(ngram[:-1], ngram[-1]) for ngram in self.ngrams(text)
        ]
        rare_probs = [
            (self.rare[word] + 0.5) / rare_total
            for word in split(text)
            if word not in self.frequent
        ]
        return math.exp(
            -sum(map(math.log, ngram_probs + rare_probs)) / len(ngram_probs)
        )

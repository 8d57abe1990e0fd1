"""Per-language interpolated modified Kneser-Ney models (Chen and Goodman, 1998), fitted with Spark.

Every word is a distinct symbol, identified by its 64-bit hash, and all n-grams are counted without pruning. Such a
model memorizes its training documents, so it should only score held-out texts.

A sentence-pattern model limits the vocabulary to each language's most frequent words. All other words map to the
``RARE`` symbol in its n-grams and split that symbol's probability according to their exact counts.

The model is stored so that a text's log probability is a plain sum over its words and its n-grams of all orders. An
n-gram's weight is its gain over the backed-off estimate, plus the backoff cost of the word that follows it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    element_at,
    isnull,
    least,
    lit,
    log10,
    shiftleft,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from kithrank.functions.rows import alias_columns
from kithrank.llm.coded_texts import RARE, START, EncodedTexts
from kithrank.llm.corpus import select_keyed_docs
from kithrank.llm.weight_tables import DEFAULT_BROADCAST_ENTRIES, WeightTable
from kithrank.llm.word_batches import (
    BATCH_BYTES,
    END_HASH,
    Words,
    apply_blockwise,
    distinct_hashes,
    map_text_chunks,
    lengths_to_offsets,
    limit_arrow_batch_bytes,
    split_words,
)
from kithrank.operators.skew import salted_lookup, top_per_group
from kithrank.sources.scratch import Snapshot, materialize, materialized, snapshot

PSEUDO_COUNT = 0.5
# Minimum corpus share of a frequent word. Caps frequent words at one million, regardless of the number of languages.
_MIN_SHARE = 1e-6


class TextEncoder(NamedTuple):
    """Encodes texts as model keys. If ``frequent`` word keys are given, all other words map to ``RARE``."""

    frequent: np.ndarray | None
    order: int

    def ngrams(
        self,
        word_keys: np.ndarray,
        in_vocab: np.ndarray,
        lengths: np.ndarray,
        languages: np.ndarray,
    ) -> list:
        """Return the symbols of the highest-order n-gram ending at each token, from last to first."""
        offsets = lengths_to_offsets(lengths)
        symbols = [np.where(in_vocab, word_keys, np.repeat(languages ^ RARE, lengths))]
        symbols[0][offsets[1:] - 1] = languages ^ END_HASH
        for _ in range(1, self.order):
            symbols.append(np.roll(symbols[-1], 1))
            symbols[-1][offsets[:-1]] = languages ^ START
        return symbols

    def is_own(self, word_keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the in-vocabulary words, which have their own symbols."""
        if self.frequent is None:
            return np.ones(len(word_keys), bool)
        return pc.is_in(word_keys, pa.array(self.frequent)).to_numpy(
            zero_copy_only=False
        )

    def count_ngrams(
        self, word_keys: np.ndarray, lengths: np.ndarray, languages: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        symbols = self.ngrams(word_keys, self.is_own(word_keys), lengths, languages)
        indices, codes = distinct_hashes(_ngram_keys(symbols))
        return (
            np.repeat(languages, lengths)[indices],
            *(column[indices] for column in symbols),
            np.bincount(codes),
        )

    def model_keys(
        self, words: Words, languages: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return distinct keys, codes of the keys whose weights sum to each text's log probability, and codes per text."""
        word_keys, lengths = _word_keys(words, languages)
        indices, word_codes = distinct_hashes(word_keys)
        base_keys = word_keys[indices]
        starts = lengths_to_offsets(lengths)[:-1]
        symbols = self.ngrams(
            word_keys, self.is_own(base_keys).take(word_codes), lengths, languages
        )
        # With a full vocabulary, each word starts from the unseen-word weight. Otherwise it adds its share of RARE.
        if self.frequent is None:
            base_keys = np.repeat(_ngram_keys([languages ^ RARE]), lengths)[indices]
        # Prepend a row to each text for the START-only n-grams, which serve only as contexts.
        symbols = [np.insert(column, starts, languages ^ START) for column in symbols]
        indices, ngram_codes = distinct_hashes(_ngram_keys(symbols))
        symbols = [column[indices] for column in symbols]
        keys = np.concatenate(
            [
                base_keys,
                *(_ngram_keys(symbols[:length]) for length in range(1, self.order + 1)),
            ]
        )
        distinct_indices, key_codes = distinct_hashes(keys)
        codes_by_order = key_codes[len(base_keys) :].reshape(self.order, -1)
        codes = np.column_stack([codes_by_order[-1], *codes_by_order]).take(
            ngram_codes, axis=0
        )
        codes[:, 0] = np.insert(
            key_codes.take(word_codes),
            starts,
            codes[lengths_to_offsets(lengths + 1)[:-1], 0],
        )
        return keys[distinct_indices], codes.ravel(), (lengths + 1) * (self.order + 1)


@dataclass(frozen=True)
class KneserNeyModel:
    coder: TextEncoder
    weights: WeightTable


def language_key(lang: Column | str = "lang") -> Column:
    """Hash ``lang``, treating null as a language of its own."""
    return xxhash64(lang, lit("language"))


def word_counts(docs: DataFrame) -> Snapshot:
    """Count occurrences ``n`` per ``language`` and word ``key``, including end tokens, with the total as ``tokens``."""
    with limit_arrow_batch_bytes(docs.sparkSession):
        return snapshot(
            _aggregate_counts(docs, ["key"], _count_words), tokens=F.sum("n")
        )


def fit_kneser_ney(
    docs: DataFrame,
    order: int = 3,
    frequent_words: int | None = None,
    broadcast_entries: int = DEFAULT_BROADCAST_ENTRIES,
    counts: Snapshot | None = None,
    coded: EncodedTexts | None = None,
) -> KneserNeyModel:
    """Fit a model on all of ``docs``. Words keep their case and punctuation, and each text gets an end token.

    The full vocabulary is used unless ``frequent_words`` limits it, which fits a sentence-pattern model. In that case,
    passing the ``word_counts`` of ``docs`` as ``counts`` saves one pass. If ``docs`` are the originals of the encoded
    texts in ``coded``, the n-grams are counted from those.
    """
    if not 2 <= order <= 20:
        raise ValueError("the order must lie between 2 and 20")
    with limit_arrow_batch_bytes(docs.sparkSession):
        if frequent_words is None:
            encoder = TextEncoder(None, order)
            entries = _build_weight_entries(_count_ngrams(docs, coded, encoder), order)
        else:
            words = counts or word_counts(docs)
            is_word = col("key").bitwiseXOR(col("language")) != END_HASH
            candidates = words.rows.filter(
                is_word & (col("n") >= _MIN_SHARE * (words.metrics["tokens"] or 0))
            )
            frequent = materialize(
                top_per_group(
                    candidates, ["language"], [desc("n"), "key"], frequent_words
                )
            )
            encoder = TextEncoder(frequent.toArrow()["key"].to_numpy(), order)
            ranked = words.rows.join(
                broadcast(frequent.select("key", "rank")), "key", "left"
            )
            flagged = ranked.withColumn("is_rare", is_word & isnull("rank"))
            entries = _build_weight_entries(
                _count_ngrams(docs, coded, encoder), order, flagged
            )
            if counts is None:
                words.discard()
    return KneserNeyModel(encoder, WeightTable(entries, broadcast_entries))


def _aggregate_counts(
    docs: DataFrame,
    key_columns: list[str],
    count_fn: Callable[[Words, np.ndarray], tuple],
) -> DataFrame:
    texts = select_keyed_docs(docs, language=language_key()).drop("doc")
    columns = ["language", *key_columns, "n"]

    def count_chunk(chunk: pa.RecordBatch) -> dict:
        return dict(
            zip(
                columns,
                count_fn(split_words(chunk["text"]), chunk["language"].to_numpy()),
            )
        )

    partial_counts = map_text_chunks(
        texts,
        count_chunk,
        ", ".join(f"{name} long" for name in columns),
        BATCH_BYTES // 2,
    )
    return partial_counts.groupBy("language", *key_columns).agg(F.sum("n").alias("n"))


def _count_ngrams(
    docs: DataFrame, coded: EncodedTexts | None, encoder: TextEncoder
) -> DataFrame:
    key_columns = _symbol_columns(encoder.order)
    if coded is None:
        return _aggregate_counts(
            docs,
            key_columns,
            lambda words, langs: encoder.count_ngrams(*_word_keys(words, langs), langs),
        )
    columns = ["language", *key_columns, "n"]
    schema = ", ".join(f"{name} long" for name in columns)
    partial_counts = coded.map_originals(
        lambda *arrays: dict(zip(columns, encoder.count_ngrams(*arrays))), schema
    )
    return partial_counts.groupBy("language", *key_columns).agg(F.sum("n").alias("n"))


def _symbol_columns(length: int) -> list[str]:
    """Return the column names of an n-gram, from its last symbol to its first."""
    return [f"back{lag}" for lag in range(length)]


def _ngram_keys(symbols: Sequence[np.ndarray]) -> np.ndarray:
    """Hash each n-gram by XORing its length with its symbols, each bit-rotated by its position."""
    return apply_blockwise(_rotate_and_xor, *symbols)


def _rotate_and_xor(*symbols: np.ndarray) -> np.ndarray:
    keys = symbols[0].view(np.uint64) ^ np.uint64(len(symbols))
    for shift, column in enumerate(symbols[1:], 1):
        keys ^= column.view(np.uint64) << np.uint64(shift)
        keys ^= column.view(np.uint64) >> np.uint64(64 - shift)
    return keys.view(np.int64)


def _ngram_key(symbols: Sequence[str]) -> Column:
    """Return the column expression equivalent to ``_ngram_keys``."""
    rotated = (
        shiftleft(s, shift).bitwiseOR(shiftrightunsigned(s, -shift % 64))
        for shift, s in enumerate(symbols)
    )
    return reduce(lambda a, b: a.bitwiseXOR(b), rotated).bitwiseXOR(len(symbols))


def _word_keys(words: Words, languages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of each token and the token count of each text."""
    tokens = words.with_ends()
    return tokens.hashes() ^ np.repeat(languages, tokens.lengths), tokens.lengths


def _count_words(
    words: Words, languages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tokens = words.with_ends()
    language, codes, counts = _count_by_language(
        languages, tokens.lengths, tokens.codes.astype(np.int64)
    )
    return language, tokens.spelling_hashes[codes] ^ language, counts


def _count_by_language(
    languages: np.ndarray, lengths: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (language, value) pairs and their counts. Overwrites ``values`` in place."""
    unique_languages, language_codes = np.unique(languages, return_inverse=True)
    values *= len(unique_languages)
    values += np.repeat(language_codes, lengths)
    pairs, counts = np.unique(values, return_counts=True)
    return (
        unique_languages[pairs % len(unique_languages)],
        pairs // len(unique_languages),
        counts,
    )


@materialized
def _build_weight_entries(
    longest: DataFrame, order: int, words: DataFrame | None = None
) -> DataFrame:
    """Compute the log10 ``weight`` and occurrence count ``n`` of each ``key``. ``words`` has the ``is_rare`` flags."""
    n, probability = col("n"), col("probability")

    def to_entries(df: DataFrame, symbols: list[str], factor: Column) -> DataFrame:
        return df.select(
            *alias_columns(key=_ngram_key(symbols), n=n, weight=log10(factor))
        )

    def is_symbol(name: str, symbol: int) -> Column:
        return col(name) == col("language").bitwiseXOR(symbol)

    # Lower orders use continuation counts: the number of distinct symbols that precede the n-gram.
    counts = {order: materialize(longest).withColumn("count", n)}
    for length in range(order - 1, 0, -1):
        lower_order = counts[length + 1].groupBy("language", *_symbol_columns(length))
        counts[length] = materialize(
            lower_order.agg(*alias_columns(n=F.sum(n), count=F.count("*")))
        )

    probs = materialize(_unigram_probabilities(counts[1]))
    is_rare = is_symbol("back0", RARE)
    gains = []
    if words is None:
        unigrams = probs.withColumn("n", when(is_rare, col("tokens")).otherwise(n))
        parts = [
            to_entries(
                unigrams,
                _symbol_columns(1),
                probability / when(is_rare, 1.0).otherwise(col("unseen")),
            )
        ]
    else:
        rare_words = words.filter("is_rare")
        masses = rare_words.groupBy("language").agg(
            (F.sum(n + PSEUDO_COUNT) + PSEUDO_COUNT).alias("rare_mass")
        )
        unseen_share = coalesce(
            when(is_rare, PSEUDO_COUNT / col("rare_mass")), lit(1.0)
        )
        parts = [
            to_entries(
                probs.join(masses, "language", "left"),
                _symbol_columns(1),
                probability * unseen_share,
            )
        ]
        # Non-rare words have zero weight, but without an entry every occurrence would be looked up by a join.
        gain = when(col("is_rare"), log10(1 + n / PSEUDO_COUNT)).otherwise(0.0)
        gains = [words.select("key", n, gain.alias("weight"))]
    for length in range(2, order + 1):
        symbols, contexts = _symbol_columns(length), _context_stats(
            counts[length], length
        )
        lower_order = probs.select(
            "language", *symbols[:-1], probability.alias("shorter")
        )
        backoff_prob = col("backoff") * col("shorter")
        probs = _join_ngram_table(
            _apply_discounts(counts[length], contexts, length),
            lower_order,
            symbols[:-1],
            symbols[-1],
        )
        probs = probs.withColumn("probability", col("own") + backoff_prob)
        probs = materialize(probs) if length < order else probs
        parts += [
            to_entries(contexts, symbols[1:], col("backoff")),
            to_entries(probs, symbols, probability / backoff_prob),
        ]

    # Highest-order n-grams are never contexts, so only the lower orders have two weights to sum.
    *lower_parts, highest_part = parts
    merged = (
        reduce(DataFrame.unionByName, lower_parts)
        .groupBy("key")
        .agg(*alias_columns(n=F.max(n), weight=F.sum("weight")))
    )
    start_entries = to_entries(
        contexts.filter(is_symbol("back1", START)), ["back1"] * order, lit(1.0)
    )
    return reduce(DataFrame.unionByName, [merged, highest_part, start_entries, *gains])


def _join_ngram_table(
    ngrams: DataFrame, table: DataFrame, symbols: list[str], salt_column: str
) -> DataFrame:
    """Join on language and ``symbols``. Keys with at most one symbol are salted, since common words cause skew."""
    join_keys = ["language", *symbols]
    return (
        ngrams.join(table, join_keys)
        if len(symbols) > 1
        else salted_lookup(ngrams, table, join_keys, [salt_column])
    )


def _context_stats(counts: DataFrame, length: int) -> DataFrame:
    """Compute each context's ``total`` count, its language's three ``discounts``, and its ``backoff`` weight."""
    context_keys = ["language", *_symbol_columns(length)[1:]]
    count_of_counts = {k: col(f"having{k}") for k in (1, 2, 3, 4)}
    count_aggs = [
        count_if(col("count") == k).alias(f"having{k}") for k in count_of_counts
    ]
    grouped = counts.groupBy(context_keys)
    contexts = materialize(
        grouped.agg(
            *alias_columns(n=F.sum("n"), total=F.sum("count"), followers=F.count("*")),
            *count_aggs,
        )
    )

    def estimate_discount(k: int) -> Column:
        """Estimate the discount for count ``k``, falling back to ``k / 2`` when the data is too sparse."""
        singleton_share = try_divide(
            F.sum(count_of_counts[1]),
            F.sum(count_of_counts[1] + 2 * count_of_counts[2]),
        )
        value = k - (k + 1) * singleton_share * try_divide(
            F.sum(count_of_counts[k + 1]), F.sum(count_of_counts[k])
        )
        return when((value > 0) & (value < k), value).otherwise(k / 2)

    by_language = contexts.groupBy("language").agg(
        array(*map(estimate_discount, (1, 2, 3))).alias("discounts")
    )
    discounts = col("discounts")
    n3_plus = col("followers") - count_of_counts[1] - count_of_counts[2]
    discounted_mass = (
        discounts[0] * count_of_counts[1]
        + discounts[1] * count_of_counts[2]
        + discounts[2] * n3_plus
    )
    backoff = (discounted_mass / col("total")).alias("backoff")
    return contexts.join(broadcast(by_language), "language").select(
        *context_keys, "n", "total", discounts, backoff
    )


def _apply_discounts(counts: DataFrame, contexts: DataFrame, length: int) -> DataFrame:
    """Return the n-grams with their context's ``backoff`` weight and their discounted probability (``own``)."""
    count = col("count")
    symbols = _symbol_columns(length)
    joined = _join_ngram_table(counts, contexts.drop("n"), symbols[1:], symbols[0])
    discounted_prob = (
        count - element_at("discounts", least(count, lit(3)).cast("int"))
    ) / col("total")
    return joined.select(
        "language", *symbols, "n", "backoff", discounted_prob.alias("own")
    )


def _unigram_probabilities(counts: DataFrame) -> DataFrame:
    """Compute the ``probability`` of each seen symbol and of RARE, seen or not, backing off to a uniform distribution."""
    contexts = materialize(_context_stats(counts, 1))
    rare_symbol = col("language").bitwiseXOR(RARE)
    vocab_sizes = counts.groupBy("language").agg(
        (count_if(col("back0") != rare_symbol) + 1).alias("symbols")
    )
    stat_columns = alias_columns(tokens="n", unseen=col("backoff") / col("symbols"))
    language_stats = contexts.join(vocab_sizes, "language").select(
        "language", *stat_columns
    )
    rare_defaults = contexts.select(
        "language", *alias_columns(back0=rare_symbol, n=lit(0), own=lit(0.0))
    )
    grouped = (
        _apply_discounts(counts, contexts, 1)
        .drop("backoff")
        .unionByName(rare_defaults)
        .groupBy("language", "back0")
    )
    unigrams = grouped.agg(*alias_columns(n=F.sum("n"), own=F.sum("own"))).join(
        broadcast(language_stats), "language"
    )
    return unigrams.withColumn("probability", col("own") + col("unseen"))

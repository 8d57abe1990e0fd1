"""Document scoring with a recurrent language model trained on an entire corpus.

The network predicts symbols. The most frequent words each have a dedicated symbol, and all other words are bucketed
into shared symbols by their first and last byte. Within a shared symbol, a word's probability is proportional to its
exact corpus count, with a pseudo-count of 0.5 added for each word and for unseen words. Every word therefore has its
own probability, and the probabilities sum to 1.

Training is a single epoch split into a few steps. In each step, every task trains a replica of the network on its
partition of that step's documents, and Spark averages the replicas (McDonald, Hall and Mann, 2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, log10, pmod, xxhash64

from kithrank.functions.rows import alias_columns
from kithrank.llm.corpus import select_keyed_docs
from kithrank.llm.recurrent import END_TOKEN, Trainer, Network, NetworkShape
from kithrank.llm.weight_tables import (
    DEFAULT_BROADCAST_ENTRIES,
    WeightTable,
    find_sorted,
)
from kithrank.llm.word_batches import (
    BATCH_BYTES,
    END_HASH,
    Words,
    map_text_chunks,
    lengths_to_offsets,
    pieces,
    limit_arrow_batch_bytes,
    split_words,
)
from kithrank.sources.scratch import materialize, materialized

PSEUDO_COUNT = 0.5
_POOLED_BATCHES = 6


class TrainingConfig(NamedTuple):
    """Training hyperparameters. Each of the ``steps`` uses twice as many documents as the previous one."""

    steps: int = 4
    rate: float = 0.02
    lanes: int = 256
    window: int = 16
    seed: int = 0


class Vocabulary(NamedTuple):
    """Maps sorted word ``hashes`` to dedicated ``symbols``, and other words to ``shared`` buckets from ``first`` on."""

    hashes: np.ndarray
    symbols: np.ndarray
    first: int
    shared: int

    def encode(self, words: Words) -> np.ndarray:
        indices = find_sorted(self.hashes, words.spelling_hashes)
        bucket_symbols = self.first + _word_shape_buckets(words.spellings, self.shared)
        return np.where(indices < 0, bucket_symbols, self.symbols[indices]).astype(
            np.int32
        )[words.codes]


@dataclass(frozen=True)
class RecurrentModel:
    """A trained network, with the ``counts`` of all training words and each symbol's smoothed count (``mass``)."""

    network: Network
    alphabet: Vocabulary
    mass: np.ndarray
    counts: DataFrame
    tokens: int
    distinct_tokens: int


def train_recurrent_model(
    docs: DataFrame,
    shape: NetworkShape = NetworkShape(),
    config: TrainingConfig = TrainingConfig(),
) -> RecurrentModel:
    """Train on every token of ``docs``: the ASCII-lowercased words, plus one end token per text.

    Null texts are treated as empty, and duplicate rows are counted each time. Empty input gives a model with no known
    words. The network depends on the input partitioning, but not on executor assignment or task retries.
    """
    texts = docs.select(
        coalesce("text", lit("")).alias("text"), xxhash64("doc_id").alias("lot")
    )
    num_shared = shape.symbols // 4

    def count_words(piece: pa.RecordBatch) -> dict:
        words = _tokenize(piece)
        buckets = _word_shape_buckets(words.spellings, num_shared)
        return {
            "key": words.spelling_hashes,
            "outline": buckets,
            "n": np.bincount(words.codes),
        }

    with limit_arrow_batch_bytes(docs.sparkSession):
        partial_counts = map_text_chunks(
            texts.select("text"),
            count_words,
            "key long, outline long, n long",
            BATCH_BYTES,
        )
        counts = materialize(
            partial_counts.groupBy("key", "outline").agg(F.sum("n").alias("n"))
        )
        bucket_stats = (
            counts.groupBy("outline")
            .agg(*alias_columns(n=F.sum("n"), words=count("*")))
            .collect()
        )
        vocab, mass = _build_vocabulary(
            counts, bucket_stats, shape.symbols - num_shared, num_shared
        )
        network = Network.from_unigram(shape, mass, config.seed)
        shard = pmod("lot", lit(2**config.steps - 1)) + 1
        for step in range(config.steps):
            step_texts = texts.filter(
                shard.between(2**step, 2 ** (step + 1) - 1)
            ).select("text")
            network = _train_with_model_averaging(
                step_texts, network, vocab, config, config.rate / math.sqrt(step + 1)
            )
    num_tokens = sum(row.n for row in bucket_stats)
    num_distinct = sum(row.words for row in bucket_stats)
    return RecurrentModel(network, vocab, mass, counts, num_tokens, num_distinct)


@materialized
def score_documents(
    docs: DataFrame,
    model: RecurrentModel,
    broadcast_entries: int = DEFAULT_BROADCAST_ENTRIES,
) -> DataFrame:
    """Compute each document's log10 probability under the network (``score``) and a unigram model (``base_score``).

    ``n_tokens`` counts the words plus the end token, and ``n_known`` counts those seen in training. The hidden state
    carries through the whole text, regardless of length. A null or empty text is a single end token. Returns one row
    per input row, including duplicates, and no rows for empty input.
    """
    gain = log10(1 + col("n") / PSEUDO_COUNT)
    table = WeightTable(
        model.counts.select("key", "n", *alias_columns(gain=gain, known=lit(1.0))),
        broadcast_entries,
    )
    head = table.head
    vocab = model.alphabet
    shape = model.network.shape
    parameters = model.network.parameters
    unseen_share = np.log10(PSEUDO_COUNT / model.mass)

    def encode_chunk(piece: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        """Encode a chunk, scoring each word as unseen within its symbol. Adding the word's ``gain`` corrects this."""
        words = _tokenize(piece)
        symbols = vocab.encode(words)
        shares = np.add.reduceat(
            unseen_share[symbols], lengths_to_offsets(words.lengths)[:-1]
        )
        # Copy the document keys so the buffer they share with the texts can be freed.
        columns = {
            "doc": pa.concat_arrays([piece["doc"]]),
            "n_tokens": words.lengths,
            "shares": shares,
        }
        return (
            pa.record_batch(
                columns
                | head.coded_sums(words.spelling_hashes, words.codes, words.lengths)
            ),
            symbols,
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score several chunks together, since a long text takes many time steps even when few lanes are active."""
        network = Network(shape, parameters)
        encoded_chunks = map(encode_chunk, pieces(batches, BATCH_BYTES))
        while pool := list(islice(encoded_chunks, _POOLED_BATCHES)):
            batch, symbols = pa.concat_batches(
                [batch for batch, _ in pool]
            ), np.concatenate([ids for _, ids in pool])
            log_probs = network.log_likelihoods(symbols, batch["n_tokens"].to_numpy())
            yield batch.append_column("of_symbols", pa.array(log_probs / math.log(10)))

    texts = select_keyed_docs(docs)
    schema = f"doc {dict(texts.dtypes)['doc']}, n_tokens long, shares double, {head.schema}, of_symbols double"
    with limit_arrow_batch_bytes(docs.sparkSession):
        scored = table.completed(texts.mapInArrow(score_partition, schema))
    unseen_log_prob = math.log10(
        PSEUDO_COUNT / (model.tokens + PSEUDO_COUNT * (model.distinct_tokens + 1))
    )
    score_columns = alias_columns(
        n_known=col("known").cast("long"),
        base_score=col("n_tokens") * unseen_log_prob + col("gain"),
        score=col("of_symbols") + col("shares") + col("gain"),
    )
    return scored.select("doc.*", "n_tokens", *score_columns)


def _tokenize(piece: pa.RecordBatch) -> Words:
    return split_words(pc.ascii_lower(piece["text"])).with_ends()


def _word_shape_buckets(spellings: pa.Array, num_buckets: int) -> np.ndarray:
    """Hash each word into one of ``num_buckets`` by its first and last byte, which hint at its language and role."""
    lengths = pc.binary_length(spellings).to_numpy()
    offsets = lengths_to_offsets(lengths)
    data = np.append(
        np.frombuffer(spellings.buffers()[2], np.uint8, offsets[-1]), np.uint8(0)
    )
    return np.where(
        lengths > 0,
        (data[offsets[:-1]].astype(np.int64) * 83 + data[offsets[1:] - 1])
        % num_buckets,
        0,
    )


def _build_vocabulary(
    counts: DataFrame, bucket_stats: list, num_dedicated: int, num_shared: int
) -> tuple[Vocabulary, np.ndarray]:
    """Build the vocabulary and symbol masses, by descending frequency so each class holds similarly frequent words."""
    top_words = counts.orderBy(col("key") != END_HASH, desc("n"), "key").head(
        num_dedicated
    )
    mass = np.full(num_dedicated + num_shared, PSEUDO_COUNT)
    for row in bucket_stats:
        mass[num_dedicated + row.outline] += row.n + PSEUDO_COUNT * row.words
    for symbol, row in enumerate(top_words, END_TOKEN):
        mass[symbol] += row.n
        mass[num_dedicated + row.outline] -= row.n + PSEUDO_COUNT
    hashes = np.array([row.key for row in top_words] or [END_HASH], np.int64)
    return (
        Vocabulary(np.sort(hashes), np.argsort(hashes), num_dedicated, num_shared),
        mass,
    )


def _train_with_model_averaging(
    texts: DataFrame,
    network: Network,
    vocab: Vocabulary,
    config: TrainingConfig,
    learning_rate: float,
) -> Network:
    """Train a replica of ``network`` on each partition and average the replicas, weighted by token count."""
    shape = network.shape
    parameters = network.parameters

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(
            Network(shape, parameters.copy()),
            learning_rate,
            config.lanes,
            config.window,
        )
        for words in map(_tokenize, pieces(batches, BATCH_BYTES)):
            trainer.learn(vocab.encode(words))
        if trainer.tokens:
            indices = np.arange(len(parameters), dtype=np.int32)
            token_counts = np.full(len(parameters), trainer.tokens)
            yield pa.record_batch(
                {
                    "place": indices,
                    "value": trainer.network.parameters,
                    "tokens": token_counts,
                }
            )

    replicas = texts.mapInArrow(train_partition, "place int, value float, tokens long")
    weighted_mean = F.sum(col("value").cast("double") * col("tokens")) / F.sum("tokens")
    averaged = (
        replicas.groupBy("place")
        .agg(weighted_mean.cast("float").alias("value"))
        .toArrow()
        .sort_by("place")
    )
    return (
        Network(shape, averaged["value"].to_numpy()) if averaged.num_rows else network
    )

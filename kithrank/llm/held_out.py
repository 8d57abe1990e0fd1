"""Score each fold of a corpus with a Kneser-Ney trigram model of the other fold, without materializing the model.

The model matches ``kneser_ney`` with no vocabulary or n-gram pruning. It has about one entry per token, so as a table
it is many times the size of the corpus. This module shuffles the tokens instead, and each task counts what it needs.

1. Counting: group trigrams by their last word to compute the discounts and each word's continuation count.
2. Scoring: group trigrams by their middle word to compute all other counts, and score them in the same task.

Hot words, which are too frequent for one task, are salted by the preceding word. The counting stage sends each scoring
task the counts that salting prevents it from computing, along with the counts of words that are not broadcast. Both
stages process the words in a few sequential slices, so only some of the trigrams are on disk at any time. Every slice
reads the ``coded_texts``, so the texts are tokenized only once. None of this partitioning affects the scores.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import chain, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, least, lit, nullif, posexplode, when

from kithrank.llm.coded_texts import (
    START,
    TokenBlock,
    EncodedTexts,
    encode_texts,
    read_blocks,
    lookup_token_ids,
)
from kithrank.llm.parcels import (
    PAYLOAD_SCHEMA,
    bucket_of,
    coalesce_chunks,
    iter_payload_chunks,
    read_all_payloads,
    encode_payloads,
    hash_to_range,
)
from kithrank.llm.weight_tables import find_sorted
from kithrank.llm.word_batches import (
    END_HASH,
    HASH_MULTIPLIER,
    apply_blockwise,
    distinct_hashes,
    lengths_to_offsets,
    mix64,
    limit_arrow_batch_bytes,
)
from kithrank.sources.scratch import materialize, materialized

_COUNTING_SLICES, _SCORING_SLICES = 4, 6
# A small corpus uses fewer slices, each with roughly this many buckets.
_MIN_BUCKETS_PER_SLICE = 12
# Number of tokens to buffer before encoding them as shuffle payloads.
_SHUFFLE_CHUNK_TOKENS = 1 << 18
# A task processes its bucket one subpartition at a time, so that the working arrays fit in the CPU cache.
# The bits of a trigram key above these identify its subpartition.
_KEY_BITS = 61
_SUBPARTITIONS = range(-4, 4)
_MIDDLE, _LAST = 1, 2
_TOKENS, _COUNTS, _NAMES, _COSTS = range(4)
# Log probabilities are shuffled as integer multiples of this unit.
_FIXED_POINT_UNIT = 2.0**-36
_TALLY_COLUMNS = ("length", "language", "fold", "word", "count", "n")


class _PartitionLayout(NamedTuple):
    """How tokens are encoded and assigned to buckets.

    The top ``ranked`` words are encoded as their ranks, and the start of a text as its language's entry in ``starts``.
    The first ranks are hot words, and ``parts`` holds the number of salt values for each.
    """

    languages: np.ndarray
    starts: np.ndarray
    ranked: int
    parts: np.ndarray
    buckets: int

    def is_ranked(self, words: np.ndarray) -> np.ndarray:
        return words.view(np.uint64) < self.ranked

    def is_hot(self, words: np.ndarray) -> np.ndarray:
        return words.view(np.uint64) < len(self.parts)

    def bucket(self, words: np.ndarray, prev_words: np.ndarray) -> np.ndarray:
        keys = words.copy()
        hot_idx = np.flatnonzero(self.is_hot(words))
        ranks = words.take(hot_idx)
        keys[hot_idx] = ranks + (
            prev_words.take(hot_idx) % self.parts.take(ranks) << 32
        )
        keys *= HASH_MULTIPLIER
        return hash_to_range(keys, self.buckets)


class _GlobalCounts(NamedTuple):
    """Corpus-wide statistics that no single task can compute. The first axis of each array is the fold."""

    followed: np.ndarray
    hot_contexts: np.ndarray
    by_language: np.ndarray
    discounts: np.ndarray


class _Trigrams(NamedTuple):
    """Distinct trigrams sorted by ``keys``, with their per-fold ``counts``."""

    keys: np.ndarray
    language: np.ndarray
    first: np.ndarray
    middle: np.ndarray
    last: np.ndarray
    counts: np.ndarray

    def by_share(self) -> Iterator["_Trigrams"]:
        starts = self.keys.searchsorted(
            [subpartition << _KEY_BITS for subpartition in _SUBPARTITIONS]
        )
        for start, end in pairwise([*starts, len(self.keys)]):
            yield self._make(column[..., start:end] for column in self)


class _TokenOccurrences(NamedTuple):
    """Text IDs (``numbers``) and offsets (``starts``), with each token's scoring fold and trigram index (``places``)."""

    numbers: np.ndarray
    starts: np.ndarray
    folds: np.ndarray
    places: np.ndarray


@materialized
def held_out_weights(
    texts: DataFrame,
    words: DataFrame,
    broadcast_words: int = 1 << 20,
    bucket_tokens: int = 500_000,
    coded: EncodedTexts | None = None,
) -> DataFrame:
    """Return the log10 probability of each ``content`` as ``held_out``, under a model of the other fold's originals.

    ``texts`` has a unique ``content``, ``text``, ``language``, ``is_original`` and a ``fold`` of 0 or 1. It is read
    once, or not at all if its encoded form is passed as ``coded``. ``words`` holds the ``word_counts`` of the
    originals. The weight is null if the other fold has no training data for the text's language.
    """
    encoded = coded or encode_texts(texts, words, broadcast_words)
    layout = _plan_layout(encoded, words, bucket_tokens)
    num_tasks = max(
        2 * texts.sparkSession.sparkContext.defaultParallelism, layout.buckets // 32
    )
    max_slices = math.ceil(layout.buckets / _MIN_BUCKETS_PER_SLICE)
    counting_slices = min(_COUNTING_SLICES, max_slices)
    scoring_slices = min(_SCORING_SLICES, max_slices)

    def read_tokens(part: int, slices: int, numbered: bool) -> DataFrame:
        return encoded.blocks.rows.coalesce(num_tasks).mapInArrow(
            partial(_partition_tokens, layout, part, slices, numbered), PAYLOAD_SCHEMA
        )

    def apply_per_bucket(
        rows: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        return (
            rows.repartition(num_tasks, "bucket")
            .groupBy("bucket")
            .applyInArrow(lambda table: func(table), schema)
        )

    def count_slice(part: int) -> DataFrame:
        schema = ", ".join(
            [PAYLOAD_SCHEMA, *(f"{name} long" for name in _TALLY_COLUMNS)]
        )
        return materialize(
            apply_per_bucket(
                read_tokens(part, counting_slices, False),
                partial(_count, layout),
                schema,
            )
        )

    def score_slice(part: int) -> DataFrame:
        token_payloads = read_tokens(part, scoring_slices, True)
        count_payloads = counts.filter(col("bucket") % scoring_slices == part).select(
            token_payloads.columns
        )
        costs = apply_per_bucket(
            token_payloads.unionByName(count_payloads),
            partial(_score_bucket, layout, global_counts),
            PAYLOAD_SCHEMA,
        )
        return materialize(
            apply_per_bucket(costs, _sum_text_scores, "content long, weight double")
        )

    with limit_arrow_batch_bytes(texts.sparkSession):
        counts = reduce(DataFrame.unionByName, map(count_slice, range(counting_slices)))
        # Broadcasts do not ship code, so the value must not depend on a class from this package.
        global_counts = texts.sparkSession.sparkContext.broadcast(
            tuple(_compute_global_counts(layout, counts))
        )
        weights = reduce(DataFrame.unionByName, map(score_slice, range(scoring_slices)))
    global_counts.destroy()
    if coded is None:
        encoded.discard()
    return weights.groupBy("content").agg(
        nullif(F.sum("weight"), lit(0.0)).alias("held_out")
    )


def _plan_layout(
    coded: EncodedTexts, words: DataFrame, bucket_tokens: int
) -> _PartitionLayout:
    end_tokens = words.filter(col("key").bitwiseXOR(col("language")) == END_HASH)
    languages = np.sort(end_tokens.select("language").toArrow()["language"].to_numpy())
    start_ids = np.append(lookup_token_ids(coded.vocabulary, languages ^ START), START)
    salt_counts = -(-2 * coded.uses // bucket_tokens)
    num_buckets = max(math.ceil(coded.tokens / bucket_tokens), 1)
    return _PartitionLayout(
        languages, start_ids, len(coded.uses), salt_counts[salt_counts > 1], num_buckets
    )


def _partition_tokens(
    layout: _PartitionLayout,
    part: int,
    slices: int,
    numbered: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield shuffle payloads for one slice, encoding each token as its text ID, a tag, and the trigram ending in it.

    The tag is the language index times 4, plus the fold, plus 2 if the text is excluded from counting. Languages with
    no originals share the last index.
    """
    is_in_slice = np.arange(layout.buckets) % slices == part
    key_position = _MIDDLE if numbered else _LAST
    id_mappings = []

    def extract_trigrams(block: TokenBlock) -> list[np.ndarray]:
        language_idx = find_sorted(layout.languages, block.language) % (
            len(layout.languages) + 1
        )
        words = [block.words]
        offsets = lengths_to_offsets(block.lengths)
        for _ in range(2):
            words.insert(0, np.roll(words[0], 1))
            words[0][offsets[:-1]] = layout.starts[language_idx]
        buckets = apply_blockwise(
            layout.bucket, words[key_position], words[key_position - 1]
        )
        slice_idx = np.flatnonzero(is_in_slice.take(buckets))
        tags = 4 * language_idx + block.fold + 2 * (1 - block.is_original)
        lengths = np.diff(slice_idx.searchsorted(offsets))
        # Sequential IDs compress far better than content keys, and the hashed offset keeps each block's IDs far apart.
        text_ids = (
            (xxhash.xxh3_64_intdigest(block.content.tobytes()) - 2**63)
            + np.arange(len(tags))
        ) * numbered
        if numbered:
            id_mappings.append(np.stack([text_ids, block.content]))
        text_columns = (column.repeat(lengths) for column in (text_ids, tags))
        return [
            buckets.take(slice_idx),
            *text_columns,
            *(word.take(slice_idx) for word in words),
        ]

    def flush_id_mappings() -> Iterator[pa.RecordBatch]:
        if id_mappings:
            columns = np.hstack(id_mappings)
            id_mappings.clear()
            yield encode_payloads(_NAMES, _text_bucket(layout, columns[0]), columns)

    for buckets, *columns in coalesce_chunks(
        map(extract_trigrams, read_blocks(batches)), _SHUFFLE_CHUNK_TOKENS
    ):
        yield encode_payloads(_TOKENS, buckets, columns)
        yield from flush_id_mappings()
    yield from flush_id_mappings()


def _text_bucket(layout: _PartitionLayout, text_ids: np.ndarray) -> np.ndarray:
    """Return the bucket in which each text's costs are summed."""
    return bucket_of(text_ids >> 10, math.ceil(layout.buckets / 8))


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    keys = mix64(left ^ START).view(np.int64)
    keys += right
    keys *= HASH_MULTIPLIER
    return keys


def _collect_trigrams(rows: pa.Table) -> _Trigrams:
    """Return a bucket's trigrams, subpartitioned by last word."""
    return _count_trigrams(rows, _LAST)[0]


def _count_trigrams(
    rows: pa.Table, key_position: int
) -> tuple[_Trigrams, Iterator[_TokenOccurrences]]:
    """Count a bucket's trigrams chunk by chunk, so that a heavily duplicated passage uses the memory of one copy.

    Token occurrences for the last chunk, usually the only one, are reused from counting. Earlier chunks are read again.
    """
    tables = [list(np.empty((7, 0), np.int64)) for _ in _SUBPARTITIONS]
    last_occurrences = []
    num_chunks = 0
    for chunk in iter_payload_chunks(rows, _TOKENS):
        last_occurrences = [
            _TokenOccurrences(
                *_extract_text_metadata(chunk),
                _merge_subpartitions(tables, chunk, key_position),
            )
        ]
        num_chunks = num_chunks + 1
    columns = [np.concatenate([table.pop(0) for table in tables]) for _ in range(5)]
    trigrams = _Trigrams(
        *columns,
        np.concatenate([table[fold] for fold in (0, 1) for table in tables]).reshape(
            2, -1
        ),
    )

    def lookup_occurrences(chunk: list[np.ndarray]) -> _TokenOccurrences:
        metadata = _extract_text_metadata(chunk)
        keys = _trigram_keys(chunk, key_position)
        chunk.clear()
        return _TokenOccurrences(*metadata, find_sorted(sorted_keys, keys))

    sorted_keys = trigrams.keys
    return trigrams, chain(
        map(
            lookup_occurrences,
            islice(
                iter_payload_chunks(rows, _TOKENS), num_chunks - len(last_occurrences)
            ),
        ),
        last_occurrences,
    )


def _extract_text_metadata(
    tokens: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    text_ids, tags = tokens[:2]
    starts = np.flatnonzero(np.append(True, text_ids[1:] != text_ids[:-1]))
    return text_ids[starts], starts, ~tags.astype(np.int8) & 1


def _trigram_keys(tokens: list[np.ndarray], key_position: int) -> np.ndarray:
    """Hash each trigram, storing the subpartition of the word at ``key_position`` in the high bits."""

    def compute_keys(*words: np.ndarray) -> np.ndarray:
        hashes = _pair_keys(_pair_keys(*words[:2]), words[2])
        return (
            hashes & (1 << _KEY_BITS) - 1
            | _subpartition_of(words[key_position]) << _KEY_BITS
        )

    return apply_blockwise(compute_keys, *tokens[2:])


def _merge_subpartitions(
    tables: list[list[np.ndarray]], tokens: list[np.ndarray], key_position: int
) -> np.ndarray:
    """Drain ``tokens`` into their subpartition tables and return their indices in the concatenation of those tables."""
    tokens[0] = _trigram_keys(tokens, key_position)
    subpartitions = (tokens[0] >> _KEY_BITS).astype(np.int8)
    token_indices = [
        np.flatnonzero(subpartitions == subpartition) for subpartition in _SUBPARTITIONS
    ]
    columns = [list(map(tokens.pop(0).take, token_indices)) for _ in range(len(tokens))]
    max_rows = len(subpartitions) + sum(len(table[0]) for table in tables)
    trigram_idx = np.empty(len(subpartitions), np.min_scalar_type(max_rows))
    offset = 0
    for table in tables:
        keys, tags, *words = (column.pop(0) for column in columns)
        local_idx = _merge_trigrams(
            table, [keys, tags >> 2, *words, *(tags & 3 == fold for fold in (0, 1))]
        )
        trigram_idx[token_indices.pop(0)] = offset + local_idx
        offset += len(table[0])
    return trigram_idx


def _merge_trigrams(table: list[np.ndarray], columns: list[np.ndarray]) -> np.ndarray:
    """Merge trigrams into ``table`` in place and return their row indices."""
    num_existing = len(table[0])
    columns = list(map(np.append, table, columns)) if num_existing else columns
    unique_idx, inverse = distinct_hashes(columns[0])
    table[:5] = (column.take(unique_idx) for column in columns[:5])
    table[5:] = (
        np.bincount(inverse, column).astype(np.int64) for column in columns[5:]
    )
    return inverse[num_existing:]


def _continuation_counts(
    suffix_ids: np.ndarray, counts: np.ndarray, size: int
) -> np.ndarray:
    """Count, per fold, the distinct higher-order n-grams that end in each lower-order n-gram."""
    return np.stack(
        [
            np.bincount(suffix_ids.compress(fold_counts > 0), minlength=size)
            for fold_counts in counts
        ]
    )


def _count(layout: _PartitionLayout, rows: pa.Table) -> pa.Table:
    """Return payloads of the counts that scoring tasks cannot compute locally, plus count-of-counts tallies.

    A tally records that ``n`` n-grams of a given ``length`` have a given ``count``. Bigrams that start with a hot word
    are also tallied under that ``word``. Length 0 holds the unigrams of ranked words, whose counts may need to be
    summed across buckets.
    """
    results = (
        _count_subpartition(layout, subpartition)
        for subpartition in _collect_trigrams(rows).by_share()
    )
    tallies, buckets, *columns = map(np.hstack, zip(*results))
    # Cluster bigrams by middle word for better compression.
    order = np.argsort(columns[4] * HASH_MULTIPLIER + columns[5])
    payloads = encode_payloads(
        _COUNTS, buckets[order], [column[order] for column in columns]
    )
    return pa.concat_tables(
        [pa.table(payloads), pa.table(dict(zip(_TALLY_COLUMNS, tallies)))],
        promote_options="default",
    )


def _subpartition_of(words: np.ndarray) -> np.ndarray:
    """Hash each word to a subpartition, independently of its bucket."""
    return mix64(words ^ START).view(np.int64) >> _KEY_BITS


def _count_subpartition(
    layout: _PartitionLayout, trigrams: _Trigrams
) -> list[np.ndarray]:
    """Return the tallies of a last-word subpartition, and the target buckets and columns of the counts to send."""
    bigram_idx, bigram_ids = distinct_hashes(_pair_keys(trigrams.middle, trigrams.last))
    unique_idx, unigram_ids = distinct_hashes(
        trigrams.last[bigram_idx] * HASH_MULTIPLIER
    )
    unigram_idx = bigram_idx[unique_idx]
    bigram_counts = _continuation_counts(bigram_ids, trigrams.counts, len(bigram_idx))
    unigram_counts = _continuation_counts(unigram_ids, bigram_counts, len(unigram_idx))

    remote_idx = np.flatnonzero(
        layout.is_hot(trigrams.middle) | ~layout.is_ranked(trigrams.last)
    )
    buckets = layout.bucket(trigrams.middle[remote_idx], trigrams.first[remote_idx])
    dedup_idx, _ = distinct_hashes(
        (bigram_ids[remote_idx] * layout.buckets + buckets) * HASH_MULTIPLIER
    )
    send_idx = remote_idx[dedup_idx]
    send_bigram_ids = bigram_ids[remote_idx[dedup_idx]]
    unranked_counts = unigram_counts[
        :, unigram_ids[send_bigram_ids]
    ] * ~layout.is_ranked(trigrams.last[send_idx])
    columns = [
        *unranked_counts,
        *bigram_counts[:, send_bigram_ids],
        trigrams.middle[send_idx],
        trigrams.last[send_idx],
    ]

    def tally(
        length: int,
        indices: np.ndarray,
        counts: np.ndarray,
        words: np.ndarray | None = None,
    ) -> Iterator[np.ndarray]:
        group_keys = trigrams.language[indices] + (
            0 if words is None else (words[indices] + 1) * num_languages
        )
        for fold, fold_counts in enumerate(counts):
            radix = fold_counts.max(initial=0) + 1
            keys, n = np.unique(
                (group_keys * radix + fold_counts).compress(fold_counts > 0),
                return_counts=True,
            )
            word, language = np.divmod(keys // radix, num_languages)
            yield np.stack(
                np.broadcast_arrays(length, language, fold, word - 1, keys % radix, n)
            )

    num_languages = len(layout.languages) + 1
    is_ranked = layout.is_ranked(trigrams.last[unigram_idx])
    is_hot = layout.is_hot(trigrams.middle[bigram_idx])
    tallies = np.hstack(
        [
            *tally(3, np.arange(len(trigrams.keys)), trigrams.counts),
            *tally(2, bigram_idx, bigram_counts),
            *tally(2, bigram_idx[is_hot], bigram_counts[:, is_hot], trigrams.middle),
            *tally(1, unigram_idx[~is_ranked], unigram_counts[:, ~is_ranked]),
            *tally(
                0, unigram_idx[is_ranked], unigram_counts[:, is_ranked], trigrams.last
            ),
        ]
    )
    return [tallies, buckets[dedup_idx], *columns]


def _compute_global_counts(
    layout: _PartitionLayout, tallies: DataFrame
) -> _GlobalCounts:
    """Aggregate the tallies into corpus-wide counts and discounts.

    A context's statistics are its total count, then the number of its n-grams with a count of 1, 2, 3, 4 and 5 or more.
    """
    length, fold, count, n = map(col, ("length", "fold", "count", "n"))
    fold_sums = (
        F.sum(when(fold == fold_id, count).otherwise(0)).alias(f"fold{fold_id}")
        for fold_id in (0, 1)
    )
    ranked_counts = materialize(
        tallies.filter(length == 0).groupBy("language", "word").agg(*fold_sums)
    )
    unigram_counts = np.zeros((2, layout.ranked + 1), np.int64)
    ranked_table = ranked_counts.drop("language").toArrow()
    unigram_counts[:, ranked_table["word"].to_numpy()] = (
        ranked_table["fold0"].to_numpy(),
        ranked_table["fold1"].to_numpy(),
    )

    by_fold = ranked_counts.select(
        "language", posexplode(array("fold0", "fold1")).alias("fold", "count")
    )
    unigrams = by_fold.filter(count > 0).withColumns(
        {"length": lit(1), "word": lit(-1), "n": lit(1)}
    )
    all_tallies = (
        tallies.filter(length > 0).select(*_TALLY_COLUMNS).unionByName(unigrams)
    )
    summary = all_tallies.groupBy(*_TALLY_COLUMNS[:4], least(count, lit(5))).agg(
        F.sum(n), F.sum(count * n)
    )
    hot_contexts = np.zeros((2, len(layout.parts), 6))
    by_language = np.zeros((2, 4, len(layout.languages) + 1, 6))
    for (
        order,
        language,
        fold_id,
        word,
        frequency,
        num_ngrams,
        total,
    ) in summary.collect():
        stats = (
            by_language[fold_id, order, language]
            if word < 0
            else hot_contexts[fold_id, word]
        )
        stats[[0, frequency]] += total, num_ngrams

    count_of_counts = by_language[..., 1:5]
    frequency = np.arange(1, 4)
    with np.errstate(divide="ignore", invalid="ignore"):
        singleton_ratio = count_of_counts[..., :1] / (
            count_of_counts[..., :1] + 2 * count_of_counts[..., 1:2]
        )
        estimates = frequency - (frequency + 1) * singleton_ratio * (
            count_of_counts[..., 1:] / count_of_counts[..., :-1]
        )
    discounts = np.where(
        (estimates > 0) & (estimates < frequency), estimates, frequency / 2
    )
    return _GlobalCounts(
        unigram_counts.astype(np.min_scalar_type(unigram_counts.max())),
        hot_contexts,
        by_language,
        discounts,
    )


def _score_bucket(
    layout: _PartitionLayout, shared: Broadcast, rows: pa.Table
) -> pa.Table:
    """Sum the costs of a bucket's tokens per text. Text ID mappings pass through unchanged."""
    trigrams, occurrences = _count_trigrams(rows, _MIDDLE)
    costs = _trigram_costs(
        layout,
        _GlobalCounts(*shared.value),
        trigrams,
        read_all_payloads(rows, _COUNTS, 6),
    )
    del trigrams

    def sum_by_text(chunk: _TokenOccurrences) -> pa.Table:
        sums = np.add.reduceat(costs[chunk.folds, chunk.places], chunk.starts)
        return pa.table(
            encode_payloads(
                _COSTS, _text_bucket(layout, chunk.numbers), [chunk.numbers, sums]
            )
        )

    id_mappings = rows.filter(pc.equal(rows["kind"], _NAMES))
    return pa.concat_tables(
        [id_mappings, *map(sum_by_text, occurrences)], promote_options="default"
    )


def _trigram_costs(
    layout: _PartitionLayout,
    global_counts: _GlobalCounts,
    trigrams: _Trigrams,
    remote_counts: np.ndarray,
) -> np.ndarray:
    """Overwrite the trigram counts with per-fold costs (fixed-point negative log10 probabilities) and return them.

    Trigrams with the same middle word depend on no others, so each subpartition is scored independently.
    """
    remote_subpartitions = _subpartition_of(remote_counts[4]).astype(np.int8)
    for subpartition, subset in zip(_SUBPARTITIONS, trigrams.by_share()):
        probabilities = _trigram_probabilities(
            layout,
            global_counts,
            subset,
            remote_counts.compress(remote_subpartitions == subpartition, axis=1),
        )
        subset.counts[:] = np.rint(
            np.log(probabilities) * (-1 / math.log(10) / _FIXED_POINT_UNIT)
        )
    return trigrams.counts


def _trigram_probabilities(
    layout: _PartitionLayout,
    global_counts: _GlobalCounts,
    trigrams: _Trigrams,
    remote_counts: np.ndarray,
) -> np.ndarray:
    """Return the per-fold probability of each trigram's last word, or 1 if the fold has no data for its language."""
    bigram_keys = _pair_keys(trigrams.middle, trigrams.last)
    bigram_idx, bigram_ids = distinct_hashes(bigram_keys)
    language = trigrams.language[bigram_idx]
    middle = trigrams.middle[bigram_idx]
    last = trigrams.last[bigram_idx]
    _, trigram_context_ids = distinct_hashes(
        _pair_keys(trigrams.first, trigrams.middle)
    )
    context_idx, bigram_context_ids = distinct_hashes(middle * HASH_MULTIPLIER)
    bigram_counts = _continuation_counts(bigram_ids, trigrams.counts, len(bigram_idx))
    unigram_counts = global_counts.followed.take(
        np.where(layout.is_ranked(last), last, -1), axis=1
    ).astype(np.int64)
    remote_idx = find_sorted(bigram_keys[bigram_idx], _pair_keys(*remote_counts[4:]))
    hot_idx = np.flatnonzero(layout.is_hot(middle[context_idx]))
    for fold in (0, 1):
        unigram_counts[fold][remote_idx] += remote_counts[fold]
        bigram_counts[fold][remote_idx] = remote_counts[2 + fold]

    def compute_backoff_mass(stats: np.ndarray, discounts: np.ndarray) -> np.ndarray:
        return (stats[:, 1:] * discounts[:, [0, 1, 2, 2, 2]]).sum(axis=1)

    def lookup_discount(
        counts: np.ndarray, languages: np.ndarray, discounts: np.ndarray
    ) -> np.ndarray:
        return np.pad(discounts, ((0, 0), (1, 0))).take(
            4 * languages + np.minimum(counts, 3)
        )

    def interpolate(
        discounted: np.ndarray,
        backoff_mass: np.ndarray,
        total: np.ndarray,
        lower_order: np.ndarray,
    ) -> np.ndarray:
        return np.divide(
            discounted + backoff_mass * lower_order,
            total,
            out=lower_order,
            where=total > 0,
        )

    def compute_fold_probabilities(fold: int) -> np.ndarray:
        discounts, stats, counts = (
            global_counts.discounts[fold],
            global_counts.by_language[fold, 1],
            unigram_counts[fold],
        )
        discounted = counts - lookup_discount(counts, language, discounts[1])
        uniform = 1 / (stats[:, 1:].sum(axis=1) + 1)
        lower_order = interpolate(
            discounted,
            compute_backoff_mass(stats, discounts[1])[language],
            stats[language, 0],
            uniform[language],
        )

        counts, stats = (
            bigram_counts[fold],
            global_counts.hot_contexts[fold, middle[context_idx[hot_idx]]],
        )
        discount = lookup_discount(counts, language, discounts[2])
        backoff_mass, total = (
            np.bincount(bigram_context_ids, values) for values in (discount, counts)
        )
        backoff_mass[hot_idx], total[hot_idx] = (
            compute_backoff_mass(stats, discounts[2][language[context_idx[hot_idx]]]),
            stats[:, 0],
        )
        lower_order = interpolate(
            counts - discount,
            backoff_mass[bigram_context_ids],
            total[bigram_context_ids],
            lower_order,
        )

        counts = trigrams.counts[fold]
        discount = lookup_discount(counts, trigrams.language, discounts[3])
        backoff_mass, total = (
            np.bincount(trigram_context_ids, values)[trigram_context_ids]
            for values in (discount, counts)
        )
        return interpolate(
            counts - discount, backoff_mass, total, lower_order[bigram_ids]
        )

    return np.stack([compute_fold_probabilities(0), compute_fold_probabilities(1)])


def _sum_text_scores(rows: pa.Table) -> pa.Table:
    id_mappings = read_all_payloads(rows, _NAMES, 2)
    text_ids, contents = id_mappings[:, np.argsort(id_mappings[0])]
    weights = np.zeros(len(text_ids))
    for chunk_text_ids, costs in iter_payload_chunks(rows, _COSTS):
        weights -= (
            np.bincount(find_sorted(text_ids, chunk_text_ids), costs, len(text_ids))
            * _FIXED_POINT_UNIT
        )
    return pa.table({"content": contents, "weight": weights})

"""Texts encoded as token IDs, for jobs that scan them many times.

The most frequent words are broadcast and encoded by rank. Other words keep their hash keys, so they stay distinct.
Reading token IDs is much cheaper than reading and tokenizing the raw text.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, pmod

from kithrank.llm.parcels import coalesce_chunks, unwrapped, serialize_int_table
from kithrank.llm.weight_tables import find_sorted
from kithrank.llm.word_batches import (
    BATCH_BYTES,
    END_HASH,
    lengths_to_offsets,
    pieces,
    mix64,
    limit_arrow_batch_bytes,
    split_words,
)
from kithrank.sources.scratch import Snapshot, snapshot

START, RARE = mix64(np.arange(1, 3)).view(np.int64).tolist()

# Sized so that a block's working arrays fit in the CPU cache.
_BLOCK_TOKENS = 1 << 16
_CHUNK_TOKENS = 1 << 19


class TokenBlock(NamedTuple):
    """A block of complete texts. ``words`` holds their concatenated token IDs, with an end token after each text."""

    content: np.ndarray
    language: np.ndarray
    fold: np.ndarray
    is_original: np.ndarray
    lengths: np.ndarray
    words: np.ndarray


@dataclass(frozen=True)
class EncodedTexts:
    """A table of token ``blocks``, a ``vocabulary`` of sorted keys and their ranks, and counts by rank (``uses``)."""

    blocks: Snapshot
    vocabulary: Broadcast
    uses: np.ndarray
    tokens: int

    def map_originals(
        self, work: Callable[[np.ndarray, np.ndarray, np.ndarray], dict], schema: str
    ) -> DataFrame:
        """Apply ``work`` to batches of original texts, mapping their word keys, lengths and languages to columns."""
        return self.blocks.rows.mapInArrow(
            partial(_map_originals, self.vocabulary, work), schema
        )

    def discard(self) -> None:
        self.blocks.discard()
        self.vocabulary.destroy()


def encode_texts(
    texts: DataFrame, word_counts: DataFrame, max_vocab_size: int = 1 << 20
) -> EncodedTexts:
    """Encode each ``text`` in a single pass, keeping its ``content``, ``language``, ``fold`` and ``is_original``.

    ``word_counts`` must be computed from the original texts.
    """
    language = col("language")
    end_counts = word_counts.filter(col("key").bitwiseXOR(language) == END_HASH)
    token_counts = word_counts.unionByName(
        end_counts.withColumn("key", language.bitwiseXOR(START))
    )
    # Subdivide frequency buckets by hash, so that a small histogram gives a cutoff close to the size limit.
    bucket = floor(4 * log2("n")) * 16 + pmod("key", lit(16))
    histogram = sorted(
        token_counts.groupBy(bucket).agg(F.count("*"), F.sum("n")).collect(),
        reverse=True,
    )
    cumulative_sizes = np.cumsum([count for _, count, _ in histogram])
    cutoff = next(
        (
            row[0]
            for row, size in zip(histogram, cumulative_sizes)
            if size > max_vocab_size
        ),
        -1,
    )
    frequent = (
        token_counts.filter(bucket > cutoff)
        .select("key", "n")
        .toArrow()
        .sort_by([("n", "descending"), ("key", "ascending")])
    )
    keys = frequent["key"].to_numpy()
    ranks = np.argsort(keys).astype(np.int32)
    vocabulary = texts.sparkSession.sparkContext.broadcast((keys[ranks], ranks))
    with limit_arrow_batch_bytes(texts.sparkSession):
        blocks = snapshot(
            texts.mapInArrow(
                partial(_encode_batches, vocabulary), "texts binary, words binary"
            )
        )
    return EncodedTexts(
        blocks,
        vocabulary,
        frequent["n"].to_numpy(),
        sum(num_tokens for _, _, num_tokens in histogram),
    )


def lookup_token_ids(vocabulary: Broadcast, keys: np.ndarray) -> np.ndarray:
    """Replace keys with their ranks, leaving out-of-vocabulary keys unchanged. Modifies ``keys`` in place."""
    vocab_keys, ranks = vocabulary.value
    indices = find_sorted(vocab_keys, keys)
    keys[indices >= 0] = ranks[indices[indices >= 0]]
    return keys


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenBlock]:
    for batch in batches:
        for metadata, token_ids in zip(batch["texts"], batch["words"]):
            yield TokenBlock(
                *unwrapped(metadata.as_buffer()), *unwrapped(token_ids.as_buffer())
            )


def _encode_batches(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def encode_blocks(texts: pa.RecordBatch, language: int) -> Iterator[dict]:
        tokens = split_words(texts["text"]).with_ends()
        token_ids = lookup_token_ids(
            vocabulary, tokens.spelling_hashes ^ language
        ).take(tokens.codes)
        columns = [
            *(
                texts[name].to_numpy(zero_copy_only=False)
                for name in TokenBlock._fields[:4]
            ),
            tokens.lengths,
        ]
        offsets = lengths_to_offsets(tokens.lengths)
        _, block_starts = np.unique(offsets[:-1] // _BLOCK_TOKENS, True)
        for start, end in pairwise([*block_starts, len(texts)]):
            metadata = serialize_int_table(
                np.stack([column[start:end] for column in columns], dtype="<i8")
            )
            yield {
                "texts": metadata,
                "words": serialize_int_table(
                    token_ids[None, offsets[start] : offsets[end]]
                ),
            }

    for batch in pieces(batches, BATCH_BYTES // 2):
        batch = batch.sort_by("language")
        runs = zip(*np.unique(batch["language"].to_numpy(), True, return_counts=True))
        rows = [
            row
            for language, offset, size in runs
            for row in encode_blocks(batch.slice(offset, size), language)
        ]
        yield pa.RecordBatch.from_pylist(rows)


def _map_originals(
    vocabulary: Broadcast, work: Callable[..., dict], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocab_keys, ranks = vocabulary.value
    keys_by_rank = np.zeros(len(vocab_keys) + 1, np.int64)
    keys_by_rank[ranks] = vocab_keys

    def decode_originals(block: TokenBlock) -> list[np.ndarray]:
        is_original = block.is_original > 0
        token_ids = block.words[is_original.repeat(block.lengths)]
        keys = np.where(
            token_ids.view(np.uint64) < len(vocab_keys),
            keys_by_rank.take(token_ids, mode="clip"),
            token_ids,
        )
        return [keys, block.lengths[is_original], block.language[is_original]]

    for columns in coalesce_chunks(
        map(decode_originals, read_blocks(batches)), _CHUNK_TOKENS
    ):
        yield pa.record_batch(work(*columns))

"""Vectorized word tokenization and hashing inside Spark tasks.

Words and n-grams are represented by 64-bit hashes, so any given pair collides with probability 1 in 2 ** 64.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from kithrank.llm.word_hashes import read_uint64_le, word_hashes
from kithrank.session import temporary_settings

CHUNK_BYTES = 2 << 20
BATCH_BYTES = 8 << 20
END_HASH = int(np.uint64(xxhash.xxh3_64_intdigest(b"")).view(np.int64))
# Multiplying by this odd constant is collision-free and spreads values across the high bits.
HASH_MULTIPLIER = 0x9E3779B9_6A09E667 - 2**64
_MAX_KEY_BYTES = 16
_CACHE_BLOCK_SIZE = 1 << 14

# Pickle the code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


class Words(NamedTuple):
    """The concatenated words of a batch, dictionary-encoded as ``codes`` into ``spellings`` and their hashes."""

    spellings: pa.Array
    spelling_hashes: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    def hashes(self) -> np.ndarray:
        return self.spelling_hashes.take(self.codes)

    def with_ends(self) -> "Words":
        """Return a copy with an empty word appended to each text as an end marker."""
        spellings = pa.concat_arrays(
            [self.spellings, pa.array([""], self.spellings.type)]
        )
        codes = np.insert(self.codes, np.cumsum(self.lengths), len(self.spellings))
        return self._make(
            (
                spellings,
                np.append(self.spelling_hashes, END_HASH),
                codes,
                self.lengths + 1,
            )
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    # Arrow's default pool retains freed memory. Use the system pool so that NumPy can reuse it.
    pool = pa.system_memory_pool()
    spans, content, boundaries, lengths = _split_words_and_gaps(texts, pool)
    starts, ends = boundaries[::2], boundaries[1::2]
    fingerprints = apply_blockwise(partial(_word_fingerprints, content), starts, ends)
    unique_idx, codes = distinct_hashes(fingerprints)
    starts = starts[unique_idx]
    ends = ends[unique_idx]
    hashes = fingerprints[unique_idx]
    short_idx = np.flatnonzero(ends - starts <= _MAX_KEY_BYTES)
    hashes[short_idx] = apply_blockwise(
        partial(word_hashes, content), starts[short_idx], ends[short_idx]
    )
    return Words(
        pc.take(spans, 2 * unique_idx, memory_pool=pool), hashes, codes, lengths
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the same ``hashes`` and ``lengths`` as ``split_words``, without the cost of deduplicating words."""
    _, content, boundaries, lengths = _split_words_and_gaps(
        texts, pa.system_memory_pool()
    )
    return (
        apply_blockwise(
            partial(word_hashes, content), boundaries[::2], boundaries[1::2]
        ),
        lengths,
    )


def apply_blockwise(
    func: Callable[..., np.ndarray], *columns: np.ndarray
) -> np.ndarray:
    """Evaluate ``func(*columns)`` in blocks whose intermediates fit in the CPU cache. ``func`` must be elementwise."""
    first_block = func(*(column[:_CACHE_BLOCK_SIZE] for column in columns))
    result = np.empty(len(columns[0]), first_block.dtype)
    result[:_CACHE_BLOCK_SIZE] = first_block
    for start in range(_CACHE_BLOCK_SIZE, len(result), _CACHE_BLOCK_SIZE):
        block = slice(start, start + _CACHE_BLOCK_SIZE)
        result[block] = func(*(column[block] for column in columns))
    return result


def _split_words_and_gaps(
    texts: pa.Array, pool: pa.MemoryPool
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return alternating word and whitespace strings, their byte buffer and boundaries, and each text's word count."""
    padded = pc.binary_replace_slice(texts, 0, 0, " ", memory_pool=pool)
    offsets = lengths_to_offsets(pc.binary_length(padded).fill_null(0).to_numpy())
    content = np.append(
        np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1]),
        np.full(8, 0x20, np.uint8),
    )
    boundaries = np.flatnonzero(
        np.diff((content == 0x20) | (content - np.uint8(0x09) <= 0x0D - 0x09))
    )
    boundaries += 1
    offsets_buffer = pa.py_buffer(boundaries if len(boundaries) else offsets)
    spans = pa.LargeStringArray.from_buffers(
        len(boundaries[1:]), offsets_buffer, pa.py_buffer(content)
    )
    return (
        spans,
        content,
        boundaries,
        np.diff(np.searchsorted(boundaries, offsets, "right")) // 2,
    )


def _word_fingerprints(
    content: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a cheap hash of each word's length and bytes, read as two uint64s. Longer words fall back to XXH3."""

    def hash_prefix(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return mix64(
            read_uint64_le(content, starts) << (64 - 8 * sizes).clip(0).view(np.uint64)
        ).view(np.int64)

    sizes = ends - starts
    fingerprints = hash_prefix(starts, sizes)
    suffix_idx = np.flatnonzero(sizes > 8)
    fingerprints[suffix_idx] += (
        hash_prefix(starts[suffix_idx] + 8, sizes[suffix_idx] - 8) * HASH_MULTIPLIER
    )
    fingerprints += sizes
    long_idx = np.flatnonzero(sizes > _MAX_KEY_BYTES)
    if len(long_idx):
        fingerprints[long_idx] = word_hashes(content, starts[long_idx], ends[long_idx])
    return fingerprints


def approx_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return indices that sort hashes by their high bits. Packing indices into the low bits avoids an ``argsort``."""
    mask = (1 << len(hashes).bit_length()) - 1
    order = hashes.view(np.int64) & ~mask
    order |= np.arange(len(hashes))
    order.sort()
    order &= mask
    return order


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct signed hash, in ascending hash order, and the inverse indices."""
    order = approx_argsort(hashes)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order.take(np.argsort(sorted_hashes, kind="stable"))
        sorted_hashes = hashes.take(order)
    is_new = np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])[: len(hashes)]
    # Scatter writes are much faster with a narrow dtype, since more values fit in the CPU cache.
    ranks = np.empty(len(hashes), np.min_scalar_type(len(hashes)))
    ranks[order] = np.cumsum(is_new, dtype=ranks.dtype)
    return order.compress(is_new), np.subtract(ranks, 1, out=sorted_hashes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with these lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sum(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each segment of integers or booleans. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values.view(np.int64)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on all input bits."""
    mixed = values.view(np.uint64).copy()
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` words beginning at each of ``starts``."""

    def combine(*words: np.ndarray) -> np.ndarray:
        combined = np.zeros(len(words[0]), np.int64)
        for word in words:
            combined *= 0x2545F4914F6CDD1D
            combined += word
        return mix64(combined)

    num_windows = max(len(hashes) - width + 1, 0)
    return apply_blockwise(
        combine, *(hashes[offset : offset + num_windows] for offset in range(width))
    )[starts]


def pieces(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``chunk_bytes`` of ``text`` to bound task memory. Texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        num_chunks = max(round(sizes.sum() / chunk_bytes), 1)
        _, starts, counts = np.unique(
            lengths_to_offsets(sizes)[:-1] * num_chunks // sizes.sum(),
            True,
            return_counts=True,
        )
        yield from map(batch.slice, starts, counts)


def map_text_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df`` and return the resulting columns. ``text`` must not be null."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(func(chunk)) for chunk in pieces(batches, chunk_bytes))

    return df.mapInArrow(process_batches, schema)


def compute_text_metrics(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns computed by ``func``, which must each have one value per row."""
    passthrough_fields = [(name, dtype) for name, dtype in df.dtypes if name != "text"]
    output_schema = ", ".join([*map(" ".join, passthrough_fields), schema])

    def process_chunk(chunk: pa.RecordBatch) -> dict:
        return {name: chunk[name] for name, _ in passthrough_fields} | func(chunk)

    return map_text_chunks(df, process_chunk, output_schema, chunk_bytes)


def limit_arrow_batch_bytes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the Arrow batches sent to Python by byte size, rather than only the default 10,000 rows."""
    return temporary_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES}
    )

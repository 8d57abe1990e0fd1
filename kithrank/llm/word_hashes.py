"""Vectorized XXH3 hashing of words. Calling ``xxhash`` once per word is slower than tokenization itself."""

import numpy as np
import xxhash

# Derived from the XXH3 default secret, for 4-8 byte inputs and for the first and last 8 bytes of 9-16 byte inputs.
_SHORT_KEY = 0xC73AB174C5ECD5A2
_FIRST_KEY = 0x6782737BEA4239B9
_LAST_KEY = 0xAF56BC3B0996523A
# The corresponding constant for 1-3 byte inputs.
_TINY_INPUT_SECRET = 0x87275A9B
_LOW_32_MASK = 0xFFFFFFFF


def read_uint64_le(content: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at each byte offset in ``starts``."""
    return np.ndarray(len(content) - 7, "<u8", content, strides=(1,))[starts]


def word_hashes(
    content: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute ``xxh3_64`` of each byte range in ``content``, which needs 8 bytes of padding after the last range."""
    sizes = (ends - starts).view(np.uint64)
    hashes = np.empty(len(starts), np.uint64)
    buffer = content.data
    for hash_func, min_size, max_size in ((_tiny_hashes, 1, 3), (_short_hashes, 4, 8)):
        idx = np.flatnonzero((sizes >= min_size) & (sizes <= max_size))
        hashes[idx] = hash_func(read_uint64_le(content, starts[idx]), sizes[idx])
    idx = np.flatnonzero((sizes > 8) & (sizes <= 16))
    hashes[idx] = _medium_hashes(
        read_uint64_le(content, starts[idx]),
        read_uint64_le(content, ends[idx] - 8),
        sizes[idx],
    )
    fallback_idx = np.flatnonzero((sizes == 0) | (sizes > 16))
    words = map(
        buffer.__getitem__,
        map(slice, starts[fallback_idx].tolist(), ends[fallback_idx].tolist()),
    )
    hashes[fallback_idx] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(fallback_idx)
    )
    return hashes.view(np.int64)


def _tiny_hashes(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    middle, last = (first >> 8 * offset & 0xFF for offset in (sizes >> 1, sizes - 1))
    mixed = (
        (middle << 24 | (first & 0xFF) << 16 | sizes << 8 | last) ^ _TINY_INPUT_SECRET
    ) * 0xC2B2AE3D27D4EB4F
    mixed = (mixed ^ mixed >> 29) * 0x165667B19E3779F9
    return mixed ^ mixed >> 32


def _short_hashes(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    mixed = (first << 32 | first >> 8 * (sizes - 4) & _LOW_32_MASK) ^ _SHORT_KEY
    mixed = (
        mixed ^ (mixed << 49 | mixed >> 15) ^ (mixed << 24 | mixed >> 40)
    ) * 0x9FB21C651E98DF25
    mixed = (mixed ^ ((mixed >> 35) + sizes)) * 0x9FB21C651E98DF25
    return mixed ^ mixed >> 28


def _medium_hashes(
    first: np.ndarray, last: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    first, last = first ^ _FIRST_KEY, last ^ _LAST_KEY
    middle = (first >> 32) * (last & _LOW_32_MASK) + (
        (first & _LOW_32_MASK) * (last & _LOW_32_MASK) >> 32
    )
    carry = ((first & _LOW_32_MASK) * (last >> 32) + (middle & _LOW_32_MASK)) >> 32
    high_product = (first >> 32) * (last >> 32) + (middle >> 32) + carry
    mixed = sizes + first.byteswap() + last + (first * last ^ high_product)
    mixed = (mixed ^ mixed >> 37) * 0x165667919E3779F9
    return mixed ^ mixed >> 32

"""Pack large numbers of small integers into a few compressed rows to reduce shuffle size.

A Spark row with a few numbers takes over twenty bytes in a shuffle. A payload holds one batch's data for one bucket in
a columnar layout split into byte planes, which compresses to roughly the entropy of the values.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kithrank.llm.word_batches import mix64

PAYLOAD_SCHEMA = "bucket int, kind int, parcel binary"
_NARROW_BYTES = 3
_HEADER_BYTES = 12
_CHUNK_ROWS = 1 << 20


def bucket_of(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    return hash_to_range(mix64(keys), num_buckets)


def hash_to_range(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each hash to ``[0, num_buckets)`` using its high bits."""
    bucket_ids = hashes.view(np.uint64) >> np.uint64(32)
    bucket_ids *= np.uint64(num_buckets)
    bucket_ids >>= np.uint64(32)
    return bucket_ids.astype(np.min_scalar_type(num_buckets))


def encode_payloads(
    kind: int, bucket_ids: np.ndarray, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Encode one ``PAYLOAD_SCHEMA`` row per bucket, preserving row order and delta-encoding the first column."""
    order = np.argsort(bucket_ids, kind="stable")
    counts = np.bincount(bucket_ids)
    payloads = []
    nonempty_buckets = np.flatnonzero(counts)
    ends = np.cumsum(counts)
    table = np.empty((len(columns), len(order)), "<i8")
    for index, column in enumerate(columns):
        table[index] = column.take(order)
    for start, end in zip(
        (ends - counts)[nonempty_buckets].tolist(), ends[nonempty_buckets].tolist()
    ):
        values = table[:, start:end]
        values[0, 1:] = np.diff(values[0])
        payloads.append(serialize_int_table(values))
    return pa.record_batch(
        {
            "bucket": nonempty_buckets.astype(np.int32),
            "kind": np.full(len(nonempty_buckets), kind, np.int32),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def coalesce_chunks(
    tables: Iterable[Sequence[np.ndarray]], rows: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate small tables into chunks of about ``rows`` rows, whose columns can be freed independently."""
    buffer, buffered_rows = [], 0

    def flush() -> list[np.ndarray]:
        columns = list(map(np.concatenate, zip(*buffer)))
        buffer.clear()
        return columns

    for table in tables:
        buffer.append(table)
        buffered_rows += len(table[0])
        if buffered_rows >= rows:
            buffered_rows = 0
            yield flush()
    if buffered_rows:
        yield flush()


def iter_payload_chunks(rows: pa.Table, kind: int) -> Iterator[list[np.ndarray]]:
    """Iterate over the decoded payloads of the given ``kind`` in chunks of bounded size."""
    payloads = rows["parcel"]

    def decode_payload(index: int) -> np.ndarray:
        values = unwrapped(payloads[index].as_buffer())
        np.cumsum(values[0], out=values[0])
        return values

    return coalesce_chunks(
        map(decode_payload, np.flatnonzero(pc.equal(rows["kind"], kind)).tolist()),
        _CHUNK_ROWS,
    )


def read_all_payloads(rows: pa.Table, kind: int, columns: int) -> np.ndarray:
    return np.hstack(
        [np.empty((columns, 0), np.int64), *iter_payload_chunks(rows, kind)]
    )


def serialize_int_table(values: np.ndarray) -> bytes:
    """Serialize an integer table as its shape, a wide-value bitmap, all low bytes, and the wide values' high bytes."""
    flat = values.ravel()
    is_wide = flat.view("<u8") >= 1 << 8 * _NARROW_BYTES
    narrow = flat.astype(np.uint32)
    low_bytes = ((narrow >> 8 * byte).astype(np.uint8) for byte in range(_NARROW_BYTES))
    high_bytes = flat.compress(is_wide).view(np.uint8).reshape(-1, 8)[:, _NARROW_BYTES:]
    # Compress each byte plane separately so the entropy coding fits its distribution.
    codec = pa.Codec("zstd", 1)
    planes = (np.packbits(is_wide), *low_bytes, high_bytes.T.ravel())
    frames = (codec.compress(plane, asbytes=True) for plane in planes)
    return b"".join(
        [np.array([*values.shape, len(high_bytes)], "<u4").tobytes(), *frames]
    )


def unwrapped(body: pa.Buffer) -> np.ndarray:
    """Deserialize a table written by ``serialize_int_table``."""
    num_columns, num_rows, num_wide = np.frombuffer(body, "<u4", 3).tolist()
    size = num_columns * num_rows
    offsets = list(
        accumulate(
            [0, -(-size // 8), _NARROW_BYTES * size, (8 - _NARROW_BYTES) * num_wide]
        )
    )
    planes = np.frombuffer(
        pa.Codec("zstd").decompress(body[_HEADER_BYTES:], offsets[-1], asbytes=True),
        np.uint8,
    )
    wide_bitmap, low_bytes, high_bytes = (
        planes[start:end] for start, end in pairwise(offsets)
    )
    values = _combine_byte_planes(
        low_bytes.reshape(_NARROW_BYTES, size), np.uint32
    ).astype(np.int64)
    wide_indices = np.flatnonzero(np.unpackbits(wide_bitmap).view(bool))
    values[wide_indices] |= (
        _combine_byte_planes(high_bytes.reshape(8 - _NARROW_BYTES, num_wide), np.int64)
        << 8 * _NARROW_BYTES
    )
    return values.reshape(num_columns, num_rows)


def _combine_byte_planes(planes: np.ndarray, kind: type) -> np.ndarray:
    """Reassemble integers of dtype ``kind`` from byte planes in little-endian order."""
    values = planes[-1].astype(kind)
    for plane in planes[-2::-1]:
        values <<= 8
        values |= plane
    return values

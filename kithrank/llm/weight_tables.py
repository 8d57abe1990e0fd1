"""Sum a model's weights over the keys of each document, for a model of any size.

The most frequent keys, up to a fixed limit, are broadcast as sorted hash arrays and looked up by binary search. Tasks
emit the keys they cannot find, which are then joined to the rest of the model. The sums are therefore exact regardless
of the cutoff, and the join avoids skew because all hot keys are in the broadcast.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    struct,
)

from kithrank.llm.word_batches import to_list_array, lengths_to_offsets, approx_argsort
from kithrank.sources.scratch import materialize

DEFAULT_BROADCAST_ENTRIES = 2_000_000


class SortedHashArrays(NamedTuple):
    """The broadcast part of a model: sorted keys and a parallel weight array for each of ``names``."""

    arrays: Broadcast
    names: list[str]
    is_complete: bool

    @property
    def schema(self) -> str:
        return ", ".join(
            [*(f"{name} double" for name in self.names), "missed array<bigint>"]
        )

    def coded_sums(
        self, unique_keys: np.ndarray, codes: np.ndarray, lengths: np.ndarray
    ) -> dict:
        """Return the weight sums and ``missed`` keys per segment of ``unique_keys[codes]``. No segment may be empty."""
        sorted_keys, weights = self.arrays.value
        indices = find_sorted(sorted_keys, unique_keys)
        offsets = lengths_to_offsets(lengths)
        sums = {
            name: np.add.reduceat(weights[name][indices].take(codes), offsets[:-1])
            for name in self.names
        }
        missed = np.flatnonzero(((indices < 0) & (not self.is_complete)).take(codes))
        return sums | {
            "missed": to_list_array(
                unique_keys[codes[missed]], np.diff(missed.searchsorted(offsets))
            )
        }


def find_sorted(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's index in ``sorted_keys``, or -1 if absent. Searching in key order improves cache locality."""
    indices = np.full(len(keys), -1)
    if len(sorted_keys):
        order = approx_argsort(keys)
        lookup_keys = keys.take(order)
        candidates = np.searchsorted(sorted_keys, lookup_keys).clip(
            max=len(sorted_keys) - 1
        )
        indices[order] = np.where(
            sorted_keys.take(candidates) == lookup_keys, candidates, -1
        )
    return indices


class WeightTable:
    """A model backed by a materialized table of unique ``key``, frequency ``n`` and weights (0 for unknown keys)."""

    def __init__(
        self, entries: DataFrame, broadcast_entries: int = DEFAULT_BROADCAST_ENTRIES
    ):
        names = [name for name in entries.columns if name not in ("key", "n")]
        # Four buckets per doubling of a 64-bit count limit the histogram to 256 rows.
        bucket = floor(4 * log2(col("n") + 1))
        histogram = sorted(entries.groupBy(bucket).count().collect(), reverse=True)
        cumulative_counts = np.cumsum([count for _, count in histogram])
        cutoff = next(
            (
                value
                for (value, _), size in zip(histogram, cumulative_counts)
                if size > broadcast_entries
            ),
            -1,
        )

        arrays = entries.sparkSession.sparkContext.broadcast(
            _build_sorted_arrays(entries.filter(bucket > cutoff), names)
        )
        pa.default_memory_pool().release_unused()
        self.head = SortedHashArrays(arrays, names, is_complete=cutoff < 0)
        self._tail = entries.filter(bucket <= cutoff).drop("n")

    def completed(self, partial_sums: DataFrame) -> DataFrame:
        """Add the weights of the missed keys to the partial sums from ``head.coded_sums``."""
        names = self.head.names
        df = materialize(partial_sums.withColumn("_row", monotonically_increasing_id()))
        matched = df.select("_row", explode("missed").alias("key")).join(
            self._tail, "key"
        )
        tail_sums = matched.groupBy("_row").agg(
            struct(*(F.sum(name).alias(name) for name in names)).alias("_rest")
        )
        totals = {
            name: col(name) + coalesce(col("_rest")[name], lit(0.0)) for name in names
        }
        return (
            df.drop("missed")
            .join(tail_sums, "_row", "left")
            .withColumns(totals)
            .drop("_row", "_rest")
        )


def _build_sorted_arrays(
    entries: DataFrame, names: list[str]
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Collect keys and weights sorted by key. Each weight array ends in a 0 sentinel for missing keys (index -1)."""
    table = entries.select("key", *names).toArrow()
    keys = table["key"].to_numpy()
    order = np.argsort(keys)
    return keys[order], {
        name: np.append(table[name].to_numpy()[order], 0.0) for name in names
    }

"""Detect benchmark passages in training text using spaced seeds (Ma, Tromp and Li, 2002).

A mask selects some of the words in a short span, and the hash of those words is a seed. A substitution changes only
the seeds that include that word, so with suitable masks every overlap has at least one matching seed. Documents and
benchmark items are joined on their seeds, and each candidate match is then verified word by word.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kithrank.functions.rows import optimization_barrier, alias_columns
from kithrank.llm.corpus import select_keyed_docs, document_key, normalized_words
from kithrank.operators.sieve import sieved
from kithrank.operators.skew import salted_lookup
from kithrank.sources.scratch import materialize, materialized


@dataclass(frozen=True)
class SeedDesign:
    """Spaced seed settings. An overlap is ``window`` consecutive words with at most ``substitutions`` mismatches.

    In a mask, 1 includes a word and 0 ignores it. Masks that could miss an overlap raise ``ValueError``.

    An item shorter than a window is allowed proportionally fewer substitutions, rounded down. For k substitutions, it
    is seeded with k + 1 segments, so at least one segment matches exactly.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110011", "11010111")

    def __post_init__(self) -> None:
        if len(set(map(len, self.masks))) != 1:
            raise ValueError("masks must be of one length")
        shifts = range(self.slack + 1)
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.places
            for shift in shifts
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap in which the words {changed} differ"
                )

    @property
    def places(self) -> list[list[int]]:
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def span(self) -> int:
        return len(self.masks[0])

    @property
    def slack(self) -> int:
        """The maximum offset of a seed from the start of its window."""
        return self.window - self.span

    def allowed(self, length: Column) -> Column:
        """Return the maximum number of substitutions for an overlap of ``length`` words."""
        return floor(length * self.substitutions / self.window).cast("int")

    def seeds(self, words: Column, start: Column, widths: Sequence[int] = ()) -> Column:
        """Generate one seed row per mask and per segment width in ``widths``, starting at index ``start`` of ``words``."""
        masked_words = (
            [get(words, start + offset) for offset in offsets]
            for offsets in self.places
        )
        spaced_seeds = (
            xxhash64(lit(mask_idx), *selected)
            for mask_idx, selected in enumerate(masked_words)
        )
        return explode(
            array(
                *spaced_seeds, *(_segment_seed(words, start, width) for width in widths)
            )
        )


@materialized
def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, design: SeedDesign = SeedDesign()
) -> DataFrame:
    """Every window of a document that matches one of a benchmark item, ignoring case and punctuation.

    A row gives the window's ``first_word`` and exclusive ``end_word`` in the document, the ``item_id`` that it is
    closest to (the smallest, in a tie) and its ``substitutions``. An item shorter than a window must occur whole, with
    at most its share of the substitutions. Only one without words matches nothing. Repeated rows count once.
    """
    item_seeds = materialize(_item_seeds(benchmark, design))
    doc_seeds = materialize(_bloom_filter_candidates(docs, item_seeds, design))
    candidates = salted_lookup(doc_seeds, item_seeds, ["seed"], ["doc", "position"])

    first_word = col("position") - col("shift")
    length = size("window")
    mismatches = [
        (lit(offset) < length)
        & ~get("context", first_word - col("context_start") + offset).eqNullSafe(
            get("window", offset)
        )
        for offset in range(design.window)
    ]
    substitutions = sum(mismatch.cast("int") for mismatch in mismatches)
    in_bounds = (first_word >= 0) & (
        first_word + length <= col("context_start") + size("context")
    )
    verified = candidates.filter(in_bounds & (substitutions <= design.allowed(length)))

    windows = verified.groupBy(
        "doc", *alias_columns(first_word=first_word, end_word=first_word + length)
    )
    best_matches = windows.agg(
        F.min(struct(substitutions.alias("substitutions"), "item_id")).alias("best")
    )
    return best_matches.select(
        "doc.*", "first_word", "end_word", "best.item_id", "best.substitutions"
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, design: SeedDesign = SeedDesign()
) -> DataFrame:
    """Return the ``contaminated`` flag, ``n_overlap_words`` and matching ``item_ids`` for each row of ``docs``.

    Texts are never truncated. Null or empty texts are uncontaminated, as are all texts if the benchmark is empty.
    Items with a null ID count as contamination but are not listed. Duplicate rows are kept; empty input returns no rows.
    """
    overlaps = find_overlaps(docs, benchmark, design).withColumn(
        "doc", struct("doc_id", "text_hash")
    )
    preceding = (
        Window.partitionBy("doc")
        .orderBy("first_word", "end_word")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_word_count = greatest(
        col("end_word") - greatest("first_word", F.max("end_word").over(preceding)),
        lit(0),
    )
    per_doc = overlaps.withColumn("fresh", new_word_count).groupBy("doc")
    overlap_stats = per_doc.agg(
        *alias_columns(words=F.sum("fresh"), items=sort_array(collect_set("item_id")))
    )
    report_cols = alias_columns(
        contaminated=isnotnull("words"),
        n_overlap_words=coalesce("words", lit(0)),
        item_ids=coalesce("items", array()),
    )
    return (
        docs.select(document_key().alias("doc"))
        .join(overlap_stats, "doc", "left")
        .select("doc.*", *report_cols)
    )


def _explode_window_starts(words: Column, length: int) -> Column:
    return explode(when(size(words) >= length, sequence(lit(0), size(words) - length)))


def _item_seeds(benchmark: DataFrame, design: SeedDesign) -> DataFrame:
    """Return every ``seed`` of each distinct ``window``, with its offset (``shift``) and, for segments, its ``width``."""
    words, window = col("words"), col("window")
    items = benchmark.select(
        "item_id", optimization_barrier(normalized_words(col("text"))).alias("words")
    )
    last_start = greatest(size(words) - design.window, lit(0))
    with_starts = items.withColumn("start", explode(sequence(lit(0), last_start)))
    by_window = with_starts.groupBy(
        F.slice(words, col("start") + 1, design.window).alias("window")
    )
    windows = by_window.agg(F.min("item_id").alias("item_id"))
    max_substitutions = design.allowed(size(window))
    with_shifts = windows.filter(size(window) == design.window).withColumn(
        "shift", _explode_window_starts(window, design.span)
    )
    spaced_seeds = with_shifts.withColumn("seed", design.seeds(window, col("shift")))

    width = col("width")
    short_windows = windows.filter(size(window).between(1, design.window - 1))
    with_widths = short_windows.withColumn(
        "width", floor(size(window) / (max_substitutions + 1)).cast("int")
    )
    segments = with_widths.withColumn(
        "shift", explode(sequence(lit(0), max_substitutions * width, width))
    )
    segment_seeds = segments.withColumn(
        "seed", _segment_seed(window, col("shift"), width)
    )
    return spaced_seeds.unionByName(segment_seeds, allowMissingColumns=True)


def _segment_seed(words: Column, start: Column, width: Column | int) -> Column:
    return xxhash64(F.slice(words, start + 1, width))


def _bloom_filter_candidates(
    docs: DataFrame, item_seeds: DataFrame, design: SeedDesign
) -> DataFrame:
    """Return document seeds that pass the benchmark's Bloom filter, with their context words. Only these are shuffled."""
    words = col("words")
    position = col("position")
    tokenized = select_keyed_docs(docs).select(
        "doc", optimization_barrier(normalized_words(col("text"))).alias("words")
    )
    widths = sorted(
        width for (width,) in item_seeds.select("width").dropna().distinct().collect()
    )
    with_positions = tokenized.withColumn(
        "position", _explode_window_starts(words, min([design.span, *widths]))
    )
    candidates = sieved(
        with_positions.withColumn("seed", design.seeds(words, position, widths)),
        item_seeds,
        "seed",
    )
    start = greatest(position - (design.window - 1 if widths else design.slack), lit(0))
    context_cols = alias_columns(
        context_start=start,
        context=F.slice(words, start + 1, position - start + design.window),
    )
    return candidates.select("doc", position, "seed", *context_cols)

"""Filter documents by count-based heuristics and by perplexity under a per-language n-gram model.

Very high perplexity indicates garbled text. Very low perplexity indicates filler, such as repetitive tables and lists.

Two models are used. The full model has n-grams over all words and detects unlikely word combinations. The pattern model
only captures how frequent words and punctuation are arranged among other words, so it detects tables regardless of
their contents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log1p,
    median,
    percentile,
    pmod,
    size,
    split,
    sqrt,
    xxhash64,
)

from kithrank.functions.rows import optimization_barrier, let, alias_columns
from kithrank.llm.coded_texts import encode_texts
from kithrank.llm.copy_groups import content_key, copy_groups
from kithrank.llm.corpus import WORD_PATTERN, select_keyed_docs, exclude_documents
from kithrank.llm.held_out import held_out_weights
from kithrank.llm.kneser_ney import (
    KneserNeyModel,
    fit_kneser_ney,
    language_key,
    word_counts,
)
from kithrank.llm.word_batches import (
    Words,
    compute_text_metrics,
    lengths_to_offsets,
    concat_ranges,
    limit_arrow_batch_bytes,
    split_words,
    segment_sum,
    window_hashes,
)
from kithrank.operators.sieve import split_by_bloom_filter
from kithrank.operators.skew import salted_lookup
from kithrank.sources.scratch import materialize, materialized, snapshot

SYMBOL_PATTERN = "[#*$%&|<>]"
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_PATTERN_VOCAB_SIZE = 253


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    A document needs at least ``min_words`` words, of which at most ``max_repeat_percent`` percent may fall in repeated
    windows of ``repeat_window`` words. Its log perplexity must lie within its language's Tukey fences: the quartiles
    extended by ``lower_fence`` and ``upper_fence`` times the interquartile range (IQR), which is floored at
    ``min_spread``. Languages with fewer than ``min_documents`` original texts have no perplexity bounds.

    Passages shared by ``copies`` distinct texts get low perplexity under the pattern model, which reflects duplication
    rather than quality. The lower bound is therefore reduced by the fraction of the document made up of such passages.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    lower_fence: float = 3.0
    upper_fence: float = 3.0
    min_documents: int = 10
    copies: int = 5
    min_spread: float = 0.02


@materialized
def judge_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNeyModel | None = None,
) -> DataFrame:
    """Return each document's ``COUNT_COLUMNS``, ``perplexity``, perplexity bounds and ``kept`` flag.

    ``base_failed`` flags documents that fail a count-based rule. Bounds are computed from the remaining documents. If
    no ``model`` is given, one is fitted to ``docs``. Both steps count a text and its exact and near duplicates once.
    Perplexity is noisier for short texts, so below the language's median length the fences widen by the square root of
    the ratio of median to actual length. Bounds are inclusive.

    The fitted model has two folds, and each text is scored by the fold that excludes it and its duplicates. Perplexity
    is null if that fold has no data for the language. The pattern model's bounds also apply and are reported on the
    full model's perplexity scale. The lower bound comes from the pattern model only, because the full model memorizes
    quoted passages. A supplied ``model`` replaces both.

    Null or empty texts have no words and fail, and long texts are not truncated. A null ``lang`` is treated as a
    separate language. Returns one row per input row, including duplicates, and no rows for empty input.
    """
    groups = copy_groups(docs, rules.copies)
    if model is None:
        groups, model = _fit_quality_models(docs, groups)
    n_words = col("n_words")
    log_ppl = col("surprise")
    pattern_log_ppl = col("pattern_surprise")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    score_cols = {
        "base_failed": (n_words < rules.min_words) | is_repetitive,
        "surprise": -col("held_out" if "held_out" in groups.columns else "weight")
        / (n_words + 1),
        "pattern_surprise": -col("weight") / (n_words + 1),
    }
    metrics = materialize(_compute_quality_metrics(docs, model, rules.repeat_window))
    scored = materialize(
        salted_lookup(metrics, groups, ["content"], ["doc"]).withColumns(score_cols)
    )
    with_quartiles = salted_lookup(
        scored, _quartiles(scored, rules.min_documents), ["language"], ["doc"], "left"
    )

    def compute_bounds(quartiles_col: str) -> tuple[Column, Column]:
        q1 = col(quartiles_col)[0]
        q3 = col(quartiles_col)[1]
        iqr = greatest(q3 - q1, lit(rules.min_spread))
        scaled_iqr = iqr * sqrt(greatest(col("usual_words") / (n_words + 1), lit(1.0)))
        return (q1 - rules.lower_fence * scaled_iqr) * (
            1 - col("copied")
        ), q3 + rules.upper_fence * scaled_iqr

    (pattern_lower, pattern_upper), (_, full_upper) = compute_bounds(
        "pattern_quartiles"
    ), compute_bounds("quartiles")
    in_bounds = F.round(pattern_log_ppl, 3).between(pattern_lower, pattern_upper) & (
        F.round(log_ppl, 3) <= full_upper
    )
    is_kept = ~col("base_failed") & coalesce(in_bounds, lit(True))
    offset = log_ppl - pattern_log_ppl
    min_log_ppl = pattern_lower + offset
    max_log_ppl = least(pattern_upper + offset, full_upper)
    perplexity_cols = alias_columns(
        perplexity=10**log_ppl,
        min_perplexity=10**min_log_ppl,
        max_perplexity=10**max_log_ppl,
    )
    return with_quartiles.select(
        "doc.*",
        "lang",
        *COUNT_COLUMNS,
        "base_failed",
        is_kept.alias("kept"),
        *perplexity_cols,
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``judge_quality``, preserving all columns."""
    return exclude_documents(
        docs, judge_quality(docs, rules).filter(~col("kept")), also_by=["lang"]
    )


def _fit_quality_models(
    docs: DataFrame, groups: DataFrame
) -> tuple[DataFrame, KneserNeyModel]:
    """Return the groups with each text's out-of-fold log10 probability (``held_out``), and the pattern model.

    Most texts have no exact or near duplicates, so they are read without a shuffle. Only the remaining texts and a few
    Bloom filter false positives are shuffled to join with their groups.
    """
    content = col("content")
    is_original = col("is_original")
    keyed_docs = docs.select(
        "lang",
        *alias_columns(
            text=coalesce("text", lit("")), content=optimization_barrier(content_key())
        ),
    )
    duplicate_groups = groups.filter(
        (col("rows") > 1) | (col("family") != content) | ~is_original
    )
    duplicate_candidates, singletons = split_by_bloom_filter(
        keyed_docs, duplicate_groups, "content"
    )
    deduplicated = snapshot(
        duplicate_candidates.dropDuplicates(["content"]).join(
            groups.drop("rows", "copied"), "content"
        )
    )
    texts = singletons.withColumns(
        {"family": content, "is_original": lit(True)}
    ).unionByName(deduplicated.rows)

    originals = texts.filter(is_original).withColumn("doc_id", content)
    vocab_counts = word_counts(originals)
    model_key_cols = alias_columns(
        language=language_key(), fold=pmod(xxhash64("family", lit("fold")), lit(2))
    )
    texts = texts.select(content, "text", is_original, *model_key_cols)
    encoded = encode_texts(texts, vocab_counts.rows)
    deduplicated.discard()
    held_out_scores = held_out_weights(texts, vocab_counts.rows, coded=encoded)
    model = fit_kneser_ney(
        originals,
        frequent_words=_PATTERN_VOCAB_SIZE,
        counts=vocab_counts,
        coded=encoded,
    )
    vocab_counts.discard()
    encoded.discard()
    return (
        groups.select(content, "copied", is_original).join(held_out_scores, "content"),
        model,
    )


def _compute_quality_metrics(
    docs: DataFrame, model: KneserNeyModel, repeat_window: int
) -> DataFrame:
    """Compute each document's count metrics and its log10 probability (``weight``)."""
    coder, head = model.coder, model.weights.head

    def compute_batch_metrics(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"])
        char_counts = pc.utf8_length(words.spellings)
        symbol_counts = pc.count_substring_regex(words.spellings, SYMBOL_PATTERN)
        return {
            "n_words": words.lengths,
            "word_chars": segment_sum(
                char_counts.to_numpy()[words.codes], words.lengths
            ),
            "n_symbols": segment_sum(
                symbol_counts.to_numpy()[words.codes], words.lengths
            ),
            "n_repeat_words": _count_repeated_words(words, repeat_window),
        } | head.coded_sums(*coder.model_keys(words, batch["language"].to_numpy()))

    texts = select_keyed_docs(
        docs, lang="lang", language=language_key(), content=content_key()
    )
    texts = texts.withColumn("n_dup_lines", _count_duplicate_lines())
    schema = f"n_words long, word_chars long, n_symbols long, n_repeat_words long, {head.schema}"
    with limit_arrow_batch_bytes(docs.sparkSession):
        return model.weights.completed(
            compute_text_metrics(texts, compute_batch_metrics, schema)
        )


def _count_duplicate_lines() -> Column:
    lines_with_words = F.filter(
        split("text", "\n"), lambda line: line.rlike(WORD_PATTERN.rstrip("+"))
    )
    return let(
        lines_with_words, lambda lines: size(lines) - size(array_distinct(lines))
    ).cast("long")


def _count_repeated_words(words: Words, window_size: int) -> np.ndarray:
    """Count the words in each text that are covered by a window occurring more than once in that text."""
    window_counts = np.maximum(words.lengths - window_size + 1, 0)
    starts = concat_ranges(lengths_to_offsets(words.lengths)[:-1], window_counts)
    hashes = window_hashes(words.hashes(), starts, window_size)
    per_text_hashes = hashes + np.repeat(
        np.arange(len(window_counts), dtype=np.uint64), window_counts
    )
    sorted_hashes = np.sort(per_text_hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    repeated_starts = starts[
        pc.is_in(per_text_hashes, duplicate_hashes).to_numpy(zero_copy_only=False)
    ]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(window_size):
        is_covered[repeated_starts + offset] = True
    return segment_sum(is_covered, words.lengths)


def _quartiles(scored: DataFrame, min_documents: int) -> DataFrame:
    """Compute exact per-language quantiles, rounding the values first to bound the size of Spark's histograms."""
    originals = scored.filter(col("is_original") & ~col("base_failed"))
    by_language = originals.dropDuplicates(["content"]).groupBy("language")
    aggregations = alias_columns(
        quartiles=percentile(F.round("surprise", 3), [0.25, 0.75]),
        pattern_quartiles=percentile(F.round("pattern_surprise", 3), [0.25, 0.75]),
        usual_words=exp(median(F.round(log1p("n_words"), 2))),
        documents=count("*"),
    )
    return by_language.agg(*aggregations).filter(col("documents") >= min_documents)

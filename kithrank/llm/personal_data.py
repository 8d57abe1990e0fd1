"""Detect personal data (PII) by bootstrapping from well-formed entities (Agichtein and Gravano's Snowball, 2000).

Email addresses, IP addresses, card numbers and phone numbers are recognized by format and serve as seeds. The words
around a seed define context patterns, which form a bipartite graph with identifier-like tokens. A pattern's confidence
is based on the fraction of its tokens known to be PII, and a token's confidence combines those of its trusted patterns.
Scoring the two alternately discovers identifiers in formats no seed covers, such as customer numbers, handles and keys.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    forall,
    get,
    greatest,
    isnotnull,
    left,
    length,
    lit,
    lower,
    posexplode,
    product,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from kithrank.functions.numbers import or_zero
from kithrank.functions.rows import let, alias_columns, named_struct
from kithrank.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_keyed_docs,
    document_key,
    pack_columns,
    unpack_columns,
)
from kithrank.operators.skew import salted_lookup
from kithrank.sources.scratch import materialize, materialized, snapshot


def _digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<int>")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return (
        aggregate(
            transform(reverse(_digits(value)), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _has_valid_octets(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


@dataclass(frozen=True)
class Recognizer:
    """Regex recognizer for one entity type. Only texts matching the cheap ``hint`` are searched for ``pattern``."""

    kind: str
    hint: str
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull


# Possessive quantifiers and lookbehinds keep matching time linear and stack depth constant for input of any length.
SEED_RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Recognizer(
        "ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets
    ),
    Recognizer(
        "card",
        "[0-9]",
        r"[0-9](?<![0-9][ -]?[0-9])(?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
        _passes_luhn,
    ),
    Recognizer(
        "phone",
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: size(_digits(value)).between(10, 15),
    ),
)
# Candidates for discovery by context patterns: handles, and tokens of six or more characters that contain a digit.
IDENTIFIER_RECOGNIZER = Recognizer(
    "identifier",
    "[0-9@]",
    r"(?<![\w@])(?<!\w[-./:])(?:@|(?=(?:[-./:]?[A-Za-z_])*+[-./:]?[0-9]))\w++(?:[-./:]\w++)*+",
    lambda value: length(value) >= when(value.startswith("@"), 4).otherwise(6),
)
RECOGNIZERS = (*SEED_RECOGNIZERS, IDENTIFIER_RECOGNIZER)

_CONTEXT_CHARACTERS = 64
# A discovered identifier always scores below a seed, so confidence decays with each hop from the seeds.
_DAMPING = 0.95
_CONVERGENCE_TOLERANCE = 0.01


@materialized
def find_personal_data(
    docs: DataFrame, min_confidence: float = 0.7, min_support: int = 3
) -> DataFrame:
    """Return each document's PII ``spans``, with ``kind``, ``start``, exclusive ``end`` and ``confidence``.

    Offsets are zero-based and count code points. Spans are sorted by start, then by kind in ``RECOGNIZERS`` order.
    Seeds of different kinds may overlap; a discovered ``identifier`` never overlaps another span. A pattern is trusted
    once it reaches ``min_confidence`` and matches ``min_support`` distinct known identifiers, so duplicate texts add
    no evidence.

    Returns one row per input row, including duplicates. Null or empty texts have no spans, long texts are searched
    without truncation, and empty input returns no rows.
    """
    mentions = materialize(_extract_mentions(docs))
    known_instances = _bootstrap_confidence(mentions, min_confidence, min_support)
    span_struct = struct("start", "form", "end", "confidence")
    pii_mentions = salted_lookup(mentions, known_instances, ["instance"], ["doc"])
    spans_by_doc = pii_mentions.groupBy("doc").agg(
        collect_list(span_struct).alias("spans")
    )

    def label_span(span: Column) -> Column:
        kind = lit([recognizer.kind for recognizer in RECOGNIZERS])[span["form"]]
        return named_struct(
            kind=kind,
            start=span["start"],
            end=span["end"],
            confidence=span["confidence"],
        )

    spans = transform(sort_array(coalesce("spans", array())), label_span)
    return (
        docs.select(document_key().alias("doc"))
        .join(spans_by_doc, "doc", "left")
        .select("doc.*", spans.alias("spans"))
    )


def redact(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Replace each span found by ``find_personal_data`` with a ``<kind>`` placeholder. Null texts stay null."""
    spans = col("spans")
    spans_by_doc = (
        findings.filter(size(spans) > 0)
        .select(struct(*DOC_KEY_COLUMNS).alias("doc"), spans)
        .distinct()
    )
    joined = pack_columns(docs, doc=document_key()).join(spans_by_doc, "doc", "left")

    # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    starts = array_append(spans["start"], length("row.text"))
    ends = array_prepend(sort_array(spans["end"]), 0)
    placeholders = transform(
        spans["kind"], lambda kind: concat(lit("<"), kind, lit(">"))
    )

    def replace_spans(characters: Column) -> Column:
        def slice_gap(prev_end: Column, start: Column) -> Column:
            return F.slice(characters, prev_end + 1, greatest(start - prev_end, lit(0)))

        gaps = zip_with(ends, starts, slice_gap)
        return concat_ws(
            "",
            zip_with(
                gaps,
                placeholders,
                lambda gap, placeholder: concat_ws("", gap, placeholder),
            ),
        )

    text = when(spans.isNull(), col("row.text")).otherwise(
        let(split("row.text", ""), replace_spans)
    )
    return unpack_columns(joined.withColumn("row", col("row").withField("text", text)))


def _find_matches(docs: DataFrame) -> DataFrame:
    """Return the valid matches of every recognizer, with their offsets and ``left`` and ``right`` context."""
    text, value = col("text"), col("value")

    def apply_recognizer(recognizer: Recognizer) -> Column:
        segments = named_struct(
            values=regexp_extract_all(text, lit(recognizer.pattern), 0),
            gaps=split(text, recognizer.pattern),
        )
        return when(text.rlike(recognizer.hint), segments)

    candidate_docs = select_keyed_docs(docs).filter(
        text.rlike(IDENTIFIER_RECOGNIZER.hint)
    )
    by_recognizer = candidate_docs.select(
        "doc",
        posexplode(array(*map(apply_recognizer, RECOGNIZERS))).alias("form", "pieces"),
    )
    values = col("pieces.values")
    gaps = col("pieces.gaps")
    match_cols = alias_columns(
        value=values,
        before=F.slice(gaps, 1, size(values)),
        after=F.slice(gaps, 2, size(values)),
    )
    exploded = by_recognizer.select("doc", "form", *match_cols).select(
        "doc",
        "form",
        posexplode(arrays_zip("value", "before", "after")).alias("place", "match"),
    )
    is_valid = coalesce(
        *(
            when(col("form") == index, recognizer.is_valid(value))
            for index, recognizer in enumerate(RECOGNIZERS)
        )
    )
    matches = exploded.select("doc", "form", "place", "match.*").select(
        "doc",
        "form",
        "place",
        *alias_columns(
            instance=xxhash64(value),
            length=length(value),
            gap=length("before"),
            is_valid=is_valid,
        ),
        right("before", lit(_CONTEXT_CHARACTERS)).alias("left"),
        left("after", lit(_CONTEXT_CHARACTERS)).alias("right"),
    )
    end = (
        F.sum(col("gap") + col("length"))
        .over(Window.partitionBy("doc", "form").orderBy("place"))
        .cast("int")
    )
    valid_matches = (
        matches.distinct().repartition("doc").withColumn("end", end).filter("is_valid")
    )
    return valid_matches.select(
        "doc",
        "form",
        "instance",
        "left",
        "right",
        "end",
        expr("end - length").alias("start"),
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return the seeds and the identifier-like tokens that overlap no seed, each with its context ``patterns``."""
    is_seed = col("form") < len(SEED_RECOGNIZERS)
    doc_window = Window.partitionBy("doc")
    max_seed_end = F.max(when(is_seed, col("end"))).over(doc_window.orderBy("start"))
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps_seed = coalesce(
        (max_seed_end > col("start")) | (next_seed_start < col("end")), lit(False)
    )
    mentions = (
        _find_matches(docs)
        .withColumn("overlaps", overlaps_seed)
        .filter(is_seed | ~col("overlaps"))
    )

    def tokenize(context_col: str) -> Column:
        return regexp_extract_all(
            regexp_replace(lower(context_col), "[0-9]+", "0"), lit(r"\S+"), 0
        )

    second_prev_token, prev_token = (
        try_element_at(tokenize("left"), lit(index)) for index in (-2, -1)
    )
    next_token = get(tokenize("right"), 0)
    slot = lit("<*>")
    templates = [
        (prev_token, slot),
        (second_prev_token, prev_token, slot),
        (slot, next_token),
        (prev_token, slot, next_token),
    ]
    patterns = [
        when(concat(*template).isNotNull(), concat_ws(" ", *template))
        for template in templates
    ]
    mention_cols = alias_columns(
        is_seed=is_seed, patterns=array_compact(array(*patterns))
    )
    return mentions.select("doc", "form", "start", "end", "instance", *mention_cols)


def _bootstrap_confidence(
    mentions: DataFrame, min_confidence: float, min_support: int
) -> DataFrame:
    """Compute the ``confidence`` of each seed and discovered ``instance``. Scores never decrease, so they converge."""
    confidence = col("confidence")
    edges = materialize(
        mentions.select("instance", explode("patterns").alias("pattern")).distinct()
    )
    degrees = materialize(
        edges.groupBy("pattern").count().filter(col("count") >= min_support)
    )
    known_instances = snapshot(
        mentions.filter("is_seed")
        .select("instance", lit(1.0).alias("confidence"))
        .distinct()
    )
    while True:
        by_pattern = salted_lookup(
            edges, known_instances.rows, ["instance"], ["pattern"]
        ).groupBy("pattern")
        pattern_stats = by_pattern.agg(
            *alias_columns(mass=F.sum(confidence), support=count("*"))
        ).join(degrees, "pattern")
        scored_patterns = pattern_stats.withColumn(
            "confidence", F.round(col("mass") / (col("count") + 1), 6)
        )
        trusted_patterns = scored_patterns.filter(
            (col("support") >= min_support) & (confidence >= min_confidence)
        )
        trusted_edges = salted_lookup(
            edges,
            trusted_patterns.select("pattern", confidence),
            ["pattern"],
            ["instance"],
        )
        damped_noisy_or = _DAMPING * (1 - product(1 - confidence))
        inferred = trusted_edges.groupBy("instance").agg(
            F.round(damped_noisy_or, 6).alias("confidence")
        )
        combined = known_instances.rows.select(
            "instance", confidence, confidence.alias("earlier")
        ).unionByName(inferred, True)
        merged = combined.groupBy("instance").agg(
            *alias_columns(
                confidence=F.max(confidence), earlier=or_zero(F.max("earlier"))
            )
        )
        previous = known_instances
        known_instances = snapshot(
            merged, rise=or_zero(F.max(confidence - col("earlier")))
        )
        previous.discard()
        if known_instances.metrics["rise"] < _CONVERGENCE_TOLERANCE:
            return known_instances.rows.drop("earlier")

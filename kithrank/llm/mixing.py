"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source's target is first filled with as many full passes over the source as fit. The remainder is filled by
sampling one extra copy of some documents, each with its own inclusion probability. Documents with probability 1 are
always selected. The rest are ranked by random odds divided by inclusion odds and selected in rank order until the fixed
sample size is reached. Sample size and target are both measured in words, so a source misses its target by at most half
a document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    nanvl,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from kithrank.functions.rows import alias_columns
from kithrank.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_keyed_docs,
    document_key,
    pack_columns,
    unpack_columns,
    word_count,
)
from kithrank.llm.prefix_sums import prefix_sums
from kithrank.operators.skew import salted_lookup
from kithrank.sources.scratch import materialize, materialized, snapshot

_MIN_PRIORITY = 1e-6


def cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .withColumns({"is_null": isnull("source"), "sources": lit(1)})
    )
    cycle_index = (col("sources_before") % len(weight_cycle)).cast("int")
    numbered = prefix_sums(materialize(sources), ["is_null", "source"], ["sources"])
    return numbered.select(
        "source", lit(list(weight_cycle))[cycle_index].alias("weight")
    )


@materialized
def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: int = 2,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` of each document in the mix and the resulting word count (``taken``).

    A total of ``budget`` times the corpus word count is allocated to sources according to ``weights``. Each ``target``
    is capped at ``max_repeats`` times the ``source_size``, and the excess is redistributed to the other sources. A
    document's ``inclusion`` probability for the extra copy is proportional to its ``priority``, which defaults to the
    bit length of its ``size`` in words.

    A null source is treated like any other. Sources without a positive weight and null or empty texts get no copies. A
    null priority is treated as the lowest. Duplicate rows are sampled together and produce one row, with their count in
    ``n_rows``. Random draws depend only on the seed and the document, and ties go to the smaller ID. Empty input
    returns no rows.
    """
    units = snapshot(_sampling_units(docs, priority), words=F.sum("words"))
    sources = _source_targets(
        units.rows, weights, budget * (units.metrics["words"] or 0), max_repeats
    )
    candidates = salted_lookup(
        units.rows,
        materialize(_inclusion_scales(units.rows, sources)),
        ["group"],
        ["doc"],
    )

    inclusion = least(lit(1.0), col("level") * col("priority"))
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc"), 12) + 0.5) / 2.0**52
    pareto_rank = try_divide(uniform / (1 - uniform) * (1 - inclusion), inclusion)
    ranked = candidates.withColumns({"inclusion": inclusion, "rank": pareto_rank})
    cumulative = prefix_sums(ranked, ["rank", "doc"], ["words"], by=["group"])

    is_sampled = col("words_before") + col("words") / 2 < col("budget")
    copies = when(col("size") > 0, col("passes") + is_sampled.cast("int")).otherwise(0)
    plan_cols = alias_columns(taken=copies * col("words"), copies=copies)
    return cumulative.select(
        "doc.*",
        "group.source",
        "n_rows",
        "size",
        "source_size",
        "target",
        "inclusion",
        *plan_cols
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, according to its number of ``copies`` in ``plan``."""
    copies = plan.filter(col("copies") > 0).select(
        *alias_columns(doc=struct(*DOC_KEY_COLUMNS), group=struct("source")), "copies"
    )
    selected = pack_columns(docs, doc=document_key(), group=struct("source")).join(
        copies, ["doc", "group"]
    )
    return unpack_columns(selected.select("row", explode(sequence(lit(1), "copies"))))


def _sampling_units(docs: DataFrame, priority: Column | None) -> DataFrame:
    """Return one row per distinct document, with its source wrapped in a ``group`` struct as a null-safe join key."""
    keyed_docs = select_keyed_docs(
        docs, group=struct("source"), priority=lit(1) if priority is None else priority
    )
    grouped = keyed_docs.groupBy("doc", "group", word_count(col("text")).alias("size"))
    units = grouped.agg(*alias_columns(n_rows=count("*"), priority=F.max("priority")))
    raw_priority = (
        length(F.bin("size"))
        if priority is None
        else nanvl(col("priority").cast("double"), lit(0.0))
    )
    clamped_priority = greatest(raw_priority, lit(_MIN_PRIORITY))
    return units.withColumns(
        {"words": col("size") * col("n_rows"), "priority": clamped_priority}
    )


def _source_targets(
    units: DataFrame, weights: DataFrame, word_budget: float, max_repeats: int
) -> DataFrame:
    """Compute each source's ``target``, its number of full ``passes``, and the remaining word ``budget`` to sample."""
    size = col("source_size")
    weight = col("weight")
    source_weights = (
        weights.filter(weight > 0)
        .groupBy(struct("source").alias("group"))
        .agg(F.max(weight).alias("weight"))
    )
    sources = (
        units.groupBy("group")
        .agg(F.sum("words").alias("source_size"))
        .join(source_weights, "group", "left")
    )
    sources = materialize(
        sources.withColumns(
            {"cap": size * max_repeats, "budget": lit(float(word_budget))}
        )
    )
    level = _water_filling_level(sources.filter(weight > 0)).first()["level"] or 0.0
    target = least("cap", coalesce(weight * level, lit(0.0)))
    passes = coalesce(floor(try_divide(target, size)), lit(0)).cast("int")
    return sources.select(
        "group",
        size,
        *alias_columns(target=target, passes=passes, budget=target - passes * size)
    )


def _inclusion_scales(units: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the ``level`` that scales priorities to probabilities so the expected word count equals the source budget."""
    by_priority = (
        units.filter(col("words") > 0)
        .groupBy("group", "priority")
        .agg(F.sum("words").alias("cap"))
    )
    items = by_priority.withColumn("weight", col("cap") * col("priority"))
    with_budget = salted_lookup(
        items, sources.select("group", "budget"), ["group"], ["priority"]
    )
    return sources.join(
        _water_filling_level(with_budget, by=["group"]), "group", "left"
    ).fillna({"level": 0.0})


def _water_filling_level(items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find the ``level`` at which the allocations ``min(cap, level * weight)`` sum to ``budget`` or are all capped.

    For each k, assume that exactly the first k items to saturate are capped, and split the remaining budget by weight.
    Every k gives a lower bound on the level and the correct k gives the exact value, so the result is the maximum.
    """
    with_saturation = items.withColumn("full_at", col("cap") / col("weight"))
    uncapped_weight = greatest(col("weight_total") - col("weight_before"), "weight")
    level = F.max((col("budget") - col("cap_before")) / uncapped_weight)
    return (
        prefix_sums(with_saturation, ["full_at"], ["cap", "weight"], by)
        .groupBy(*by)
        .agg(level.alias("level"))
    )

"""Column helpers for structs, aliases, expression evaluation and rule matching."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    inline,
    struct,
    transform,
    when,
)


def named_struct(**fields: Column | str) -> Column:
    """Build a struct with the given field names. String values are treated as column names."""
    return struct(*alias_columns(**fields))


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` and ``agg``."""
    return [
        (col(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    ]


def explode_structs(*structs: Column) -> Column:
    """Emit one row per struct, so a single scan can produce several row types."""
    return inline(array(*structs))


def optimization_barrier(value: Column) -> Column:
    """Wrap the value in a generator so Catalyst cannot inline it into downstream filters and projections."""
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it."""
    return transform(array(value), body)[0]


def first_matching_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first matching rule, or null if none match."""
    return coalesce(*(when(condition, name) for name, condition in rules.items()))


def all_matching_rules(rules: Mapping[str, Column]) -> Column:
    """Return the names of all matching rules as an array, preserving rule order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in rules.items()))
    )

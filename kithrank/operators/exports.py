"""TSV serialization and parsing of the serving tables, with no header, quoting or escaping."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, get, lit, split, when

from kithrank.functions.numbers import or_zero, strict_long
from kithrank.functions.rows import (
    optimization_barrier,
    first_matching_rule,
    alias_columns,
    named_struct,
    explode_structs,
)
from kithrank.functions.text import single_line
from kithrank.operators.skew import first_per_group
from kithrank.schemas import LONG, SERVING_LAYOUTS, TWEET_TYPES, Layout, ServingTables

PART_FILE_PREFIX = "part-"

_ALL_COLUMNS = list(
    dict.fromkeys(name for layout in SERVING_LAYOUTS for name in layout.columns)
)
_ALL_KEYS = list(
    dict.fromkeys(name for layout in SERVING_LAYOUTS for name in layout.key)
)


def as_line(columns: Sequence[str]) -> Column:
    """Format columns as a TSV line. Nulls become empty fields; embedded tabs and line breaks become spaces."""
    return concat_ws("\t", *(single_line(col(name).cast("string")) for name in columns))


def to_lines(df: DataFrame) -> DataFrame:
    """Serialize each row as a TSV ``line``."""
    return df.select(as_line(df.columns).alias("line"))


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Replace ``line`` with the layout's typed columns, dropping lines without a valid key."""
    parsed = _split_fields(lines).select(
        "*", explode_structs(named_struct(**_fields(layout)))
    )
    return parsed.filter(_has_key(layout)).drop("line", "_fields")


def enforce_keys(df: DataFrame, layout: Layout) -> DataFrame:
    """Deduplicate by key, keeping the first row ordered by ``line_id`` if present, otherwise by the value columns."""
    order_by = ["line_id"] if "line_id" in df.columns else layout.values
    return first_per_group(df, layout.key, order_by).select(layout.columns)


def is_table_part_file(layout: Layout) -> Column:
    """Check whether an export line comes from a part file in the table's folder."""
    return (col("folder") == layout.name) & col("file_name").startswith(
        PART_FILE_PREFIX
    )


def parse_export_table(export: DataFrame, layout: Layout) -> DataFrame:
    """Parse one table from an export with the columns ``line_id``, ``folder``, ``file_name`` and ``line``."""
    return enforce_keys(
        parse_lines(export.filter(is_table_part_file(layout)), layout), layout
    )


def parse_export_tables(export: DataFrame) -> ServingTables:
    """Parse all four serving tables from an export."""
    return ServingTables(
        *(parse_export_table(export, layout) for layout in SERVING_LAYOUTS)
    )


def parse_export_lines(export: DataFrame) -> DataFrame:
    """Return each line's fields and load outcome: ``ignored``, ``bad_key``, ``duplicate`` or ``loaded``."""
    in_folder = {
        layout.name: col("folder") == layout.name for layout in SERVING_LAYOUTS
    }
    exprs_by_column = {name: [] for name in _ALL_COLUMNS}
    for layout in SERVING_LAYOUTS:
        for name, value in _fields(layout).items():
            exprs_by_column[name].append(when(in_folder[layout.name], value))
    fields = named_struct(
        **{name: coalesce(*exprs) for name, exprs in exprs_by_column.items()}
    )
    # Null for lines that belong to no table.
    loadable = coalesce(
        *(
            when(is_table_part_file(layout), _has_key(layout))
            for layout in SERVING_LAYOUTS
        )
    )
    parsed = (
        _split_fields(export)
        .select("*", explode_structs(fields))
        .withColumn("loadable", loadable)
    )

    first_line_ids = (
        parsed.filter("loadable")
        .groupBy("folder", *_ALL_KEYS)
        .agg(F.min("line_id").alias("line_id"))
    )
    outcomes = {
        "ignored": col("loadable").isNull(),
        "bad_key": ~col("loadable"),
        "duplicate": col("wins").isNull(),
        "loaded": col("wins"),
    }
    return parsed.join(
        first_line_ids.select("line_id", lit(True).alias("wins")), "line_id", "left"
    ).select(
        "line_id",
        "folder",
        first_matching_rule(outcomes).alias("outcome"),
        *(when(col("loadable"), col(name)).alias(name) for name in _ALL_COLUMNS),
    )


def union_by_layout(get_table: Callable[[Layout], DataFrame]) -> DataFrame:
    """Union the rows of all four tables, adding the table name as ``tbl``. Missing columns are null."""
    table_dfs = (
        get_table(layout).select(lit(layout.name).alias("tbl"), "*")
        for layout in SERVING_LAYOUTS
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), table_dfs)


def union_serving_tables(tables: ServingTables) -> DataFrame:
    """Combine the four tables with ``union_by_layout``, placing the key columns before the value columns."""
    return union_by_layout(tables.rows).select(
        "tbl", *_ALL_KEYS, *(name for name in _ALL_COLUMNS if name not in _ALL_KEYS)
    )


def table_row_counts(tables: ServingTables) -> DataFrame:
    """Return the name (``tbl``) and row count (``cnt``) of all four tables, including empty ones."""
    counts = (
        tables.rows(layout).agg(*alias_columns(tbl=lit(layout.name), cnt=count("*")))
        for layout in SERVING_LAYOUTS
    )
    return reduce(DataFrame.unionByName, counts)


def _split_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_fields", optimization_barrier(split("line", "\t")))


def _fields(layout: Layout) -> dict[str, Column]:
    """Map fields to columns by position. Missing strings and invalid IDs become null; invalid counts become 0."""
    columns = {}
    for position, field in enumerate(layout.schema):
        value = get("_fields", position)
        if field.dataType == LONG:
            value = (
                strict_long(value)
                if field.name in layout.key
                else or_zero(strict_long(value))
            )
        columns[field.name] = value
    return columns


def _has_key(layout: Layout) -> Column:
    keys_not_null = reduce(and_, (col(name).isNotNull() for name in layout.key))
    return (
        keys_not_null & col("tweet_type").isin(*TWEET_TYPES)
        if "tweet_type" in layout.key
        else keys_not_null
    )

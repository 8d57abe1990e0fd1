"""Parsing of tweet deletion and account closure notices. All other feed lines, even malformed ones, are ignored."""

from functools import reduce
from operator import getitem

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from kithrank.functions import json_text
from kithrank.functions.rows import optimization_barrier, let
from kithrank.operators.parsing import first_id
from kithrank.schemas import STRING, struct


def deleted_tweets(lines: DataFrame) -> DataFrame:
    """Return the distinct ``tweet_id`` values from deletion notices."""
    return _extract_ids(lines, "delete", "status").toDF("tweet_id")


def closed_accounts(lines: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` values from account closure notices."""
    return _extract_ids(lines, "user_delete").toDF("user_id")


def _extract_ids(lines: DataFrame, *path: str) -> DataFrame:
    line = col("line")
    schema = reduce(
        lambda inner, name: struct(**{name: inner}),
        reversed(path),
        struct(id=STRING, id_str=STRING),
    )
    id_struct = reduce(
        getitem, path, json_text.parse(json_text.disambiguate_types(line), schema)
    )
    parsed_id = when(
        json_text.is_one_object(line),
        let(id_struct, lambda fields: first_id([fields.id, fields.id_str])),
    )
    # Prefilter to avoid needless parsing: a notice contains its top-level key either literally or with Unicode escapes.
    candidate_lines = lines.filter(line.contains(path[0]) | line.rlike(r"\\u00[5-7]"))
    return (
        candidate_lines.select(optimization_barrier(parsed_id).alias("id"))
        .dropna()
        .distinct()
    )

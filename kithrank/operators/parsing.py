"""Parsing of JSON lines into flat, typed tweet rows. Malformed lines never fail the job."""

from collections.abc import Sequence
from itertools import chain
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    get,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from kithrank.functions import json_text
from kithrank.functions.numbers import exact_id, float_id
from kithrank.functions.rows import (
    optimization_barrier,
    let,
    named_struct,
    explode_structs,
)
from kithrank.schemas import STRING, struct

IdMode = Literal["exact", "float"]

_ID_READERS = {"exact": exact_id, "float": float_id}

# JSON paths for each ID: the numeric field, then its string equivalent.
_ID_FIELDS = {
    "tweet_id": ("id", "id_str"),
    "user_id": ("user.id", "user.id_str"),
    "reply_to_user_id": ("in_reply_to_user_id", "in_reply_to_user_id_str"),
    "rt_user_id": ("retweeted_status.user.id", "retweeted_status.user.id_str"),
}


def _raw_tweet_schema(hashtag: DataType) -> StructType:
    """Build the read schema. All leaf fields are strings, because collectors send IDs as numbers or as strings."""
    user_schema = struct(
        id=STRING, id_str=STRING, screen_name=STRING, description=STRING
    )
    return struct(
        id=STRING,
        id_str=STRING,
        created_at=STRING,
        text=STRING,
        lang=STRING,
        in_reply_to_user_id=STRING,
        in_reply_to_user_id_str=STRING,
        user=user_schema,
        entities=struct(hashtags=ArrayType(hashtag)),
        retweeted_status=struct(user=user_schema),
    )


RAW_TWEET_SCHEMA = _raw_tweet_schema(hashtag=struct(text=STRING))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Add ``raw``: ``line`` parsed with ``RAW_TWEET_SCHEMA``, or null unless it is exactly one JSON object.

    Nearly all lines take the fast path and are parsed once. Only the rest use the slower fallback parser.
    """
    line, raw = col("line"), col("raw")
    strict_parsed = lines.withColumn(
        "raw", optimization_barrier(json_text.parse_strict(line, RAW_TWEET_SCHEMA))
    )
    ids = concat_ws(
        "", *(f"raw.{path}" for paths in _ID_FIELDS.values() for path in paths)
    )
    use_fast_path = raw.isNotNull() & ~ids.contains(".")
    return strict_parsed.withColumn(
        "raw",
        optimization_barrier(when(use_fast_path, raw).otherwise(_parse_fallback(line))),
    )


def first_id(candidates: Sequence[Column | str], id_mode: IdMode = "exact") -> Column:
    """Return the first candidate value that parses as an ID."""
    return get(array_compact(transform(array(*candidates), _ID_READERS[id_mode])), 0)


def resolve_ids(decoded: DataFrame, id_mode: IdMode = "exact") -> DataFrame:
    """Replace ``raw`` with flattened tweet columns and a ``malformed`` flag.

    Each ID is parsed from ``id``, falling back to ``id_str``. The reply target is stricter: it falls back
    to its ``_str`` field only when the numeric field is missing, not when it is invalid. ``id_mode="float"``
    reproduces exports that passed IDs through a 64-bit float.
    """
    if id_mode not in _ID_READERS:
        raise ValueError(f"id_mode must be 'exact' or 'float', not {id_mode!r}")

    def parse_id(name: str) -> Column:
        candidates = [f"raw.{path}" for path in _ID_FIELDS[name]]
        return first_id(
            [coalesce(*candidates)] if name == "reply_to_user_id" else candidates,
            id_mode,
        )

    tweet = named_struct(
        malformed=col("raw").isNull(),
        tweet_id=parse_id("tweet_id"),
        created_at="raw.created_at",
        lang="raw.lang",
        text="raw.text",
        hashtags="raw.entities.hashtags.text",
        user_id=parse_id("user_id"),
        screen_name="raw.user.screen_name",
        description="raw.user.description",
        reply_to_user_id=parse_id("reply_to_user_id"),
        rt_user_id=parse_id("rt_user_id"),
        rt_screen_name="raw.retweeted_status.user.screen_name",
        rt_description="raw.retweeted_status.user.description",
    )
    return decoded.select("*", explode_structs(tweet)).drop("raw")


def parse_tweet_lines(lines: DataFrame, id_mode: IdMode = "exact") -> DataFrame:
    """Parse each ``line`` that is a JSON object into a flat, unvalidated tweet row, keeping the other input columns."""
    return (
        resolve_ids(decode_lines(lines), id_mode)
        .filter(~col("malformed"))
        .drop("malformed", "line")
    )


def _parse_fallback(line: Column) -> Column:
    """Parse a line permissively, preserving fractional IDs exactly and nulling only fields with the wrong type."""

    def parse_hashtag(original: Column, disambiguated: Column) -> Column:
        return named_struct(
            text=when(
                disambiguated.startswith("{"),
                json_text.parse(original, struct(text=STRING)).text,
            )
        )

    def merge_fields(
        schema: DataType, path: str, original: Column, disambiguated: Column
    ) -> Column:
        if isinstance(schema, ArrayType):
            return zip_with(original, disambiguated, parse_hashtag)
        if not isinstance(schema, StructType):
            return (
                disambiguated if path[1:] in chain(*_ID_FIELDS.values()) else original
            )
        fields = ((name, schema[name].dataType) for name in schema.names)
        return named_struct(
            **{
                name: merge_fields(
                    data_type, f"{path}.{name}", original[name], disambiguated[name]
                )
                for name, data_type in fields
            }
        )

    variants = array(line, json_text.disambiguate_types(line))
    parsed = transform(
        variants,
        lambda variant: json_text.parse(variant, _raw_tweet_schema(hashtag=STRING)),
    )
    return when(
        json_text.is_one_object(line),
        let(
            parsed,
            lambda structs: merge_fields(RAW_TWEET_SCHEMA, "", structs[0], structs[1]),
        ),
    )

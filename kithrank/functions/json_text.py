"""Column expressions for parsing and validating JSON lines that may be malformed.

Spark's parser stops after the first value and ignores trailing content. To detect it, a sentinel is appended
to the line, which the parser reaches only if nothing is in between. The sentinel is the line's own hash, so
the input cannot spoof it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    left,
    lit,
    map_entries,
    octet_length,
    regexp_replace,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from kithrank.functions.rows import let
from kithrank.schemas import STRING, struct

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
# Match an unquoted numeric field value with a fraction or exponent, and a string that starts with an opening brace.
_FRACTION = r'(\w"\s*:\s*)(-?\d++[.eE][-+.eE\d]*)'
_QUOTED_BRACE = r'"(?:\{|\\u007[bB])'


def parse(text: Column, schema: DataType | str) -> Column:
    """Parse standard JSON. A field with a type mismatch becomes null without affecting the others."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_strict(line: Column, schema: StructType) -> Column:
    """Parse a JSON object in one pass, returning null on malformed input, trailing content or a type mismatch."""
    sentinel = _seal(line)
    unclosed_json = left(line.cast("binary"), octet_length(line) - 1).cast("string")
    with_sentinel = concat(unclosed_json, lit(',"_seal":"'), sentinel, lit('"}'))
    extended_schema = StructType([*schema, *struct(_seal=STRING, _mistyped=STRING)])

    def validate(parsed: Column) -> Column:
        is_valid = (
            line.endswith("}")
            & parsed["_mistyped"].isNull()
            & (parsed["_seal"] == sentinel)
        )
        return when(is_valid, parsed.dropFields("_seal", "_mistyped"))

    return let(
        from_json(
            with_sentinel,
            extended_schema,
            _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "_mistyped"},
        ),
        validate,
    )


def is_one_object(line: Column) -> Column:
    """Check whether the line is exactly one standard JSON object, regardless of schema. Never returns null."""
    sentinel = _seal(line)
    with_sentinel = concat(lit("["), line, lit(',{"seal":"'), sentinel, lit('"}]'))
    elements = parse(with_sentinel, "array<struct<seal: string>>")
    # The array must hold one object followed by the sentinel. A JSON null also parses, but as a null element.
    is_sentinel = transform(
        elements,
        lambda element: when(element.isNotNull(), element.seal.eqNullSafe(sentinel)),
    )
    return is_sentinel.eqNullSafe(array(lit(False), lit(True)))


def disambiguate_types(line: Column) -> Column:
    """Rewrite valid JSON to preserve numeric precision and type information when values are read as strings.

    Decimals are quoted to prevent rounding, and a string's leading brace is replaced to distinguish it from an
    object. This may corrupt other values, so use the result only to read numbers and value types.
    """
    return regexp_replace(
        regexp_replace(line, _FRACTION, '$1"$2"'), _QUOTED_BRACE, '"x'
    )


def member_types(json_object: Column) -> Column:
    """Return ``(field_name, json_type)`` for each top-level field in order, including duplicate keys."""
    # Prefix every string with "s", since "1" and 1 are otherwise indistinguishable when read as strings.
    marked = regexp_replace(json_object, _JSON_STRING, '"s$1"')
    return transform(
        map_entries(parse(marked, "map<string, string>")),
        lambda entry: F.struct(
            substr(entry.key, lit(2)).alias("field_name"),
            _type_from_marker(entry.value).alias("json_type"),
        ),
    )


def _seal(line: Column) -> Column:
    return xxhash64(line).cast("string")


def _type_from_marker(value: Column) -> Column:
    first_char = substring(value, 1, 1)
    return (
        when(value.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )

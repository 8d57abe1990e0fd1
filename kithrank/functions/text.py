"""Column expressions for cleaning text and counting keyword matches."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    regexp_count,
    replace,
    translate,
    try_url_decode,
    when,
)

# Unicode's White_Space characters, plus the four separators U+001C to U+001F.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x001C, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(code) for first, last in _WHITE_SPACE_RANGES for code in range(first, last + 1)
)

# A letter or decimal digit below U+10000 continues a hashtag; any other character terminates it.
_TAG_CONTINUATION_CHAR = r"[[\p{L}\p{Nd}]&&[\x{0}-\x{FFFF}]]"
_INVALID_PERCENT_ESCAPE = r"%(?![0-9A-Fa-f]{2})"


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_filled(text: Column | str) -> Column:
    """Check whether the text is neither null nor empty. Never returns null."""
    return or_empty(text) != ""


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def fold_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def single_line(text: Column | str) -> Column:
    """Sanitize text for a TSV field: replace null with "", and each tab, LF and CR with a space."""
    field = or_empty(text)
    for separator in "\t\n\r":
        field = replace(field, lit(separator), lit(" "))
    return field


def url_decoded(phrase: Column) -> Column:
    """URL-decode a form-encoded phrase once, leaving it unchanged if it has an invalid ``%`` escape."""
    return when(phrase.rlike(_INVALID_PERCENT_ESCAPE), phrase).otherwise(
        try_url_decode(phrase)
    )


def phrase_hits(text: Column, phrase: Column) -> Column:
    """Count literal, case-sensitive occurrences of the phrase, including overlapping matches."""
    return _count_occurrences(text, phrase, condition="")


def hashtag_hits(lowered_text: Column, lowered_tag: Column) -> Column:
    """Count occurrences of ``#tag`` that are not a prefix of a longer hashtag."""
    return _count_occurrences(
        lowered_text,
        concat(lit("#"), lowered_tag),
        condition=f"(?!{_TAG_CONTINUATION_CHAR})",
    )


def _count_occurrences(text: Column, substring: Column, condition: str) -> Column:
    # A zero-width lookahead allows overlapping matches. The pattern varies per row and is expensive to
    # compile, so a cheap contains() check first skips the many rows that lack the substring.
    escaped = replace(substring, lit(r"\E"), lit(r"\E\\E\Q"))
    pattern = concat(lit(r"(?=\Q"), escaped, lit(rf"\E{condition})"))
    return (
        when(text.contains(substring), regexp_count(text, pattern))
        .otherwise(0)
        .cast("long")
    )

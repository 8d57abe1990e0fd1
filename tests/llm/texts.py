"""Synthetic documents for the corpus tests."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match.group().lower(), text or "")


def generate_words(seed, num_words: int, prefix: str = "w") -> list[str]:
    """Generate words with alphabetic suffixes from a skewed distribution: a few are frequent and most are rare."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioubcdfg")
    return [
        prefix + str(int(3000 ** rng.random())).translate(digits_to_letters)
        for _ in range(num_words)
    ]


def generate_text(seed, num_words: int, prefix: str = "w") -> str:
    return " ".join(generate_words(seed, num_words, prefix))


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) rows, optionally with lang and source."""
    return spark.createDataFrame(
        [(*row, *("en", "web")[len(row) - 2 :]) for row in rows], DOCUMENT_SCHEMA
    )


def with_clashing_columns(docs):
    """Add columns whose names collide with the operators' intermediate and output columns."""
    names = "doc row key node group size n count weight words spans label text_hash _salt _slice a.b".split()
    return docs.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


LONG_TEXT = generate_text("long", 30_000)

# Covers nulls in each column, blank and very long texts, a very long word, duplicate rows and one ID with two texts.
EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "en", "web"),
    (9003, " \t\n\x0b\r", "en", None),
    (None, generate_text("no id", 40), "en", "web"),
    (9004, LONG_TEXT, None, "web"),
    (9005, "x" * 50_000, "en", "web"),
    (9006, generate_text("twice", 60), "en", "web"),
    (9006, generate_text("twice", 60), "en", "web"),
    (9006, "Ünï cöde 😀 ÉCOLE École", "fr", "web"),
]

"""Shared helpers for corpus operators: tokenization, and keys for joining results back to documents.

A document is identified by ``doc_id`` and ``text_hash`` together, so different texts stay distinct even when their
IDs are null or equal, and duplicate rows get the same result. Operators read only the columns that they name;
any other column is ignored, whatever it is called.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    struct,
    xxhash64,
)

from kithrank.functions.rows import alias_columns, named_struct
from kithrank.session import use_all_cores

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOC_KEY_COLUMNS = ["doc_id", "text_hash"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def normalized_words(text: Column) -> Column:
    """Tokenize into lowercase runs of letters, marks, digits and underscores, dropping punctuation and whitespace."""
    return regexp_extract_all(lower(text), lit(r"\p{javaUnicodeIdentifierPart}+"), 0)


def document_key() -> Column:
    """Return a struct of ``doc_id`` and ``text_hash`` for use as a null-safe join key."""
    return named_struct(doc_id="doc_id", text_hash=xxhash64("text"))


def select_keyed_docs(docs: DataFrame, **extra_cols: Column | str) -> DataFrame:
    """Select the document key as ``doc``, ``text`` with nulls replaced by empty strings, and ``extra_cols``."""
    return use_all_cores(docs).select(
        *alias_columns(doc=document_key(), text=coalesce("text", lit("")), **extra_cols)
    )


def exclude_documents(
    docs: DataFrame, results: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Anti-join ``docs`` with an operator's ``results`` on the document key and the ``also_by`` columns."""
    excluded = results.select(
        struct(struct(*DOC_KEY_COLUMNS).alias("doc"), *also_by).alias("key")
    )
    return unpack_columns(
        pack_columns(docs, key=struct(document_key().alias("doc"), *also_by)).join(
            excluded, "key", "left_anti"
        )
    )


def pack_columns(rows: DataFrame, /, **extra_cols: Column | str) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return rows.select(*alias_columns(row=struct("*"), **extra_cols))


def unpack_columns(rows: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Restore the columns nested by ``pack_columns`` and append ``extra_cols``, which replace any of the same name."""
    retained_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return rows.select(
        *(col("row").getField(name).alias(name) for name in retained_cols), *extra_cols
    )

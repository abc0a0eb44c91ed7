"""Shared DataFrame helpers for text cleaning, word tokenization, document keys and materialization."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    xxhash64,
)

from riskweave.session import temporary_settings
from riskweave.sources.storage import materialize


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def document_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Return the document join key: the ID plus a text hash that disambiguates null or duplicate IDs.

    Keys sort by ID, nulls first. Rows with the same ID and text are treated as the same document.
    """
    return struct(
        document_id(), xxhash64(col("text").cast("string")).alias("digest")
    ).alias("document")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add the document key and nest the input columns in a ``row`` struct to avoid column name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def normalized_words(text: Column) -> Column:
    """Tokenize text into lowercase runs of letters, marks and digits."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def once(column: Column) -> Column:
    """Wrap an expensive column in a single-row generator so Spark does not recompute it in each filter that uses it."""
    return explode(array(column))


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage, so it survives executor loss, and clean up its shuffle files."""
    with temporary_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

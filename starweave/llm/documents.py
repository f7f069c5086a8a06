"""Schema conventions and helpers shared by the document operators.

A document table has ``doc_id`` and ``text`` columns. Null text is treated as empty. IDs may be
duplicated or null: a document is identified by a composite key that includes a content hash.
Operators read only the columns they reference, so additional columns can have any name.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

KEY_TYPE = "struct<doc_id: bigint, content: bigint>"


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def text_bytes(column: str = "text") -> Column:
    """Return the column as UTF-8 bytes, treating nulls as empty."""
    return text_or_empty(column).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, using the much faster ``lower`` for pure ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def document_key(*extra_key_cols: str) -> Column:
    """Build the ``key`` column from ``doc_id`` and a hash of the text and ``extra_key_cols``.

    Keys sort by ID, nulls first. Because they are structs, they match in joins even with null IDs.
    """
    # Match the stored key type exactly so that joins need no cast and can reuse the partitioning.
    return (
        struct("doc_id", xxhash64(text_or_empty(), *extra_key_cols))
        .cast(KEY_TYPE)
        .alias("key")
    )


def select_documents_by_key(
    docs: DataFrame, selected_keys: DataFrame, *extra_key_cols: str
) -> DataFrame:
    """Return one full row of ``docs`` for each row of ``selected_keys`` with a matching ``key``.

    Text is shuffled only once: rows are deduplicated before and after the shuffle the join reuses.
    """
    keyed_docs = docs.select(document_key(*extra_key_cols), struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(selected_keys.select("key"), "key")
        .select("row.*")
    )

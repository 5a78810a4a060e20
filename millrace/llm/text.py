"""Text column expressions shared by several operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    lit,
    make_valid_utf8,
    struct,
    translate,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def ascii_lower(column: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(column, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Return the key for joining results back to their (`doc_id`, `text`) rows, even with null or duplicate ids."""
    # Keep the fields nullable to match a materialised key; otherwise a join would cast the key and reshuffle the texts.
    return struct(
        "doc_id", when(isnotnull("text"), xxhash64("text")).alias("text_hash")
    )

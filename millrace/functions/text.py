"""String normalization for codes, labels and keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lpad,
    ltrim,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    substr,
    substring_index,
    transform,
    trim,
    upper,
)
from pyspark.sql.types import NumericType

# Characters with the Unicode White_Space property. Spark's `trim` removes only the ASCII space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def clean_text(text: Column | str) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return nullif(trim_whitespace(text), lit(""))


def normalize_code(text: Column | str) -> Column:
    """Trim whitespace and convert to uppercase."""
    return upper(trim_whitespace(text))


def word_set(text: Column | str) -> Column:
    """Split on whitespace into a sorted array of distinct uppercase words."""
    return sort_array(
        array_distinct(regexp_extract_all(upper(text), lit(f"[^{WHITESPACE}]+"), 0))
    )


def trigram_set(text: Column | str) -> Column:
    """Return the sorted, distinct character trigrams, with punctuation removed and each word padded by a space."""
    padded = concat(
        lit(" "), trim(regexp_replace(text, r"[^\p{L}\p{N}]+", " ")), lit(" ")
    )
    starts = sequence(lit(1), length(padded))
    trigrams = transform(starts, lambda start: substr(padded, start, lit(3)))
    return sort_array(
        array_distinct(F.filter(trigrams, lambda trigram: length(trigram) == 3))
    )


def document_key(number: Column | str) -> Column:
    """Zero-pad a document number to the ERP's width of ten characters."""
    return lpad(number, 10, "0")


def normalize_item_number(number: Column | str) -> Column:
    """Zero-pad an item number to the ERP's width of six characters."""
    return lpad(number, 6, "0")


def material_key(number: Column | str) -> Column:
    """Strip whitespace and leading zeros from a material number, giving a join key for sources that pad differently."""
    return ltrim(trim_whitespace(number), lit("0"))


def pack_pair(first_col: str, second_col: str) -> Column:
    """Encode two string columns as one string, which is half the shuffle size of a struct and sorts much faster.

    Both lengths are appended, so distinct pairs never collide regardless of content. A null's length is omitted.
    """
    parts = (
        col(first_col),
        col(second_col),
        lit(":"),
        length(first_col),
        lit(":"),
        length(second_col),
    )
    return concat_ws("", *(part.cast("string") for part in parts))


def unpack_pair(packed_col: str, first_col: str, second_col: str) -> list[Column]:
    """Decode a `pack_pair` column into two columns with the given names."""
    lengths = substring_index(packed_col, ":", -2)
    first_length, second_length = (
        substring_index(lengths, ":", side).try_cast("int") for side in (1, -1)
    )
    return [
        substr(packed_col, lit(1), first_length).alias(first_col),
        substr(packed_col, coalesce(first_length, lit(0)) + 1, second_length).alias(
            second_col
        ),
    ]


def column_as_string(df: DataFrame, name: str) -> Column:
    """Cast an identifier column to string. Numbers are cast to long first to avoid scientific notation like `1.2E9`."""
    if isinstance(df.select(name).schema[0].dataType, NumericType):
        return col(name).try_cast("long").cast("string")
    return col(name).cast("string")

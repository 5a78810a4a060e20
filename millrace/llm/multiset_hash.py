"""Homomorphic multiset hashing of a document's paragraphs, using only built-in Spark functions.

Each paragraph is hashed to a wide vector, and the fingerprint is the element-wise sum of these vectors modulo 2^32
(Bellare and Micciancio, 1997). It depends on the paragraphs and their counts but not on their order, and it can be
updated incrementally for inserted or deleted paragraphs without reading the rest of the text.

The vector has two kinds of lanes. Uniform lanes distinguish different multisets. Sign lanes add 1 or -1 per paragraph;
they are a random projection of the paragraph counts, so their cosine similarity estimates that of the counts. No text
is long enough to overflow them. The hash protects against accidental collisions, not adversarial ones.

A paragraph is a non-blank line, hashed without normalization. Null or blank text has no paragraphs and an all-zero
fingerprint. All operations are row-level column expressions: there is no shuffle, duplicate rows get the same result,
empty input gives empty output and column names cannot conflict. Time and memory are linear in the text length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    greatest,
    least,
    lit,
    lower,
    pmod,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    split,
    sqrt,
    substr,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from millrace.llm.text import WORD_PATTERN, sanitize_text

_LANE_BITS = 32
_MODULUS = 1 << _LANE_BITS


@dataclass(frozen=True)
class MultisetHash:
    """Multiset hash configuration. A fingerprint is an array of longs: the uniform lanes followed by the sign lanes.

    `separator` is the regular expression used to split text into paragraphs.
    """

    uniform_lanes: int = 32
    sign_lanes: int = 128
    separator: str = r"\r?\n"

    def of_text(self, text: Column | str) -> Column:
        """Compute the fingerprint of `text`."""
        paragraphs = F.filter(
            split(sanitize_text(text), self.separator),
            lambda paragraph: paragraph.rlike(WORD_PATTERN),
        )
        digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))
        zeros = array_repeat(lit(0).cast("long"), self.uniform_lanes + self.sign_lanes)

        def add_paragraph(acc: Column, digest: Column) -> Column:
            return transform(acc, lambda total, lane: total + self._entry(digest, lane))

        return aggregate(digests, zeros, add_paragraph, lambda acc: self._reduced(acc))

    def insert(self, fingerprint: Column | str, text: Column | str) -> Column:
        """Return the fingerprint after inserting the paragraphs of `text` at any position."""
        return self._reduced(
            zip_with(
                fingerprint, self.of_text(text), lambda current, added: current + added
            )
        )

    def delete(self, fingerprint: Column | str, text: Column | str) -> Column:
        """Return the fingerprint after removing one occurrence of each paragraph of `text`."""
        return self._reduced(
            zip_with(
                fingerprint,
                self.of_text(text),
                lambda current, removed: current - removed,
            )
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the cosine similarity of two texts' paragraph counts, clamped to [0, 1].

        Equal fingerprints score exactly 1. The standard error is at most 1 / sqrt(sign_lanes).
        """

        def dot(u: Column, v: Column) -> Column:
            products = zip_with(self._signs(u), self._signs(v), lambda a, b: a * b)
            return aggregate(products, lit(0.0), lambda acc, x: acc + x)

        cosine = try_divide(dot(left, right), sqrt(dot(left, left) * dot(right, right)))
        return when(left == right, 1.0).otherwise(
            least(greatest(cosine, lit(0.0)), lit(1.0))
        )

    def as_hex(self, fingerprint: Column | str) -> Column:
        """Format a fingerprint as a lowercase hex string, zero-padding each lane to its full width."""
        lanes = transform(
            fingerprint, lambda value: substr(F.hex(value + _MODULUS), lit(2))
        )
        return lower(array_join(lanes, ""))

    def _entry(self, digest: Column, lane: Column) -> Column:
        lane_hash = xxhash64(lane, digest)
        return when(
            lane < self.uniform_lanes, shiftrightunsigned(lane_hash, 64 - _LANE_BITS)
        ).otherwise(shiftright(lane_hash, 63).bitwiseOR(1))

    def _reduced(self, sums: Column) -> Column:
        return transform(sums, lambda total: pmod(total, lit(_MODULUS)))

    def _signs(self, fingerprint: Column) -> Column:
        """Extract the sign lanes and sign-extend them to recover the signed sums."""
        lanes = F.slice(fingerprint, self.uniform_lanes + 1, self.sign_lanes)
        return transform(
            lanes,
            lambda value: shiftright(
                shiftleft(value, 64 - _LANE_BITS), 64 - _LANE_BITS
            ),
        )

"""Licence notice detection with a positional index of rare words, using only built-in Spark functions.

A template matches at the position of its first key phrase if its other key phrases and enough of its words occur
within a few words of their expected positions. This tolerates filled-in names, rewrapped lines and comment markers,
but not an insertion such as "not" inside a key phrase.

Only each template's highest-IDF words are indexed: two more than a match is allowed to omit, which guarantees no false
negatives. Each word of a text is looked up in the index, and each posting implies a start position for its template.
Key phrases and word coverage are verified only where two postings agree on the start.

Building the index scans the corpus once and collects one count per template word. The index is embedded in the query
plan, so scanning is a row-level expression with no shuffle and no skew from duplicates or frequent words.

Null or blank text has no words and no matches. All matches are returned, including overlapping ones. Duplicate rows
each count towards document frequencies; these affect performance only, so an index built on an empty table returns the
same results. IDF ties are broken by position in the template. Time and memory are roughly linear in text length.
Only the text column is read and none is added, so column names cannot collide.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    col,
    exists,
    explode,
    flatten,
    forall,
    from_json,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from millrace.llm.licence_templates import TEMPLATES, Template
from millrace.llm.text import ascii_lower, sanitize_text

# Lowercase letters, digits and non-ASCII characters. Java matches this much faster than the equivalent negated class.
_WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"

# A candidate packs a template id and a start position into one long, as Spark sorts and deduplicates longs faster than
# structs. The start is biased to the middle of its range because it can be negative if a notice lacks its first words.
_START_BITS = 40
_START_BIAS = 1 << _START_BITS - 1

_PATTERNS_SCHEMA = "array<struct<label: string, relevance: double, words: array<string>, phrases: array<array<int>>, n_needed: int>>"
_BUCKETS_SCHEMA = "array<map<string, array<bigint>>>"


@dataclass(frozen=True)
class Pattern:
    """A tokenized template: its `words`, the word offsets of each key phrase, and the word count a match requires."""

    label: str
    relevance: float
    words: list[str]
    phrases: list[list[int]]
    n_needed: int

    @classmethod
    def of(cls, template: Template, min_coverage: float) -> Pattern:
        words, phrases = [], []
        for i, part in enumerate(
            re.split("[{}]", template.text.encode().lower().decode())
        ):
            part_words = re.findall(_WORD_PATTERN, part)
            if i % 2 and part_words:
                phrases.append(list(range(len(words), len(words) + len(part_words))))
            words += part_words
        if len(words) < 2 or not phrases:
            raise ValueError(
                f"a template needs two words and a key phrase in braces: {template.text!r}"
            )
        n_needed = max(
            2, sum(map(len, phrases)), math.ceil(round(min_coverage * len(words), 9))
        )
        return cls(template.label, template.relevance, words, phrases, n_needed)

    def rarest_offsets(self, idf: Mapping[str, float]) -> list[int]:
        """Return the offsets of the highest-IDF words, enough that every match contains at least two of them."""
        offsets_by_idf = sorted(
            range(len(self.words)), key=lambda offset: -idf[self.words[offset]]
        )
        return offsets_by_idf[: len(self.words) - self.n_needed + 2]


@dataclass(frozen=True)
class LicenceIndex:
    """Inverted index from words to (template, offset) `postings`. Matched words may be `max_drift` positions off."""

    patterns: Sequence[Pattern]
    postings: Mapping[str, Sequence[tuple[int, int]]]
    max_drift: int

    def scan(self, text: Column | str) -> Column:
        """Return a struct of the text's `n_words` and its `matches`, ordered by template and then by position.

        Each match has the `template` id, the `label`, the 0-based `word` position of its first key phrase, and a
        `score`: the fraction of template words matched, multiplied by the template's relevance.
        """
        patterns = _typed_literal(list(map(asdict, self.patterns)), _PATTERNS_SCHEMA)

        def scan_words(words: Column) -> Column:
            def verify(candidate: Column) -> Column:
                template_id = shiftright(candidate, _START_BITS).cast("int")
                start = (candidate % (1 << _START_BITS) - _START_BIAS).cast("int")
                return _bind_once(
                    patterns[template_id],
                    lambda pattern: self._verified(words, start, template_id, pattern),
                )

            matches = array_compact(transform(self._candidates(words), verify))
            return struct(
                size(words).cast("long").alias("n_words"), matches.alias("matches")
            )

        return _bind_once(tokenize_words(text), scan_words)

    def _candidates(self, words: Column) -> Column:
        """Return the packed candidates near the positions where two postings agree on a template's start."""

        def lookup_hits(word: Column, position: Column) -> Column:
            return when(
                word.isin(*self.postings),
                transform(self._places_of(word), lambda base: base + position),
            )

        def filter_paired(hits: Column) -> Column:
            return F.filter(
                hits, lambda hit, i: get(hits, i + 1) - hit <= 2 * self.max_drift
            )

        hits = sort_array(flatten(array_compact(transform(words, lookup_hits))))
        nearby = transform(
            _bind_once(hits, filter_paired),
            lambda hit: sequence(hit - self.max_drift, hit + self.max_drift),
        )
        return array_distinct(flatten(nearby))

    def _places_of(self, word: Column) -> Column:
        """Return the packed candidates for a word at position 0. Uses hash buckets, as Spark map lookups are linear."""
        buckets: list[dict] = [{} for _ in self.postings]
        for term, postings in self.postings.items():
            candidates = [
                (template_id << _START_BITS) + _START_BIAS - offset
                for template_id, offset in postings
            ]
            buckets[crc32(term.encode()) % len(buckets)][term] = candidates
        return _typed_literal(buckets, _BUCKETS_SCHEMA)[
            (F.crc32(word.cast("binary")) % len(buckets)).cast("int")
        ][word]

    def _verified(
        self, words: Column, start: Column, template_id: Column, pattern: Column
    ) -> Column:
        """Return the match for a template starting at word position `start`, or null if it does not match."""
        drifts = lit(sorted(range(-self.max_drift, self.max_drift + 1), key=abs))

        def has_word(offset: Column, drift: Column | int) -> Column:
            return get(words, start + offset + drift).eqNullSafe(
                pattern["words"][offset]
            )

        def has_phrase(offsets: Column, drift: Column | int) -> Column:
            return forall(offsets, lambda offset: has_word(offset, drift))

        def build_match(n_matched: Column) -> Column:
            match = struct(
                template_id.alias("template"),
                pattern["label"].alias("label"),
                (start + pattern["phrases"][0][0]).cast("long").alias("word"),
                (pattern["relevance"] * n_matched / size(pattern["words"])).alias(
                    "score"
                ),
            )
            return when(n_matched >= pattern["n_needed"], match)

        has_all_phrases = forall(
            pattern["phrases"],
            lambda phrase: exists(drifts, lambda drift: has_phrase(phrase, drift)),
        )
        matched = F.filter(
            pattern["words"],
            lambda _, offset: exists(drifts, lambda drift: has_word(offset, drift)),
        )
        return when(
            has_phrase(pattern["phrases"][0], 0) & has_all_phrases,
            _bind_once(size(matched), build_match),
        )


def build_index(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
    max_drift: int = 4,
) -> LicenceIndex:
    """Index the templates by the words that are rarest in the corpus's `text` column.

    A match requires `min_coverage` of its template's words, each within `max_drift` words of its expected position.
    """
    if not templates or not 0 <= min_coverage <= 1 or max_drift < 0:
        raise ValueError(
            "an index needs a template, a coverage from 0 to 1 and a drift that is not negative"
        )
    patterns = [Pattern.of(template, min_coverage) for template in templates]
    idf = compute_idf(
        documents, sorted({word for pattern in patterns for word in pattern.words})
    )
    postings = defaultdict(list)
    for template_id, pattern in enumerate(patterns):
        for offset in pattern.rarest_offsets(idf):
            postings[pattern.words[offset]].append((template_id, offset))
    return LicenceIndex(patterns, dict(postings), max_drift)


def compute_idf(documents: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Compute the smoothed inverse document frequency of each vocabulary word over all rows."""
    # Add an empty-string sentinel to every row so that the same pass also yields the row count.
    doc_words = documents.select(
        explode(array_union(tokenize_words("text"), lit([""]))).alias("word")
    )
    counts = dict(
        doc_words.where(col("word").isin("", *vocabulary))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: math.log((counts.get("", 0) + 1) / (counts.get(word, 0) + 1))
        for word in vocabulary
    }


def tokenize_words(text: Column | str) -> Column:
    """Split text into words, lowercasing ASCII letters only."""
    text = sanitize_text(text)
    # For ASCII-only text, `lower` gives the same result and is much faster.
    lowered = when(octet_length(text) == length(text), lower(text)).otherwise(
        ascii_lower(text)
    )
    return regexp_extract_all(lowered, lit(_WORD_PATTERN), 0)


def distinct_labels(matches: Column) -> Column:
    """Return the sorted distinct labels of an array of matches."""
    return sort_array(array_distinct(matches["label"]))


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it for each element of an array."""
    return transform(array(value), body)[0]


def _typed_literal(value: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)

"""Tokenization and feature extraction for scoring spans of a text, represented as integer arrays.

Each feature is a hash of characters or character classes. Prefix sums give the hash of any substring in constant time,
so tokens and spans are never materialized as Python strings, except for the few numbers that need checksum validation.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd

from millrace.llm.pii_spans import KINDS, get_validated_kind
from millrace.llm.pii_words import CUE_CLASSES, LINKING_WORDS, WORD_CLASSES
from millrace.llm.semi_crf import CLOSING, INSIDE, OPENING

# Number of tokens on each side of a span that can affect its score.
CONTEXT_TOKENS = 5

# Any large odd number works as the hash base.
_HASH_BASE = 0x9E3779B97F4A7C15
# Caseless letters from this code point up belong to scripts without spaces between words, so each is its own token.
_FIRST_CJK_CODE_POINT = 0x2E80
_MAX_CODE_POINT = 0xFFFF
_MIN_KEY_LENGTH = 16
_URL_CREDENTIALS_PATTERN = re.compile(r"://[^\s/@:]*+:[^\s/@]++@")
_LINKING_WORD_CLASS = WORD_CLASSES.index(LINKING_WORDS) + 1


def _classify_char(char: str) -> str:
    """Return the character class: `A`, `a`, `9`, a space, `~` for a non-ASCII symbol, or else the character itself."""
    if char.isupper():
        return "A"
    if char.islower() or (
        unicodedata.category(char)[0] in "LM" and ord(char) < _FIRST_CJK_CODE_POINT
    ):
        return "a"
    if char.isspace() and char != "\n":
        return " "
    return (
        "9"
        if char.isdecimal()
        else "'" if char == "’" else char if char.isascii() else "~"
    )


def _build_ascii_table(values: dict[str, int]) -> np.ndarray:
    return np.array([values.get(chr(code), 0) for code in range(128)], np.uint8)


_CHAR_CLASS_TABLE = np.array(
    [ord(_classify_char(chr(code))) for code in range(_MAX_CODE_POINT + 1)], np.uint8
)
_LOWERCASE_TABLE = np.array(
    [ord(chr(code).lower()[0]) for code in range(_MAX_CODE_POINT + 1)], np.uint16
)
# Bit flags for the character classes a token can contain. The first three are word characters; the rest are connectors.
_CHAR_FLAG_TABLE = _build_ascii_table(
    {
        "A": 1,
        "a": 2,
        "9": 4,
        "@": 8,
        ".": 16,
        "-": 32,
        "_": 32,
        "/": 64,
        "+": 64,
        "%": 64,
        ":": 128,
    }
)
_WORD_BITS = 7


@dataclass(frozen=True)
class Tokens:
    """A tokenized text: its code points, character classes, and token offsets (`starts` and `ends`).

    A token is an alphanumeric run including any connecting punctuation, a newline, or any other single symbol.
    """

    text: str
    codes: np.ndarray
    classes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, text: str) -> Tokens:
        codes = _to_code_points(text)
        classes = _CHAR_CLASS_TABLE.take(codes)
        char_flags = _CHAR_FLAG_TABLE.take(classes)
        is_colon = classes == ord(":")
        is_word = char_flags & _WORD_BITS != 0
        # An apostrophe is a connector in O'Neil but not in Neil's. A colon is one only in IPv6-like sequences.
        is_connector = (char_flags > _WORD_BITS) & ~is_colon
        is_connector[:-1] |= (classes[:-1] == ord("'")) & (classes[1:] == ord("A"))
        # Split at the `@` after URL credentials so the password and host are separate tokens.
        is_connector[
            [match.end() - 1 for match in _URL_CREDENTIALS_PATTERN.finditer(text)]
        ] = False
        is_word[1:-1] |= is_connector[1:-1] & is_word[:-2] & is_word[2:]
        colons = np.flatnonzero(is_colon)
        between_colons = np.minimum(
            colons[:-1, None] + np.arange(1, 5), colons[1:, None] - 1
        )
        is_ipv6_like = (np.diff(colons) == 1) | (np.diff(colons) <= 5) & is_word[
            between_colons
        ].all(axis=1)
        is_word[colons[:-1][is_ipv6_like]] = is_word[colons[1:][is_ipv6_like]] = True

        is_boundary = np.pad(~(is_word[1:] & is_word[:-1]), 1, constant_values=True)
        is_non_space = classes != ord(" ")
        starts = np.flatnonzero(is_non_space & is_boundary[:-1])
        inclusive_ends = np.flatnonzero(is_non_space & is_boundary[1:])
        return cls(text, codes, classes, starts, inclusive_ends + 1)

    def window(self, start: int, stop: int) -> Tokens:
        """Return the tokens in `[start, stop)` as a standalone text, with offsets rebased to zero."""
        starts = self.starts[start:stop]
        ends = self.ends[start:stop]
        char_slice = slice(starts[0], ends[-1])
        return Tokens(
            self.text[char_slice],
            self.codes[char_slice],
            self.classes[char_slice],
            starts - starts[0],
            ends - starts[0],
        )


class Lexicon:
    """Case-insensitive lookup from word to class ID: a 1-based index into `WORD_CLASSES`, or the common-word class."""

    def __init__(self, common_words: Iterable[str]) -> None:
        word_lists = list(enumerate([*WORD_CLASSES, common_words], 1))
        class_by_word = {
            word.lower(): class_id
            for class_id, words in reversed(word_lists)
            for word in words
        }
        codes = _to_code_points("".join(class_by_word))
        ends = np.cumsum(list(map(len, class_by_word)))
        hashes = _PolynomialHasher(len(codes)).over(codes)(
            np.append(0, ends[:-1]), ends
        )
        self._classes = pd.Series(class_by_word.values(), hashes).groupby(level=0).min()

    def classes(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the class ID for each word hash, or 0 for unknown words."""
        return self._classes.reindex(word_hashes, fill_value=0).to_numpy()


class TextLattice:
    """Precomputed token features and on-demand span features for a text. See `semi_crf.Lattice`."""

    def __init__(self, tokens: Tokens, lexicon: Lexicon) -> None:
        classes = tokens.classes
        starts = tokens.starts
        ends = tokens.ends
        hasher = _PolynomialHasher(len(classes))
        is_run_start = np.append(True, classes[1:] != classes[:-1])
        hash_lowercase = hasher.over(_LOWERCASE_TABLE.take(tokens.codes))
        self._tokens = tokens
        self._digits = np.flatnonzero(classes == ord("9"))
        self._runs = np.cumsum(is_run_start, dtype=np.int32) - 1
        self._pattern = hasher.over(classes)
        self._run_pattern = hasher.over(classes[is_run_start])

        self._words = hash_lowercase(starts, ends)
        self._types, unique_hashes = pd.factorize(
            _combine_hashes(self._words, self._pattern(starts, ends))
        )
        example_indices = np.empty(len(unique_hashes), np.int64)
        example_indices[self._types] = np.arange(len(starts))
        char_flags = np.bitwise_or.reduceat(_CHAR_FLAG_TABLE.take(classes), starts)[
            example_indices
        ]
        starts = starts[example_indices]
        ends = ends[example_indices]
        has_few_runs = self._runs[ends - 1] - self._runs[starts] < 5
        shapes = np.where(has_few_runs, self._shape(starts, ends), char_flags)
        # Classify identifiers such as `db_password`, `X-Api-Key` or `lastName` by their last word if it is a cue word.
        last_word_classes = lexicon.classes(
            hash_lowercase(_last_word_starts(classes, starts, ends), ends)
        )
        ends_with_cue = (last_word_classes > 0) & (
            last_word_classes <= len(CUE_CLASSES)
        )
        word_classes = np.where(
            ends_with_cue,
            last_word_classes,
            lexicon.classes(self._words[example_indices]),
        )
        self._cue_classes = np.where(word_classes <= len(CUE_CLASSES), word_classes, 0)
        self._sorts = _combine_hashes(
            word_classes, shapes, np.minimum(ends - starts, 4)
        )
        # Many API keys have an issuer-specific prefix and a fixed length.
        prefix_hashes = hash_lowercase(starts, np.minimum(starts + 3, ends))
        length_buckets = _log_bucket(ends - starts)
        self._openings = _combine_hashes(prefix_hashes, length_buckets) * (
            ends - starts >= _MIN_KEY_LENGTH
        )
        self.type_features = _stack_features(
            self._words[example_indices],
            shapes,
            word_classes,
            self._sorts,
            _combine_hashes(char_flags, length_buckets),
            hash_lowercase(starts, np.minimum(starts + 4, ends)),
            self._openings,
            hash_lowercase(np.maximum(starts, ends - 3), ends),
            hash_lowercase(np.maximum(starts, ends - 5), ends),
        )
        self.is_break = classes[tokens.starts] == ord("\n")
        self.roles = self._roles(
            may_cue=(
                (char_flags & _WORD_BITS != 0) & (word_classes != _LINKING_WORD_CLASS)
            )[self._types]
        )

    def span_features(
        self, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> np.ndarray:
        """Compute span-level and context features for each span, given its first and last token indices."""
        starts = self._tokens.starts[first_indices]
        ends = self._tokens.ends[last_indices]
        n_tokens = last_indices - first_indices + 1
        n_chars = ends - starts
        shapes = self._shape(starts, ends)
        n_digits = np.searchsorted(self._digits, ends) - np.searchsorted(
            self._digits, starts
        )
        validated_kinds = self._checks(
            starts,
            ends,
            (n_digits >= np.where(n_tokens == 1, 4, 9)) & (2 * n_digits >= n_chars),
        )
        n_gaps = np.cumsum(self._tokens.starts != np.roll(self._tokens.ends, 1))
        n_words = n_gaps[last_indices] - n_gaps[first_indices] + 1
        first_categories = self._sorts[self._types[first_indices]]
        last_categories = self._sorts[self._types[last_indices]]
        cue_classes = self._cue_classes[self._types[self._cues[first_indices]]]
        prev_classes, next_classes = (
            self._tokens.classes.take(indices, mode="clip")
            for indices in (starts - 1, ends)
        )
        return _stack_features(
            shapes,
            self._pattern(starts, ends),
            _combine_hashes(n_words, _log_bucket(n_chars)),
            _combine_hashes(n_digits, validated_kinds),
            _combine_hashes(
                validated_kinds,
                (n_tokens > 1)
                & (self._words[first_indices] == self._words[last_indices]),
            ),
            _combine_hashes(first_categories, last_categories, np.minimum(n_words, 3)),
            _combine_hashes(
                cue_classes, self._tokens.classes[starts], n_words == 1, n_digits > 0
            ),
            _combine_hashes(cue_classes, first_categories, n_words == 1),
            self._openings[self._types[first_indices]] * (cue_classes == 0),
            _combine_hashes(prev_classes, next_classes),
        )

    def _roles(self, may_cue: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Return (side, token type IDs) per role: span tokens, boundary neighbours, and the line's two preceding cues."""
        indices = np.arange(len(may_cue))
        prev_indices = np.maximum(indices - 1, 0)
        next_indices = np.minimum(indices + 1, len(indices) - 1)
        nearest = np.maximum.accumulate(np.where(may_cue | self.is_break, indices, 0))[
            prev_indices
        ]
        second_nearest = np.where(self.is_break[nearest], nearest, nearest[nearest])
        self._cues, second_cues = (
            np.maximum(cues, indices - CONTEXT_TOKENS)
            for cues in (nearest, second_nearest)
        )
        tokens_by_side = {
            OPENING: (indices, prev_indices, next_indices, self._cues, second_cues),
            INSIDE: (indices,),
            CLOSING: (indices, prev_indices, next_indices),
        }
        return [
            (side, self._types[tokens])
            for side, roles in tokens_by_side.items()
            for tokens in roles
        ]

    def _shape(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the word shape of each substring: its character classes with consecutive repeats collapsed."""
        return self._run_pattern(self._runs[starts], self._runs[ends - 1] + 1)

    def _checks(
        self, starts: np.ndarray, ends: np.ndarray, is_number: np.ndarray
    ) -> np.ndarray:
        kind_ids = np.zeros(len(starts), np.uint8)
        kinds = (None, *KINDS)
        numeric_spans = zip(
            starts[is_number].tolist(), ends[is_number].tolist(), strict=True
        )
        kind_ids[is_number] = [
            kinds.index(get_validated_kind(self._tokens.text[start:end]))
            for start, end in numeric_spans
        ]
        return kind_ids


class _PolynomialHasher:
    """Polynomial substring hashing, modulo 2^64, for sequences up to a given length."""

    def __init__(self, max_length: int) -> None:
        self._powers, self._inverses = (
            np.full(max_length, base, np.uint64).cumprod()
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )

    def over(self, values: np.ndarray) -> _SubstringHashes:
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[: len(values)], out=prefix_sums[1:])
        return _SubstringHashes(prefix_sums, self._inverses)


@dataclass(frozen=True)
class _SubstringHashes:
    sums: np.ndarray
    inverses: np.ndarray

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverses[starts]


def _to_code_points(text: str) -> np.ndarray:
    """Convert text to code points, clamping those outside the Basic Multilingual Plane to a single value."""
    return np.minimum(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), _MAX_CODE_POINT
    ).astype(np.uint16)


def _last_word_starts(
    classes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the start offset of each token's last word, splitting on `_`, `-`, `.` and camelCase boundaries."""
    prev_classes = classes[:-1]
    next_classes = classes[1:]
    is_separator = (
        (prev_classes == ord("_"))
        | (prev_classes == ord("-"))
        | (prev_classes == ord("."))
    )
    word_starts = np.append(
        0,
        np.flatnonzero(
            is_separator | (prev_classes == ord("a")) & (next_classes == ord("A"))
        )
        + 1,
    )
    return np.maximum(word_starts[np.searchsorted(word_starts, ends) - 1], starts)


def _log_bucket(lengths: np.ndarray) -> np.ndarray:
    """Bucket lengths on a log scale, with two buckets per doubling."""
    return np.frexp(lengths.astype(float) ** 2)[1]


def _combine_hashes(*arrays: np.ndarray) -> np.ndarray:
    """Combine several arrays element-wise into one array of hashes."""
    combined = np.zeros(len(arrays[0]), np.uint64)
    for values in arrays:
        combined = (combined ^ combined >> 31) * np.uint64(_HASH_BASE) + values.astype(
            np.uint64
        )
    return combined


def _stack_features(*features: np.ndarray) -> np.ndarray:
    """Stack features as columns, salting each with its index so equal values in different columns hash differently."""
    return np.column_stack(
        [
            _combine_hashes(values, np.full(len(values), index))
            for index, values in enumerate(features)
        ]
    )

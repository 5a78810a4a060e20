"""Byte-level BPE encoding and decoding using vectorized merge rounds.

The distinct words in a batch of texts are stored in one flat symbol array. Each round finds every word's lowest-ranked
pair by binary search over the sorted pair keys and applies the merges to all words at once. No shuffle is needed, and a
task holds only the vocabulary and a few megabytes of text, or a single longer text.

Null text is treated as empty and has no tokens. A special token's literal string in a text is encoded as that token.
Letters and numbers are classified using Arrow's Unicode tables, which are tested against the tokenizers library. Ties
in rank are merged leftmost first. Runtime is linear in text length, but a very long word is rescanned in every round:
a 200,000-letter word takes seconds. All functions operate on a single column, so duplicate rows get the same result,
empty input produces no rows, and there are no column name collisions.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce

from millrace.llm.batches import map_chunks
from millrace.llm.text import sanitize_text

# Characters with the Unicode White_Space property.
_WHITESPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Fast path: segments matching this pattern are a single word and can skip the Python regex.
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = np.array(
    [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3], dtype=np.uint8
)
_NO_MERGE_RANK = np.iinfo(np.int32).max


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode a text column as token IDs."""
    return map_chunks(sanitize_text(text), vocabulary.encode, "array<int>")


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token IDs to text. Null and unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD."""
    return map_chunks(
        coalesce(ids, array()).cast("array<bigint>"), vocabulary.decode, "string"
    )


def encode_and_decode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of the token `ids` and their `decoded` text, using a single round trip to Python."""

    def encode_and_decode_batch(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["ids", "decoded"]
        )

    return map_chunks(
        sanitize_text(text),
        encode_and_decode_batch,
        "struct<ids: array<int>, decoded: string>",
    )


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Count the tokens in each text without sending the IDs back to the JVM."""
    return map_chunks(
        sanitize_text(text),
        lambda texts: vocabulary.encode(texts).value_lengths(),
        "bigint",
    )


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a tokenizer's JSON file; by default `byte_bpe_50k.json` in the folder that TOKENIZER_DIR names."""
    file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer = json.loads(file.read_text(encoding="utf-8"))
    if not _is_plain_byte_level(tokenizer):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
    ids = tokenizer["model"]["vocab"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in tokenizer["model"]["merges"]
    ]
    special_ids = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}

    alphabet = _byte_alphabet()
    char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
    id_to_bytes = {
        id_: bytes(map(char_to_byte.get, token))
        for token, id_ in ids.items()
        if token not in special_ids
    }
    id_to_bytes |= {id_: token.encode() for token, id_ in special_ids.items()}

    # Append a maximal sentinel key so that binary searches stay in bounds.
    keys = np.array(
        [
            *(ids[left] << 32 | ids[right] for left, right in merges),
            np.iinfo(np.int64).max,
        ]
    )
    return Vocabulary(
        byte_ids=np.array([ids[char] for char in alphabet], dtype=np.int32),
        pair_keys=np.sort(keys),
        pair_ranks=np.argsort(keys).astype(np.int32),
        merged_ids=np.array(
            [ids[left + right] for left, right in merges], dtype=np.int32
        ),
        spellings=pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1)],
            pa.binary(),
        ),
        special_ids=special_ids,
        word_pattern=_pretokenizer_pattern(),
    )


@dataclass(frozen=True)
class Vocabulary:
    """An array-backed tokenizer. `pair_ranks` aligns with the sorted `pair_keys`; `merged_ids` is indexed by rank."""

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    spellings: pa.Array
    special_ids: dict[str, int]
    word_pattern: re.Pattern

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token IDs. Segments and words are deduplicated so that each is processed once."""
        segments = _split_at_spaces(texts)
        distinct_segments = segments.values.dictionary_encode()
        words = self._split(distinct_segments.dictionary)
        distinct_words = words.values.dictionary_encode()
        ids_by_word = self._word_ids(distinct_words.dictionary).take(
            distinct_words.indices
        )
        ids_by_segment = _concat_list_groups(ids_by_word, words.offsets).take(
            distinct_segments.indices
        )
        return _concat_list_groups(ids_by_segment, segments.offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.spellings))
        )
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        joined = pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self.spellings.take(valid_ids).fill_null(b"")
            ),
            b"",
        )
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )

    def _split(self, segments: pa.Array) -> pa.ListArray:
        special_tokens = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = re.compile(
            "(" + ("|".join(map(re.escape, special_tokens)) or "(?!)") + ")"
        )
        find_words = self.word_pattern.findall

        def split_with_special_tokens(segment: str) -> list[str]:
            parts = special_pattern.split(segment)
            return [
                word
                for i, part in enumerate(parts)
                for word in ([part] if i % 2 else find_words(part))
            ]

        if any(
            token.encode() in _to_byte_array(segments)[0].tobytes()
            for token in self.special_ids
        ):
            return pa.array(
                list(map(split_with_special_tokens, segments.to_pylist())),
                pa.list_(pa.string()),
            )
        to_split = pc.indices_nonzero(
            pc.invert(pc.match_substring_regex(segments, _SINGLE_WORD_PATTERN))
        ).to_numpy()
        singletons = pa.ListArray.from_arrays(np.arange(len(segments) + 1), segments)
        return _replace_lists(
            singletons,
            to_split,
            list(map(find_words, segments.take(to_split).to_numpy(False))),
        )

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        special_idx = pc.indices_nonzero(
            pc.is_in(words, pa.array(self.special_ids, pa.string()))
        ).to_numpy()
        return _replace_lists(
            self._merge(words),
            special_idx,
            [[self.special_ids[words[i].as_py()]] for i in special_idx],
        )

    def _merge(self, words: pa.Array) -> pa.ListArray:
        """Apply BPE merges to all words at once. A word leaves the working set when it has no mergeable pairs."""
        data, offsets = _to_byte_array(words)
        symbols = self.byte_ids[data]
        word_idx = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets))
        ranks = self._ranks(symbols, word_idx, np.arange(len(symbols)))
        final_word_idx = [word_idx[:0]]
        final_symbols = [symbols[:0]]
        while len(symbols):
            starts = np.flatnonzero(np.diff(word_idx, prepend=-1))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts),
                np.diff(starts, append=len(word_idx)),
            )
            is_active = min_ranks != _NO_MERGE_RANK
            final_word_idx.append(word_idx[~is_active])
            final_symbols.append(symbols[~is_active])

            merge_positions = _drop_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            symbols[merge_positions] = self.merged_ids[ranks[merge_positions]]
            ranks[merge_positions] = -1
            is_active[merge_positions + 1] = False
            remaining = np.flatnonzero(is_active)
            symbols = symbols[remaining]
            word_idx = word_idx[remaining]
            ranks = ranks[remaining]

            is_merged = ranks == -1
            stale_positions = np.flatnonzero(is_merged | np.roll(is_merged, -1))
            ranks[stale_positions] = self._ranks(symbols, word_idx, stale_positions)

        word_idx = np.concatenate(final_word_idx)
        ends = np.cumsum(np.bincount(word_idx, minlength=len(words)))
        ordered_symbols = np.concatenate(final_symbols)[
            np.argsort(word_idx, kind="stable")
        ]
        return pa.ListArray.from_arrays(np.append(0, ends), ordered_symbols)

    def _ranks(
        self, symbols: np.ndarray, word_idx: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each position."""
        next_pos = np.minimum(positions + 1, len(symbols) - 1)
        keys = symbols[positions].astype(np.int64) << 32 | symbols[next_pos]
        codes, unique_keys = pd.factorize(keys)
        key_idx = np.searchsorted(self.pair_keys, unique_keys)
        ranks = np.where(
            self.pair_keys[key_idx] == unique_keys,
            self.pair_ranks[key_idx],
            _NO_MERGE_RANK,
        )
        return np.where(
            (next_pos > positions) & (word_idx[positions] == word_idx[next_pos]),
            ranks[codes],
            _NO_MERGE_RANK,
        )


def _pretokenizer_pattern() -> re.Pattern:
    """Build the byte-level pre-tokenizer regex that splits text into words. Merges never cross word boundaries."""
    letter = _build_character_class(pc.utf8_is_alpha)
    number = _build_character_class(pc.utf8_is_numeric)
    space = _WHITESPACE
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


def _build_character_class(predicate: Callable[[pa.Array], pa.Array]) -> str:
    """Return the regex character ranges covering all characters that satisfy `predicate`."""
    code_points = np.r_[1:0xD800, 0xE000:0x110000].astype("<u4")
    matches = code_points[predicate(pa.array(code_points.view("<U1"))).to_numpy(False)]
    runs = np.split(matches, np.flatnonzero(np.diff(matches) > 1) + 1)
    return "".join(
        f"{re.escape(chr(run[0]))}-{re.escape(chr(run[-1]))}" for run in runs
    )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (as in `aaaa`), starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]


def _split_at_spaces(texts: pa.Array) -> pa.ListArray:
    """Split each text into segments before spaces not followed by whitespace, which are always word boundaries."""
    data, offsets = _to_byte_array(texts)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[spaces[~np.isin(data[spaces + 1], _WHITESPACE_LEAD_BYTES)]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(np.searchsorted(boundaries, offsets), segments)


def _to_byte_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, and their start offsets followed by the final end offset."""
    _, offsets, data = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, offset_dtype)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _concat_list_groups(lists: pa.ListArray, group_offsets: pa.Array) -> pa.ListArray:
    """Concatenate consecutive lists into groups starting at `group_offsets`."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def _replace_lists(
    lists: pa.ListArray, positions: np.ndarray, replacements: list[list]
) -> pa.ListArray:
    take_indices = np.arange(len(lists))
    take_indices[positions] = len(lists) + np.arange(len(positions))
    return pa.concat_arrays([lists, pa.array(replacements, lists.type)]).take(
        take_indices
    )


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character. Visible Latin-1 maps to itself; other bytes map to U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _is_plain_byte_level(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    unsupported_options = [
        tokenizer.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(flag)
            for token in tokenizer["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
        *(" " in token["content"] for token in tokenizer["added_tokens"]),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )

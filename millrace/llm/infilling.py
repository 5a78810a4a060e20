"""Generate fill-in-the-middle (FIM) training texts (Bavarian et al., 2022) using a wavelet matrix.

Each text is split at two random boundaries into a prefix, middle and suffix, and the middle is moved to the end so that
a left-to-right model learns to infill. The texts in a batch are concatenated into one wavelet matrix of character
classes. Summing rank queries over the delimiter classes gives a text's boundary count, binary search on that sum finds
both split points, and rank queries over all character classes convert byte offsets to code point offsets.

Random values are derived from a hash of the seed and document ID, so reruns and task retries produce the same splits.
No shuffle is needed, and only three integers per text are returned from Python.

Null text is treated as empty. Empty texts are left untransformed, as are texts containing a sentinel, which could not
be restored. Rows with the same ID get the same random values, and a null ID is treated as empty. Equal split points
produce an empty middle. Runtime is linear in text length, and memory use is about six times the text size. Empty input
produces no rows. Input columns with the same names as output columns are overwritten; all others pass through.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from functools import partial
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    left,
    lit,
    sha2,
    struct,
    substr,
    substring_index,
    when,
)

from millrace.llm.batches import map_chunks, to_utf8_buffer
from millrace.llm.text import sanitize_text
from millrace.llm.wavelet import WaveletMatrix

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

# A character's class is assigned to its last byte; any preceding bytes are classed as `_INNER`.
_INNER, _OTHER, _SPACE, _LINE_FEED = range(4)
_BYTE_CLASSES = bytes(
    _LINE_FEED if byte == 10 else _SPACE if byte in b" \t\v\f\r" else _OTHER
    for byte in range(256)
)
# Character classes that terminate each unit type. The end of the text also terminates a unit.
UNIT_DELIMITERS = {
    "line": (_LINE_FEED,),
    "word": (_SPACE, _LINE_FEED),
    "character": (_OTHER, _SPACE, _LINE_FEED),
}

_SPLIT_FIELDS = ("n_units", "prefix_chars", "middle_chars")


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that precede the prefix, suffix and middle.

    Sentinels must not overlap themselves or each other, or a spurious one could form where two parts are joined.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        has_substring = any(a in b for a, b in permutations(tokens, 2))
        has_overlap = any(
            b.startswith(a[i:])
            for a, b in product(tokens, tokens)
            for i in range(1, len(a))
        )
        if has_substring or has_overlap:
            raise ValueError(f"the sentinels {tokens} overlap")


def fill_in_middle(
    documents: DataFrame,
    seed: int,
    unit: str = "line",
    cut_percent: int = 100,
    suffix_first_percent: int = 50,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Add the FIM training text `output` and its format `form` to each (`doc_id`, `text`) row.

    `cut_percent` percent of the texts are split at `unit` boundaries (see `UNIT_DELIMITERS`), and
    `suffix_first_percent` percent of those place the suffix before the prefix. Also adds `n_units` and the code point
    lengths `prefix_chars` and `middle_chars`. Both lengths are null for untransformed texts.
    """
    if unit not in UNIT_DELIMITERS:
        raise ValueError(f"unit must be one of {', '.join(UNIT_DELIMITERS)}")
    text = sanitize_text("text")
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    split_rand_a, split_rand_b, fim_rand, order_rand = (
        conv(digest.substr(pos, 8), 16, 10).cast("long") for pos in (1, 9, 17, 25)
    )

    split_input = struct(
        text.alias("text"), split_rand_a.alias("one"), split_rand_b.alias("other")
    )
    splits = map_chunks(
        split_input,
        partial(find_cuts, unit=unit),
        ", ".join(f"{name} bigint" for name in _SPLIT_FIELDS),
    )
    is_plain = (text == "") | (fim_rand % 100 >= cut_percent)
    for sentinel in astuple(sentinels):
        is_plain |= text.contains(sentinel)
    form = (
        when(is_plain, PLAIN)
        .when(order_rand % 100 < suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    return (
        documents.withColumns(
            {"form": form} | {name: splits[name] for name in _SPLIT_FIELDS}
        )
        .withColumns(
            {
                name: when(col("form") != PLAIN, col(name))
                for name in ("prefix_chars", "middle_chars")
            }
        )
        .withColumn("output", _format_fim_text(text, sentinels))
    )


def restore_original_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from the `output` column of `fill_in_middle`."""
    head = substring_index(output, sentinels.middle, 1)
    middle = substring_index(output, sentinels.middle, -1)

    def extract_part(start_sentinel: str, end_sentinel: str) -> Column:
        return substring_index(
            substring_index(head, start_sentinel, -1), end_sentinel, 1
        )

    prefix = extract_part(sentinels.prefix, sentinels.suffix)
    suffix = extract_part(sentinels.suffix, sentinels.prefix)
    return when(form == PLAIN, output).otherwise(concat(prefix, middle, suffix))


def find_cuts(rows: pa.StructArray, unit: str) -> pa.StructArray:
    """Return the unit count and prefix and middle lengths of each `text`, given random values `one` and `other`."""
    data, offsets = to_utf8_buffer(rows.field("text"))
    matrix = WaveletMatrix(_classes(data), n_bits=2)
    starts = offsets[:-1]
    ends = offsets[1:]
    delimiters = UNIT_DELIMITERS[unit]

    # The last character always terminates a unit, regardless of its class.
    n_units = matrix.count(delimiters, starts, np.maximum(starts, ends - 1)) + (
        ends > starts
    )
    units_before_split = np.sort(
        [rows.field(name).to_numpy() % (n_units + 1) for name in ("one", "other")],
        axis=0,
    )
    middle_starts, middle_ends = (
        matrix.select(delimiters, starts, ends, count) for count in units_before_split
    )
    lengths = [
        matrix.count(UNIT_DELIMITERS["character"], start, end)
        for start, end in ((starts, middle_starts), (middle_starts, middle_ends))
    ]
    return pa.StructArray.from_arrays([n_units, *lengths], _SPLIT_FIELDS)


def _classes(data: bytes) -> np.ndarray:
    classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8).copy()
    is_continuation_byte = np.frombuffer(data, np.uint8) >> 6 == 0b10
    classes[:-1][is_continuation_byte[1:]] = _INNER
    return classes


def _format_fim_text(text: Column, sentinels: Sentinels) -> Column:
    prefix_len = col("prefix_chars").cast("int")
    middle_len = col("middle_chars").cast("int")
    form = col("form")
    prefix = concat(lit(sentinels.prefix), left(text, prefix_len))
    middle = concat(lit(sentinels.middle), substr(text, prefix_len + 1, middle_len))
    suffix = concat(lit(sentinels.suffix), substr(text, prefix_len + middle_len + 1))
    return (
        when(form == PREFIX_FIRST, concat(prefix, suffix, middle))
        .when(form == SUFFIX_FIRST, concat(suffix, prefix, middle))
        .otherwise(text)
    )

"""Format preference pairs for training: one prompt, plus chosen and rejected completions with loss masks.

The prompt is the longest common prefix of turns in the two conversations, and is rendered once. The remaining turns on
each side form its completion, whose loss mask covers only the assistant's text and end-of-turn markers.

Turn numbers are only used to order each side; turns at the same position match if their role and text are equal. Each
pair is one training example, so it is aggregated into one row with a single shuffle, regardless of its length, and must
fit in task memory. For pairs that may not, `turns_per_row` ranks turns with a distributed sort and emits bounded chunks.

Null text defaults to empty, a null role to `unknown`, and a null turn number to -1. Duplicate rows are removed, and
ties on turn number are broken by role and text. A turn with a null pair ID forms its own pair. A side that is missing,
or that ends at the divergence point, has an empty completion. Empty inputs produce no rows. Other columns are ignored
and cannot cause name collisions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    length,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from millrace.llm.batches import map_chunks
from millrace.llm.bpe import Vocabulary
from millrace.llm.text import sanitize_text
from millrace.operators.joins import attach, semi_join
from millrace.operators.running import with_running_total
from millrace.sources.scratch import materialize

_SIDES = ("chosen", "rejected")
_TURN_ORDER = ("turn", "role", "text")
_TOKEN_COLUMNS = {
    "prompt_ids": "array<int>",
    "chosen_ids": "array<int>",
    "chosen_token_mask": "array<boolean>",
    "rejected_ids": "array<int>",
    "rejected_token_mask": "array<boolean>",
}


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around each turn, and the role whose turns contribute to the loss."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of (`role`, `text`) structs as a single string."""
        return array_join(transform(turns, lambda turn: concat(*self._parts(turn))), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask as (`start`, `end`) spans of the rendered text, in code points, end exclusive.

        Offsets are computed from lengths rather than by searching, so literal delimiters in a text cannot shift them.
        """

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            header_len, body_len, separator_len = map(length, self._parts(turn))
            start = acc["length"] + header_len
            span = struct(start.alias("start"), (start + body_len).alias("end"))
            spans = when(
                turn["role"] == self.trained_role, array_append(acc["spans"], span)
            )
            return struct(
                (start + body_len + separator_len).alias("length"),
                spans.otherwise(acc["spans"]).alias("spans"),
            )

        initial = struct(lit(0), array()).cast(
            "struct<length: int, spans: array<struct<start: int, end: int>>>"
        )
        return aggregate(turns, initial, accumulate_spans)["spans"]

    def _parts(self, turn: Column) -> tuple[Column, Column, Column]:
        header = concat(lit(self.before_role), turn["role"], lit(self.after_role))
        return header, concat(turn["text"], lit(self.end_of_turn)), lit(self.after_turn)


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int | None = None,
) -> DataFrame:
    """Build preference pairs from two DataFrames of (`pair_id`, `turn`, `role`, `text`).

    Returns one row per `pair_id`, with the rendered `prompt`, `chosen` and `rejected` texts, their turn counts,
    `chosen_mask` and `rejected_mask`. A row is `trainable` if both completions contain a turn from the trained role.

    If `turns_per_row` is set, longer pairs are split into multiple rows, indexed by `piece`, whose texts concatenate
    to the full pair. These rows are never `trainable`.
    """
    turns_df = _turns(chosen, "chosen").unionByName(_turns(rejected, "rejected"))
    if turns_per_row is None:
        chunks_df = _collect_turns_unchunked(turns_df, template.trained_role)
    else:
        max_turn_count = greatest(*(count_if(col("side") == side) for side in _SIDES))
        turn_counts_df = turns_df.groupBy("pair").agg(max_turn_count.alias("n_turns"))
        long_pairs_df = materialize(
            turn_counts_df.where(col("n_turns") > turns_per_row).select("pair")
        )
        chunks_df = _collect_turns_unchunked(
            attach(turns_df, long_pairs_df, "pair", how="left_anti"),
            template.trained_role,
        ).unionByName(
            _collect_turns_chunked(
                semi_join(turns_df, long_pairs_df, "pair"),
                template.trained_role,
                turns_per_row,
            )
        )

    def is_prompt_turn(_: Column, index: Column) -> Column:
        return col("fork").isNull() | (col("offset") + index < col("fork"))

    has_response = [col(f"last_{side}_answer") >= col("fork") for side in _SIDES]
    split_df = chunks_df.select(
        "pair.pair_id",
        "piece",
        coalesce(col("is_whole") & has_response[0] & has_response[1], lit(False)).alias(
            "trainable"
        ),
        F.filter("chosen", is_prompt_turn).alias("prompt"),
        *(
            F.filter(side, lambda turn, index: ~is_prompt_turn(turn, index)).alias(side)
            for side in _SIDES
        ),
    )
    return split_df.select(
        "pair_id",
        "piece",
        *(template.render(col(part)).alias(part) for part in ("prompt", *_SIDES)),
        *(template.mask(col(side)).alias(f"{side}_mask") for side in _SIDES),
        *(size(part).alias(f"n_{part}_turns") for part in ("prompt", *_SIDES)),
        "trainable",
    )


def with_tokens(pairs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add token `_ids` columns for the prompt and both completions, and an aligned `_token_mask` per completion.

    Completions are split at their mask boundaries before encoding, so no token crosses a boundary.
    """

    def tokenize(batch: pa.StructArray) -> pa.StructArray:
        fields = [vocabulary.encode(batch.field("prompt"))]
        for side in _SIDES:
            fields += _encode_with_masks(
                batch.field(side), batch.field(f"{side}_mask"), vocabulary
            )
        return pa.StructArray.from_arrays(fields, list(_TOKEN_COLUMNS))

    inputs = struct("prompt", *_SIDES, *(f"{side}_mask" for side in _SIDES))
    tokens = map_chunks(
        inputs,
        tokenize,
        ", ".join(f"{name} {data_type}" for name, data_type in _TOKEN_COLUMNS.items()),
    )
    return pairs_df.withColumns({name: tokens[name] for name in _TOKEN_COLUMNS})


def _encode_with_masks(
    texts: pa.Array, masks: pa.Array, vocabulary: Vocabulary
) -> list[pa.ListArray]:
    """Return each text's token IDs and token mask. Segments alternate between outside and inside the mask spans."""

    def split_at_spans(text: str, spans: list[dict]) -> list[str]:
        boundaries = [
            0,
            *(span[key] for span in spans for key in ("start", "end")),
            None,
        ]
        return [text[start:end] for start, end in pairwise(boundaries)]

    segments = pa.array(
        map(split_at_spans, texts.to_pylist(), masks.to_pylist()), pa.list_(pa.string())
    )
    encoded = vocabulary.encode(segments.values)
    segment_offsets = segments.offsets.to_numpy()
    is_in_span = (
        np.arange(len(encoded))
        - np.repeat(segment_offsets[:-1], np.diff(segment_offsets))
    ) % 2 == 1
    flat_arrays = encoded.values, np.repeat(is_in_span, encoded.value_lengths())
    return [
        pa.ListArray.from_arrays(encoded.offsets.take(segment_offsets), values)
        for values in flat_arrays
    ]


def _turns(conversations_df: DataFrame, side: str) -> DataFrame:
    """Normalize one side's turns. The `pair` key is a struct, so it compares equal even when its fields are null."""
    surrogate_key = when(
        isnull("pair_id"), xxhash64(col("turn").cast("long"), "role", "text")
    )
    return conversations_df.select(
        struct("pair_id", surrogate_key.alias("stand_in")).alias("pair"),
        lit(side).alias("side"),
        coalesce(col("turn").cast("long"), lit(-1)).alias("turn"),
        coalesce(make_valid_utf8("role"), lit("unknown")).alias("role"),
        sanitize_text("text").alias("text"),
    )


def _collect_turns(turns_df: DataFrame, trained_role: str) -> DataFrame:
    """Collect both sides' turns per `pair` and `offset`, the position of the chunk's first turn in its conversation.

    `fork` is the first position in the chunk at which the sides diverge, and `last_<side>_answer` is the position of
    the trained role's last turn in it. Each is null if there is no such position.
    """
    turn_struct = struct(*_TURN_ORDER)
    turn_arrays = (
        sort_array(collect_set(when(col("side") == side, turn_struct))).alias(side)
        for side in _SIDES
    )

    def positions_where(flags: Column) -> Column:
        return transform(flags, lambda flag, index: when(flag, col("offset") + index))

    def turns_differ(left: Column, right: Column) -> Column:
        return ~(
            left["role"].eqNullSafe(right["role"])
            & left["text"].eqNullSafe(right["text"])
        )

    def last_response_position(side: str) -> Column:
        return array_max(
            positions_where(transform(side, lambda turn: turn["role"] == trained_role))
        )

    return (
        turns_df.groupBy("pair", "offset")
        .agg(*turn_arrays)
        .withColumn("fork", array_min(positions_where(zip_with(*_SIDES, turns_differ))))
        .withColumns(
            {f"last_{side}_answer": last_response_position(side) for side in _SIDES}
        )
    )


def _collect_turns_unchunked(turns_df: DataFrame, trained_role: str) -> DataFrame:
    pairs_df = _collect_turns(
        turns_df.withColumn("offset", lit(0).cast("long")), trained_role
    )
    return pairs_df.withColumns({"piece": col("offset"), "is_whole": lit(True)})


def _collect_turns_chunked(
    turns_df: DataFrame, trained_role: str, turns_per_row: int
) -> DataFrame:
    """Apply `_collect_turns` in bounded chunks. Each chunk gets the pair-level `fork` and `last_<side>_answer`."""
    deduplicated_df = turns_df.distinct().withColumn("one", lit(1))
    ranked_df = with_running_total(
        deduplicated_df,
        "one",
        group=("pair", "side"),
        order=_TURN_ORDER,
        before="position",
    )
    offset = col("position") - col("position") % turns_per_row
    chunks_df = materialize(
        _collect_turns(
            ranked_df.withColumn("offset", offset.cast("long")), trained_role
        )
    )
    last_answer_cols = [f"last_{side}_answer" for side in _SIDES]
    pair_stats_df = chunks_df.groupBy("pair").agg(
        F.min("fork").alias("fork"),
        *(F.max(name).alias(name) for name in last_answer_cols),
        (count("*") == 1).alias("is_whole"),
    )
    indexed_df = chunks_df.drop("fork", *last_answer_cols).withColumn(
        "piece", expr(f"offset div {turns_per_row}")
    )
    return attach(indexed_df, pair_stats_df, "pair")

"""Best-fit-decreasing packing of documents into training sequences of several allowed lengths.

A document is split into pieces only if it exceeds the maximum sequence length. Pieces are placed longest first, each
into the open sequence with the least remaining capacity that fits it. If none fits, a new sequence is opened using
the length with the lowest cost per token that can hold the piece. Finally, each sequence is resized to the cheapest
length that holds its contents.

Pieces are hash-partitioned into shards of bounded size, which are packed independently. Each shard has the same length
distribution as the corpus and wastes about one sequence. Planning the packing shuffles only ids and lengths.

A null or negative length is treated as 0; the document still gets one empty piece. Ties are broken by id, so the result
does not depend on partitioning. Ids may be of any primitive type, and may be null or duplicated: each row is packed
once. A very long document is split into many pieces, which are distributed across shards. Empty input gives empty
output. Other columns are not read, so their names cannot conflict.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from millrace.operators.joins import attach
from millrace.sources.scratch import materialize

# Training cost of one sequence of each length, in token equivalents: a fixed overhead, a linear term for the tokens
# and a quadratic term for attention.
SEQUENCE_COSTS = {
    length: 128 + length + length**2 / 32_768
    for length in (512, 1024, 2048, 4096, 8192)
}

_PLACEMENT_COLUMNS = (
    "piece",
    "first_token",
    "n_tokens",
    "sequence_id",
    "position",
    "sequence_tokens",
    "capacity",
)


def pack(
    lengths_df: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pieces_per_shard: int = 10_000,
    key_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Plan a packing that places each document's `n_tokens` tokens exactly once.

    `costs` maps each allowed sequence length to its cost.

    Returns one row per piece, with the document's `key_cols`. The piece covers `n_tokens` tokens starting at
    `first_token` and is placed at `position` in sequence `sequence_id`, which contains `sequence_tokens` tokens in
    total and has length `capacity`.
    """
    if not costs or min(costs) < 1:
        raise ValueError("costs must name at least one length, and only positive ones")
    max_length = max(costs)
    total_tokens = greatest(col("n_tokens").cast("long"), lit(0))
    documents_df = materialize(
        lengths_df.select(*key_cols, total_tokens.alias("total"))
        .groupBy(*key_cols, "total")
        .count()
    )
    last_piece = expr(f"greatest(total - 1, 0) div {max_length}")
    n_shards = (
        documents_df.agg(F.sum((last_piece + 1) * col("count"))).first()[0] or 0
    ) // pieces_per_shard + 1

    # Salt duplicate rows with an index, generated in blocks, so they are distributed across shards like other rows.
    block = col("block")
    first_token = col("piece") * max_length
    exploded_df = (
        documents_df.withColumn(
            "block", explode(sequence(lit(1), "count", lit(pieces_per_shard)))
        )
        .withColumn(
            "repeat",
            explode(sequence(block, least(block + pieces_per_shard - 1, "count"))),
        )
        .withColumn("piece", explode(sequence(lit(0), last_piece)))
    )
    pieces_df = exploded_df.select(
        pmod(xxhash64(*key_cols, "total", "repeat", "piece"), lit(n_shards)).alias(
            "shard"
        ),
        *key_cols,
        "piece",
        first_token.alias("first_token"),
        least(col("total") - first_token, lit(max_length)).alias("n_tokens"),
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [
                ("n_tokens", "descending"),
                *((name, "ascending") for name in (*key_cols, "piece")),
            ]
        )
        sequence_ids, positions, token_counts = pack_best_fit(
            shard["n_tokens"].to_pylist(), costs
        )
        placement = {
            "sequence_id": shard["shard"].to_numpy() << 32 | np.array(sequence_ids),
            "position": positions,
            "sequence_tokens": np.take(token_counts, sequence_ids),
            "capacity": np.take(
                [min_cost_length(n_tokens, costs) for n_tokens in token_counts],
                sequence_ids,
            ),
        }
        return pa.table(
            {name: shard[name] for name in shard.column_names[1:]} | placement
        )

    schema = StructType(
        [
            *documents_df.select(*key_cols).schema,
            *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
        ]
    )
    return pieces_df.groupBy("shard").applyInArrow(pack_shard, schema)


def build_packed_sequences(
    tokens_df: DataFrame,
    padding_id: int,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pieces_per_shard: int = 10_000,
) -> DataFrame:
    """Pack the token `ids` of each `doc_id` into padded sequences. The input is evaluated only once.

    Returns one row per `sequence_id`, where `input_ids` holds `n_tokens` tokens padded to the sequence length. For each
    piece, `doc_ids`, `starts` and `first_tokens` give its source document, sequence offset and document offset.
    """
    # Rows sharing an id are distinguished by a hash of their tokens. Exact duplicates can all use one row's tokens.
    key_cols = ("doc_id", "digest")
    row_id = monotonically_increasing_id().alias("row")
    derived_cols = array_size("ids").alias("n_tokens"), xxhash64("ids").alias("digest")
    materialized_df = materialize(
        tokens_df.select("doc_id", "ids", row_id, *derived_cols)
    )
    row_lookup_df = materialized_df.groupBy(struct(*key_cols).alias("key")).agg(
        F.min("row").alias("row")
    )
    placements_df = attach(
        pack(materialized_df, costs, pieces_per_shard, key_cols),
        row_lookup_df,
        key=struct(*key_cols),
    )

    token_ids = F.slice(
        coalesce("ids", array()),
        col("first_token").cast("int") + 1,
        col("n_tokens").cast("int"),
    )
    sorted_pieces = sort_array(
        collect_list(
            struct("position", "doc_id", "first_token", token_ids.alias("ids"))
        )
    )
    padding = array_repeat(
        lit(padding_id), (col("capacity") - col("sequence_tokens")).cast("int")
    )
    return (
        attach(placements_df, materialized_df.select("row", "ids"), "row")
        .groupBy("sequence_id", "sequence_tokens", "capacity")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concat(flatten("pieces.ids"), padding).alias("input_ids"),
            col("sequence_tokens").alias("n_tokens"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.position").alias("starts"),
            col("pieces.first_token").alias("first_tokens"),
        )
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack pieces by best fit, in input order.

    Returns each piece's sequence id, each piece's offset in its sequence, and each sequence's token count.
    """
    lengths_by_unit_cost = sorted(
        costs, key=lambda length: (costs[length] / length, -length)
    )
    open_sequences: list[tuple[int, int]] = []
    sequence_ids, positions, token_counts = [], [], []
    for size in sizes:
        best_fit_index = bisect_left(open_sequences, (size, 0))
        if best_fit_index < len(open_sequences):
            remaining, sequence_id = open_sequences.pop(best_fit_index)
        else:
            remaining = next(
                length for length in lengths_by_unit_cost if length >= size
            )
            sequence_id = len(token_counts)
            token_counts.append(0)
        sequence_ids.append(sequence_id)
        positions.append(token_counts[sequence_id])
        token_counts[sequence_id] += size
        insort(open_sequences, (remaining - size, sequence_id))
    return sequence_ids, positions, token_counts


def min_cost_length(n_tokens: int, costs: Mapping[int, float]) -> int:
    """Return the cheapest allowed length that holds `n_tokens` tokens, preferring the shortest on ties."""
    return min((cost, length) for length, cost in costs.items() if length >= n_tokens)[
        1
    ]

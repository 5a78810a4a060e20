"""Near-duplicate detection with SimHash, using a range join on segment popcounts.

Each fingerprint is split into 32 two-bit segments, whose popcounts embed it as a 32-dimensional point. Flipping a bit
changes one coordinate by one, so the Manhattan distance between points is a lower bound on the Hamming distance.
Points within distance d agree on all but at most d groups of coordinates. One grid is built for each choice of d
groups, with cells that are unbounded along those groups and of unit width along the rest, so every close pair shares
a cell in at least one grid. Within a cell, pairs are pruned by the lower bound and verified by exact Hamming distance.

No step is quadratic in the size of a duplicate cluster. Identical fingerprints collapse to one point. Points in
oversized cells are reassigned to the finest grid, which has one-bit segments and a bounded cell size. Each task emits
a spanning forest rather than every edge it finds.

Null or blank text has fingerprint zero and is matched like any other text. Repeated rows are duplicates of each other.
A component's id is null only if all of its document ids are null. Ties between rows with the same id go to the lower
text hash. Long texts take linear time and about ten times their size in memory. Empty input yields no rows.
Deduplication preserves all other columns, regardless of their names.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    lower,
    lpad,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from millrace.llm.batches import map_values
from millrace.llm.text import document_key, sanitize_text
from millrace.operators.graphs import connected_components
from millrace.operators.joins import attach, semi_join
from millrace.operators.kernels import local_forests
from millrace.sources.scratch import materialize

_SEED = 42
_NUM_SEGMENTS = 32
_SEGMENT_LOW_BIT_MASK = 0x5555555555555555
# Probability that two random segments have the same popcount.
_AGREEMENT_PROBABILITY = 3 / 8
_SHINGLE_BATCH_SIZE = 50_000
# Above this, each point in an oversized cell would be replicated to hundreds of thousands of finest-grid cells.
_MAX_SUPPORTED_DISTANCE = 6


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_cell_size: int = 512,
) -> DataFrame:
    """Return the 64-bit `fingerprint` and `component_id` for each (`doc_id`, `text`) row.

    `component_id` is the lowest `doc_id` among the row and its transitive near-duplicates. `document_key` identifies
    the row, and `keeper_key` the component's canonical row, which deduplication keeps. `max_cell_size` affects
    performance only, never the result.
    """
    fingerprints = map_values(
        sanitize_text("text"),
        partial(fingerprint, shingle_words=shingle_words),
        "bigint",
    )
    hashed_df = materialize(
        documents.select(
            "doc_id",
            document_key().alias("document_key"),
            fingerprints.alias("fingerprint"),
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("lacks_id"), "document_key")
    points = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = connected_components(
        find_near_duplicate_edges(
            points.select("fingerprint"), max_distance, max_cell_size
        )
    )
    matched_points = attach(points, components, node="fingerprint", how="inner")
    canonical_df = attach(
        matched_points,
        matched_points.groupBy("leader").agg(F.min("first").alias("keeper")),
        "leader",
    )
    canonical_keys = points.join(
        canonical_df.select("fingerprint", "keeper"), "fingerprint", "left"
    ).select(
        "fingerprint", coalesce("keeper", "first")["document_key"].alias("keeper_key")
    )
    return attach(hashed_df, canonical_keys, "fingerprint").withColumn(
        "component_id", col("keeper_key.doc_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate component, preserving all columns."""
    components = find_near_duplicates(documents, shingle_words, max_distance)
    canonical_keys = (
        components.where(col("document_key") == col("keeper_key"))
        .select("document_key")
        .distinct()
    )
    keyed_df = documents.select(
        document_key().alias("document_key"), struct("*").alias("row")
    )
    return (
        keyed_df.dropDuplicates(["document_key"])
        .join(canonical_keys, "document_key", "left_semi")
        .select("row.*")
    )


def as_hex(fingerprints: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(fingerprints), 16, "0"))


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Return the SimHash of `text` as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    Lowercasing and whitespace splitting are ASCII-only. A text with fewer than `shingle_words` words is one shingle.
    """
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, dtype=np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shifted = (
            words[start + shift : start + shift + _SHINGLE_BATCH_SIZE]
            for shift in range(width)
        )
        hashes = [
            xxh64_intdigest(shingle, _SEED)
            for shingle in map(b" ".join, zip(*shifted, strict=False))
        ]
        bit_counts += (
            np.unpackbits(np.array(hashes, ">u8").view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def find_near_duplicate_edges(
    points: DataFrame, max_distance: int, max_cell_size: int
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connectivity as all pairs of distinct fingerprints within `max_distance`."""
    fingerprint_col = col("fingerprint")
    masks = explode(_long_array(compute_grid_masks(points.count(), max_distance)))
    cells_df = points.select(fingerprint_col, masks.alias("mask")).select(
        fingerprint_col,
        xxhash64(
            "mask", _embed_fingerprint(fingerprint_col).bitwiseAND(col("mask"))
        ).alias("cell"),
    )

    skewed_cells = materialize(
        cells_df.groupBy("cell")
        .count()
        .where(col("count") > max_cell_size)
        .select("cell")
    )
    if not skewed_cells.isEmpty():
        reassigned_df = _assign_finest_grid_cells(
            semi_join(cells_df, skewed_cells, "cell")
            .select(fingerprint_col)
            .distinct(),
            max_distance,
        )
        cells_df = attach(cells_df, skewed_cells, "cell", how="left_anti").unionByName(
            reassigned_df
        )

    def build_spanning_forests(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        return local_forests(_find_close_pairs(batches, max_distance))

    partitioned_df = cells_df.repartition("cell").sortWithinPartitions("cell")
    forests = partitioned_df.mapInPandas(
        build_spanning_forests, "node bigint, root bigint, rank bigint"
    )
    return forests.where(col("node") != col("root")).select(
        col("node").alias("a"), col("root").alias("b")
    )


def compute_grid_masks(n_points: int, max_distance: int) -> list[int]:
    """Return one bitmask per grid, selecting the embedding bits along which its cells have unit width.

    More coordinate groups give more grids with finer cells. The group count minimises the expected cost for
    `n_points`, treating one shuffled row as 30 comparisons. All close pairs are found regardless of the count.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {_MAX_SUPPORTED_DISTANCE}")

    def estimate_cost(n_groups: int) -> float:
        expected_cell_size = n_points * _AGREEMENT_PROBABILITY ** (
            _NUM_SEGMENTS * (1 - max_distance / n_groups)
        )
        return math.comb(n_groups, max_distance) * (30 + expected_cell_size)

    n_groups = min(range(max_distance + 1, _NUM_SEGMENTS + 1), key=estimate_cost)
    return [
        sum(
            0b11 << 2 * segment
            for segment in range(_NUM_SEGMENTS)
            if segment % n_groups not in unbounded_groups
        )
        for unbounded_groups in combinations(range(n_groups), max_distance)
    ]


def _embed_fingerprint(fingerprint_col: Column) -> Column:
    """Replace each two-bit segment of a fingerprint with its popcount."""
    low_bits = fingerprint_col.bitwiseAND(_SEGMENT_LOW_BIT_MASK)
    high_bits = shiftrightunsigned(fingerprint_col, 1).bitwiseAND(_SEGMENT_LOW_BIT_MASK)
    return shiftleft(high_bits.bitwiseAND(low_bits), 1).bitwiseOR(
        high_bits.bitwiseXOR(low_bits)
    )


def _assign_finest_grid_cells(points: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each point to all unit cells within half of `max_distance`, rounded up, so close pairs share a cell."""
    radius = math.ceil(max_distance / 2)
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_flips in range(radius + 1)
        for bits in combinations(range(64), n_flips)
    ]
    exploded_df = points.select(
        "fingerprint", explode(_long_array(flip_masks)).alias("move")
    )
    return exploded_df.select(
        "fingerprint", col("fingerprint").bitwiseXOR(col("move")).alias("cell")
    )


def _long_array(bitmasks: list[int]) -> Column:
    return lit(np.array(bitmasks, dtype=np.uint64).view(np.int64))


def _find_close_pairs(
    batches: Iterator[pd.DataFrame], max_distance: int
) -> Iterator[pd.DataFrame]:
    """Yield pairs within `max_distance` in each cell of cell-sorted input. A batch's last cell carries over to the next."""
    cells = fingerprints = np.empty(0, dtype=np.int64)
    for batch in batches:
        n_carried = len(cells)
        cells = np.append(cells, batch["cell"])
        fingerprints = np.append(fingerprints, batch["fingerprint"])
        bits = (
            np.unpackbits(fingerprints.view(np.uint8))
            .view(np.int8)
            .reshape(-1, _NUM_SEGMENTS, 2)
        )
        popcounts = bits[:, :, 0] + bits[:, :, 1]
        cell_starts = np.searchsorted(cells, cells)
        indices, lag = np.arange(n_carried, len(cells)), 1
        while len(indices := indices[indices - lag >= cell_starts[indices]]):
            matches = indices[
                np.abs(popcounts[indices] - popcounts[indices - lag]).sum(axis=1)
                <= max_distance
            ]
            matches = matches[
                np.bitwise_count(
                    (fingerprints[matches] ^ fingerprints[matches - lag]).view(
                        np.uint64
                    )
                )
                <= max_distance
            ]
            yield pd.DataFrame(
                {"a": fingerprints[matches], "b": fingerprints[matches - lag]}
            )
            lag += 1
        cells = cells[cell_starts[-1] :]
        fingerprints = fingerprints[cell_starts[-1] :]

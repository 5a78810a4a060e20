"""Test that packing places every token exactly once, with little padding and the lowest-cost length per sequence."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest

from millrace.llm import jobs
from millrace.llm.packing import (
    SEQUENCE_COSTS,
    pack_best_fit,
    build_packed_sequences,
    pack,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, table, add_conflicting_columns
from tests.support import collect_rows

LENGTHS_SCHEMA = "doc_id long, n_tokens long"
COSTS = {4: 5, 10: 10, 20: 24}


def test_best_fit_picks_sequence_with_least_remaining_capacity():
    assert pack_best_fit([6, 7, 3, 4], {10: 1}) == (
        [0, 1, 1, 0],
        [0, 0, 7, 6],
        [10, 10],
    )


def test_opens_sequences_at_cheapest_length_and_downsizes(spark):
    packed_df = pack(
        table(spark, [(1, 32), (2, 9), (3, 7), (4, 3)], LENGTHS_SCHEMA), COSTS
    )
    assert sorted(collect_rows(packed_df)) == [
        (1, 0, 0, 20, 0, 0, 20, 20),
        (1, 1, 20, 12, 1, 0, 19, 20),
        (2, 0, 0, 9, 2, 0, 9, 10),
        (3, 0, 0, 7, 1, 12, 19, 20),
        # Opened with capacity 10, which has the lowest cost per token, then downsized to 4.
        (4, 0, 0, 3, 3, 0, 3, 4),
    ]


def test_packed_sequences_follow_packing_plan(spark):
    tokens_df = table(
        spark,
        [(1, [1, 2, 3, 4, 5]), (2, [6, 7]), (3, None)],
        "doc_id long, ids array<int>",
    )
    assert sorted(
        collect_rows(build_packed_sequences(tokens_df, padding_id=0, costs={4: 1}))
    ) == [
        (0, [1, 2, 3, 4], 4, [1, 3], [0, 4], [0, 0]),
        (1, [6, 7, 5, 0], 3, [2, 1], [0, 2], [0, 4]),
    ]


def test_preserves_tokens_of_rows_with_duplicate_null_or_string_ids(spark):
    rows = [("a", [1, 2]), ("a", [3, 4]), ("a", [1, 2]), (None, [5, 6]), (None, [7, 8])]
    tokens_df = add_conflicting_columns(
        table(spark, rows, "doc_id string, ids array<int>"), "row", "digest", "n_tokens"
    )
    sequences = collect_rows(
        build_packed_sequences(tokens_df, padding_id=0, costs={3: 1}),
        "input_ids",
        "doc_ids",
    )
    assert sorted(sequences) == sorted(([*ids, 0], [doc_id]) for doc_id, ids in rows)


def test_placements_match_brute_force_best_fit(spark):
    rng = Random(1)
    lengths = [(doc_id, rng.randint(1, 50)) for doc_id in range(300)]
    chunks = [
        (min(20, n_tokens - offset), doc_id, offset)
        for doc_id, n_tokens in lengths
        for offset in range(0, n_tokens, 20)
    ]
    initial_capacities, sequences = [], []
    for size, doc_id, offset in sorted(chunks, key=lambda chunk: -chunk[0]):
        free_slots = [
            (length - sum(chunk[0] for chunk in sequences[i]), i)
            for i, length in enumerate(initial_capacities)
        ]
        _, sequence_id = min(
            (slot for slot in free_slots if slot[0] >= size),
            default=(0, len(initial_capacities)),
        )
        if sequence_id == len(initial_capacities):
            initial_capacities.append(
                min(
                    (cost / length, length)
                    for length, cost in COSTS.items()
                    if length >= size
                )[1]
            )
            sequences.append([])
        sequences[sequence_id].append((size, doc_id, offset))

    expected = []
    for sequence_id, sequence_chunks in enumerate(sequences):
        sizes = [size for size, *_ in sequence_chunks]
        capacity = min(
            (length for length in COSTS if length >= sum(sizes)), key=COSTS.get
        )
        for i, (size, doc_id, offset) in enumerate(sequence_chunks):
            expected.append(
                (
                    doc_id,
                    offset // 20,
                    offset,
                    size,
                    sequence_id,
                    sum(sizes[:i]),
                    sum(sizes),
                    capacity,
                )
            )
    assert sorted(
        collect_rows(pack(table(spark, lengths, LENGTHS_SCHEMA), COSTS))
    ) == sorted(expected)


def test_sharded_packing_places_every_token_once_with_little_padding(spark):
    rng = Random(0)
    lengths = {doc_id: int(rng.lognormvariate(6.3, 1.2)) + 1 for doc_id in range(6000)}
    lengths_df = table(spark, list(lengths.items()), LENGTHS_SCHEMA)
    placements = pack(lengths_df, pieces_per_shard=1000).toArrow().to_pylist()

    tokens_by_doc = defaultdict(int)
    tokens_by_sequence = defaultdict(int)
    capacities = {}
    for chunk in sorted(placements, key=lambda chunk: chunk["piece"]):
        assert (
            chunk["first_token"]
            == tokens_by_doc[chunk["doc_id"]]
            == 8192 * chunk["piece"]
        )
        tokens_by_doc[chunk["doc_id"]] += chunk["n_tokens"]
    for chunk in sorted(placements, key=lambda chunk: chunk["position"]):
        assert chunk["position"] == tokens_by_sequence[chunk["sequence_id"]]
        tokens_by_sequence[chunk["sequence_id"]] += chunk["n_tokens"]
        capacities[chunk["sequence_id"]] = chunk["capacity"]
    assert tokens_by_doc == lengths
    assert capacities == {
        key: min(size for size in SEQUENCE_COSTS if size >= used)
        for key, used in tokens_by_sequence.items()
    }
    assert sum(lengths.values()) > 0.99 * sum(capacities.values())
    assert sorted(
        collect_rows(pack(lengths_df.repartition(7), pieces_per_shard=1000))
    ) == sorted(tuple(chunk.values()) for chunk in placements)


def test_each_edge_case_row_produces_one_chunk(spark):
    lengths_df = add_conflicting_columns(
        table(spark, [(1, 5), (1, 5), (None, 4), (2, None), (3, -1)], LENGTHS_SCHEMA),
        "piece",
        "shard",
    )
    placements = collect_rows(
        pack(lengths_df, COSTS).orderBy("doc_id"), "doc_id", "n_tokens"
    )
    assert placements == [(None, 4), (1, 5), (1, 5), (2, 0), (3, 0)]
    assert pack(table(spark, [], LENGTHS_SCHEMA)).collect() == []


def test_duplicate_rows_do_not_skew_shards(spark):
    packed_df = pack(
        table(spark, [(1, 5)] * 2_050, LENGTHS_SCHEMA), COSTS, pieces_per_shard=100
    )
    shard_sizes = Counter(
        sequence_id >> 32 for (sequence_id,) in collect_rows(packed_df, "sequence_id")
    )
    assert shard_sizes.total() == 2_050
    assert max(shard_sizes.values()) < 150


def test_document_token_counts_include_end_of_text_token(spark):
    token_counts_df = (
        jobs.pack_documents(documents(spark, EDGE_CASE_TEXTS))
        .groupBy("doc_id")
        .sum("n_tokens")
    )
    assert (
        dict(collect_rows(token_counts_df)).items()
        >= {0: 1, 1: 1, 3: 2, 4: 3, 8: 120_002}.items()
    )


def test_requires_at_least_one_sequence_length(spark):
    with pytest.raises(ValueError, match="at least one"):
        pack(table(spark, [], LENGTHS_SCHEMA), {})

"""Compare SimHash fingerprints and connected components with a brute-force reference, including for skewed grid cells."""

from __future__ import annotations

import re
from functools import reduce
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from millrace.llm import jobs
from millrace.llm.simhash import (
    as_hex,
    find_near_duplicate_edges,
    drop_near_duplicates,
    compute_grid_masks,
    find_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    add_conflicting_columns,
)
from tests.support import collect_by_key, collect_rows, session_options


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts: dict) -> dict:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= 2
    )
    return {
        doc_id: (f"{fingerprints[doc_id]:016x}", min_id)
        for doc_id, min_id in reference_connected_components(
            fingerprints, edges
        ).items()
    }


def test_corpus_clusters_match_brute_force(spark, sample):
    texts = collect_by_key(
        jobs.read_corpus_table(spark, sample, "documents"), "doc_id", "text"
    )
    actual = collect_by_key(
        jobs.near_duplicate_groups(spark, sample),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == brute_force_clusters(texts)


def test_edge_case_texts_and_incremental_edits_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO\tWords",
        *(
            prose(1, 2400) + " more" * 3 + prose(2, 12 * n_edits)
            for n_edits in range(25)
        ),
    ]
    clusters_df = find_near_duplicates(documents(spark, texts)).withColumn(
        "fingerprint", as_hex("fingerprint")
    )
    actual = collect_by_key(clusters_df, "doc_id", "fingerprint", "component_id")
    assert actual == brute_force_clusters(dict(enumerate(texts)))
    assert actual[2] == ("0" * 16, 0)
    assert len({component for _, component in actual.values()}) < len(
        {fingerprint for fingerprint, _ in actual.values()}
    )


@pytest.mark.parametrize(
    ("distance", "max_cell"), [(0, 512), (1, 1), (2, 512), (2, 3), (3, 60)]
)
def test_edges_give_same_components_as_all_pairs_within_hamming_distance(
    spark, distance, max_cell
):
    rng = Random(distance)

    def flip_random_bits(value: int, bits: range, max_flips: int) -> int:
        return reduce(
            lambda acc, bit: acc ^ 1 << bit,
            rng.sample(bits, rng.randint(0, max_flips)),
            value,
        )

    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    fingerprints = {
        flip_random_bits(center, range(64), 3) for center in centers for _ in range(6)
    }
    fingerprints |= {flip_random_bits(centers[2], range(44, 64), 6) for _ in range(200)}
    fingerprints_df = table(
        spark,
        [((value + 2**63) % 2**64 - 2**63,) for value in fingerprints],
        "fingerprint long",
    )
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        edges = [
            (a % 2**64, b % 2**64)
            for a, b in collect_rows(
                find_near_duplicate_edges(fingerprints_df, distance, max_cell)
            )
        ]
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, close_pairs)


@pytest.mark.parametrize("n_points", [0, 10**6, 10**11])
def test_every_segment_pair_is_excluded_by_some_grid_mask(n_points):
    masks = compute_grid_masks(n_points, 2)
    for segment_a, segment_b in combinations(range(32), 2):
        assert any(
            not mask & (3 << 2 * segment_a | 3 << 2 * segment_b) for mask in masks
        )


def test_deduplication_keeps_one_row_per_cluster(spark):
    texts = [
        *[prose(1)] * 3000,
        prose(2),
        prose(2),
        prose(3),
        prose(3),
        prose(4),
        prose(5),
        prose(6),
    ]
    ids = [*range(3010, 10, -1), 1, 1, None, 2, None, 3, 3]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(documents(spark, texts, ids), "document_key", "row")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "document_key", "row"]
    assert collect_by_key(deduplicated_df, "text", "doc_id") == dict(
        zip(map(prose, range(1, 7)), [11, 1, 2, None, 3, 3], strict=True)
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []

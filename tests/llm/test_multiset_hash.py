"""Test that fingerprints match if and only if the paragraph multisets match, and support incremental updates."""

from __future__ import annotations

import math
from collections import defaultdict
from hashlib import sha256
from itertools import product
from statistics import mean

import pytest
from pyspark.sql.functions import array_max, lit
from xxhash import xxh64_intdigest

from millrace.llm import jobs
from millrace.llm.likeness_calibration import compute_edit_similarity
from millrace.llm.multiset_hash import MultisetHash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    prose,
    table,
    add_conflicting_columns,
)
from tests.support import collect_by_key, get_physical_plan, collect_rows

HASHER = MultisetHash()


def reference_lanes(text: str | None) -> list[int]:
    lanes = [0] * 160
    for line in (text or "").encode().replace(b"\r\n", b"\n").split(b"\n"):
        for lane in range(160 if line.strip() else 0):
            lane_hash = xxh64_intdigest(
                sha256(line).digest(), xxh64_intdigest(lane.to_bytes(4, "little"), 42)
            )
            lanes[lane] += (
                lane_hash >> 32 if lane < 32 else -1 if lane_hash >> 63 else 1
            )
    return [total % 2**32 for total in lanes]


def reference_edits(texts: dict) -> dict:
    """Map each document ID to its original text, its edited text and the next document's text."""
    ids, edits = sorted(texts), {}
    for i, doc_id in enumerate(ids):
        original = texts[doc_id] or ""
        next_text = texts[ids[i - 1]] or ""
        edits[doc_id] = (
            original,
            original[: len(original) - len(original) // 2]
            + next_text[: len(original) // 2],
            next_text,
        )
    return edits


def reference_similarity(left_text: str, right_text: str) -> float:
    left, right = (
        [(lane + 2**31) % 2**32 - 2**31 for lane in reference_lanes(text)[32:]]
        for text in (left_text, right_text)
    )
    if left == right or not any(left) or not any(right):
        return float(left == right)
    return max(
        0,
        sum(a * b for a, b in zip(left, right, strict=True))
        / math.hypot(*left)
        / math.hypot(*right),
    )


def test_lanes_match_reference_for_edge_case_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(1)]
    docs_df = add_conflicting_columns(
        documents(spark, texts, ids=[None] + [1] * 10), "lane", "total", "x"
    )
    assert collect_rows(docs_df.select(HASHER.of_text("text"))) == [
        (reference_lanes(text),) for text in texts
    ]


def test_fingerprints_match_iff_multisets_match(spark):
    texts = [
        "\n".join(lines)
        for n in range(5)
        for lines in product(["a", "b", "a b", " "], repeat=n)
    ]
    fingerprints_df = documents(spark, texts).select(
        "text", HASHER.as_hex(HASHER.of_text("text"))
    )
    multisets_by_fingerprint = defaultdict(set)
    for text, fingerprint in collect_rows(fingerprints_df):
        multisets_by_fingerprint[fingerprint].add(
            tuple(sorted(filter(str.strip, text.split("\n"))))
        )
    assert len(multisets_by_fingerprint) == 35
    assert all(
        len(multisets) == 1 and len(value) == (32 + 128) * 8
        for value, multisets in multisets_by_fingerprint.items()
    )
    assert_no_python_udfs(fingerprints_df)


def test_incremental_update_matches_full_rehash(spark):
    edits = [
        ("a\nb\nb", "c\nd", "b\na", "d\nb\nc"),
        (None, "a", None, "a"),
        ("a", "", "a", ""),
        ("", "b", "b", None),
    ]
    edits_df = table(
        spark, edits, "old string, added string, removed string, new string"
    )
    updated_hash = HASHER.insert(
        HASHER.delete(HASHER.of_text("old"), "removed"), "added"
    )
    assert (
        collect_rows(edits_df.select(updated_hash == HASHER.of_text("new")))
        == [(True,)] * 4
    )


def test_similarity_estimates_fraction_of_shared_paragraphs(spark):
    def make_paragraphs(start: int) -> str:
        return "\n".join(f"paragraph {number}" for number in range(start, start + 20))

    wide_hasher = MultisetHash(sign_lanes=4096)
    docs_df = documents(spark, [*map(make_paragraphs, (0, 5, 10, 20)), None])
    similarity = wide_hasher.likeness(
        wide_hasher.of_text("text"), wide_hasher.of_text(lit(make_paragraphs(0)))
    )
    actual = collect_by_key(
        docs_df.withColumn("likeness", similarity), "doc_id", "likeness"
    )
    assert actual == pytest.approx({0: 1, 1: 0.75, 2: 0.5, 3: 0, 4: 0}, abs=0.05)


def test_only_texts_without_paragraphs_hash_to_zero(spark):
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, "same\n" * 65_536]).withColumn(
        "zero", array_max(HASHER.of_text("text")) == 0
    )
    assert [
        doc_id
        for doc_id, is_zero in sorted(collect_rows(docs_df, "doc_id", "zero"))
        if is_zero
    ] == [0, 1, 2]
    assert documents(spark, []).select(HASHER.of_text("text")).collect() == []


def test_similarity_does_not_overflow_on_long_texts(spark):
    pair_df = table(
        spark, [("same\n" * 32_767, "same\n" * 32_769)], "one string, other string"
    )
    narrow_hasher = MultisetHash(uniform_lanes=1, sign_lanes=4)
    assert collect_rows(
        pair_df.select(
            narrow_hasher.likeness(
                narrow_hasher.of_text("one"), narrow_hasher.of_text("other")
            )
        )
    ) == [(1.0,)]


def test_edited_text_is_more_similar_than_next_document(spark, sample):
    result_df = jobs.edited_fingerprints(spark, sample)
    edits = reference_edits(
        collect_by_key(
            jobs.read_corpus_table(spark, sample, "documents"), "doc_id", "text"
        )
    )
    assert_no_python_udfs(result_df)
    assert get_physical_plan(result_df).count("Exchange") == 1
    assert collect_by_key(result_df, "doc_id", "n_chars", "edited_sha256") == {
        doc_id: (len(original), sha256(edited.encode()).hexdigest())
        for doc_id, (original, edited, _) in edits.items()
    }
    mean_edited_similarity, mean_next_similarity = map(
        mean, zip(*collect_rows(result_df, "near_edited", "near_next"), strict=True)
    )
    assert mean_edited_similarity > 0.3 > 0.1 > mean_next_similarity


@pytest.mark.parametrize(
    "texts",
    [
        {},
        {5: "alone"},
        {-(2**63): "😀😀😀😀😀", 0: None, 2**62 + 1: "", 2**62: "é", 7: "a\nb\n" * 9},
    ],
)
def test_edit_similarity_columns_match_reference_for_edge_cases(spark, texts):
    docs_df = add_conflicting_columns(
        documents(spark, list(texts.values()), list(texts)), "key", "own", "range"
    )
    actual = {
        doc_id: tuple(values)
        for doc_id, *values in collect_rows(compute_edit_similarity(docs_df))
    }
    assert actual == {
        doc_id: (
            len(original),
            sha256(edited.encode()).hexdigest(),
            *(
                "".join(f"{lane:08x}" for lane in reference_lanes(text))
                for text in (original, edited)
            ),
            *(
                pytest.approx(reference_similarity(original, text))
                for text in (edited, next_text)
            ),
        )
        for doc_id, (original, edited, next_text) in reference_edits(texts).items()
    }

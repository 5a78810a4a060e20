"""Test the wavelet matrix against brute force, and fill-in-the-middle against a regex reference and by round trip."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from millrace.llm import jobs
from millrace.llm.infilling import Sentinels, fill_in_middle, restore_original_text
from millrace.llm.wavelet import WaveletMatrix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql_statement,
    documents,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_rows

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"[^ \t-\r]*[ \t-\r]|[^ \t-\r]+",
    "character": r"(?s).",
}
RESULT_COLUMNS = ("n_units", "form", "prefix_chars", "middle_chars", "output")


def reference_infill(
    doc_id, text, unit="line", cut_percent=100, suffix_first_percent=50
) -> tuple:
    text = text or ""
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = sha256(f"3:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first_cut_hash, second_cut_hash, sampling_hash, order_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or sampling_hash % 100 >= cut_percent:
        return len(units), "plain", None, None, text
    low, high = sorted(
        (first_cut_hash % (len(units) + 1), second_cut_hash % (len(units) + 1))
    )
    prefix = "".join(units[:low])
    middle = "".join(units[low:high])
    suffix = "".join(units[high:])
    if order_hash % 100 < suffix_first_percent:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@pytest.mark.parametrize("length", [0, 1, 63, 64, 65, 512, 1000])
def test_rank_and_select_match_brute_force(length):
    rng = np.random.default_rng(length)
    symbols = rng.integers(8, size=length, dtype=np.uint8)
    matrix = WaveletMatrix(symbols, n_bits=3)
    target_symbols = (1, 4, 7)
    starts, ends = np.sort(rng.integers(length + 1, size=(2, 200)), axis=0)
    counts = rng.integers(length // 4 + 2, size=200)
    for symbol in range(8):
        expected = [
            np.sum(symbols[start:end] == symbol)
            for start, end in zip(starts, ends, strict=True)
        ]
        assert matrix.rank(symbol, starts, ends).tolist() == expected
    for start, end, count, actual in zip(
        starts,
        ends,
        counts,
        matrix.select(target_symbols, starts, ends, counts),
        strict=True,
    ):
        positions = [
            start,
            *(i + 1 for i in range(start, end) if symbols[i] in target_symbols),
        ]
        assert actual == (positions[count] if count < len(positions) else end)


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_random_and_edge_case_texts_match_reference_and_round_trip(spark, unit):
    rng = Random(0)
    fragments = [
        "a",
        "é",
        "中",
        "😀",
        " ",
        "\t",
        "\n",
        "\n",
        "\r\n",
        " ",
        "<",
        "P>",
        "<M",
        "S>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "\n",
        "\n\n",
        *("".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(400)),
    ]
    fim_df = fill_in_middle(
        documents(spark, texts),
        seed=3,
        unit=unit,
        cut_percent=80,
        suffix_first_percent=30,
    )
    actual = collect_rows(
        fim_df.withColumn(
            "restored", restore_original_text(col("output"), col("form"))
        ),
        *RESULT_COLUMNS,
        "restored",
    )
    assert actual == [
        (*reference_infill(doc_id, text, unit, 80, 30), text or "")
        for doc_id, text in enumerate(texts)
    ]
    assert {row[1] for row in actual} == {"plain", "psm", "spm"}


def test_handles_edge_case_ids_and_conflicting_columns(spark):
    ids = [None, None, 5, 5, -(2**63), 2**63 - 1]
    text = "a\nb\nc\nd\ne"
    docs_df = add_conflicting_columns(
        documents(spark, [text] * len(ids), ids),
        "FORM",
        "output",
        "prefix_chars",
        "one",
    )
    expected = [(*reference_infill(doc_id, text), "own one") for doc_id in ids]
    assert (
        collect_rows(fill_in_middle(docs_df, seed=3), *RESULT_COLUMNS, "one")
        == expected
    )


@pytest.mark.parametrize("texts", [[], [None], ["", ""]])
def test_handles_empty_input_and_null_or_empty_text(spark, texts):
    assert collect_rows(
        fill_in_middle(documents(spark, texts), 3), *RESULT_COLUMNS
    ) == [(0, "plain", None, None, "")] * len(texts)


def test_custom_sentinels_round_trip_and_must_not_overlap(spark):
    sentinels = Sentinels("<|fim_prefix|>", "<|fim_suffix|>", "<|fim_middle|>")
    texts = ["<P>\nb\n<|fim_", "<|fim_middle|>"]
    fim_df = fill_in_middle(
        documents(spark, texts), seed=3, suffix_first_percent=0, sentinels=sentinels
    )
    restored_df = fim_df.select(
        "form", restore_original_text(col("output"), col("form"), sentinels)
    )
    assert collect_rows(restored_df) == [("psm", texts[0]), ("plain", texts[1])]
    for overlapping in (
        ("", "b", "c"),
        ("ab", "b", "c"),
        ("|p|", "<s>", "<m>"),
        ("ab", "bc", "d"),
        ("a", "a", "b"),
    ):
        with pytest.raises(ValueError, match="overlap"):
            Sentinels(*overlapping)


def test_infilling_digests_match_sql_with_one_udf_pass_and_no_shuffle(spark, sample):
    digests_df = jobs.infilling_digests(spark, sample)
    assert "Exchange" not in get_physical_plan(digests_df)
    assert get_physical_plan(digests_df).count("ArrowEvalPython") == 1
    assert_matches_sql_statement(digests_df, sample, "infilling_digests")

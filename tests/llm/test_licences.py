"""Test that the licence index matches a brute-force template search and detects reworded or reformatted notices."""

from __future__ import annotations

import math
import re
from random import Random

import pytest
from pyspark.sql.functions import lit

from millrace.llm import jobs
from millrace.llm.licence_templates import Template
from millrace.llm.licences import build_index, compute_idf
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support import collect_by_key, get_physical_plan, collect_rows

LICENCE_LABELS_BY_NAME = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
REPORT_COLUMNS = ("n_words", "n_base", "first_word", "last_word", "base_labels")

# A file header with the standard MIT wording and a fictional product name.
MIT_HEADER = """/* Permission is hereby granted, free of charge, to any person obtaining a copy
 * of the Quillworks Toolkit and associated documentation files (the "Toolkit"), to deal
 * in the Toolkit WITHOUT RESTRICTION, including without limitation the rights
 * to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies */"""


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def plain_report(text: str | None) -> tuple:
    words = reference_tokenize(text)
    matches = [
        (i, label)
        for name, label in LICENCE_LABELS_BY_NAME.items()
        for i in range(len(words))
        if words[i : i + name.count(" ") + 1] == name.split()
    ]
    starts = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def reference_matches(
    text: str, parts: list[list[str]], coverage: float, drift: int
) -> list[tuple]:
    """Return (word position, score) for each match of a template whose second and fourth parts are key phrases."""
    words_by_position = dict(enumerate(text.split()))
    template_words = [word for part in parts for word in part]

    def occurs_near(words: list[str], position: int, max_offset: int) -> bool:
        candidate_starts = range(position - max_offset, position + max_offset + 1)
        return any(
            [words_by_position.get(candidate + i) for i in range(len(words))] == words
            for candidate in candidate_starts
        )

    matches = []
    for position in words_by_position:
        start = position - len(parts[0])
        n_matched = sum(
            occurs_near([word], start + i, drift)
            for i, word in enumerate(template_words)
        )
        has_key_phrases = occurs_near(parts[1], position, 0) and occurs_near(
            parts[3], position + len(parts[1] + parts[2]), drift
        )
        if has_key_phrases and n_matched >= max(2, coverage * len(template_words)):
            matches.append((position, n_matched / len(template_words)))
    return matches


def scan_texts(spark, texts: list, index=None) -> list[list[dict]]:
    docs_df = documents(spark, texts)
    return [
        scan["matches"]
        for (scan,) in collect_rows(
            docs_df.select((index or build_index(docs_df)).scan("text"))
        )
    ]


@pytest.mark.parametrize(
    ("coverage", "drift"), [(0.75, 2), (0.5, 0), (1.0, 1), (0.0, 3)]
)
def test_index_scan_matches_brute_force(spark, coverage, drift):
    rng = Random(drift)

    def generate_words(min_words: int, max_words: int) -> list[str]:
        return rng.choices(
            "abcdefgh", range(8, 0, -1), k=rng.randint(min_words, max_words)
        )

    def apply_random_edits(parts: list[list[str]]) -> list[str]:
        return [
            new
            for part in parts
            for old in part
            for new in ([old] if rng.random() < 0.85 else generate_words(0, 2))
        ]

    template_parts = [
        [
            generate_words(0, 5),
            generate_words(1, 2),
            generate_words(1, 5),
            generate_words(0, 2),
            generate_words(0, 4),
        ]
        for _ in range(12)
    ]
    texts = [
        " ".join(
            generate_words(0, 6)
            + apply_random_edits(rng.choice(template_parts))
            + generate_words(0, 6)
        )
        for _ in range(300)
    ]
    templates = [
        Template("label", "{} {{{}}} {} {{{}}} {}".format(*map(" ".join, parts)))
        for parts in template_parts
    ]
    expected = [
        [
            (i, *match)
            for i, parts in enumerate(template_parts)
            for match in reference_matches(text, parts, coverage, drift)
        ]
        for text in texts
    ]
    assert sum(map(len, expected)) > 50
    for corpus in (texts, []):
        actual = scan_texts(
            spark,
            texts,
            build_index(documents(spark, corpus), templates, coverage, drift),
        )
        assert [
            [(match["template"], match["word"], match["score"]) for match in row]
            for row in actual
        ] == expected


def test_indexes_only_rarest_words(spark):
    corpus_df = documents(spark, ["the the of a rare", "The of a", "the of odd", None])
    assert compute_idf(corpus_df, ["the", "a", "new"]) == pytest.approx(
        {"the": math.log(5 / 4), "a": math.log(5 / 3), "new": math.log(5)}
    )
    index = build_index(
        corpus_df, [Template("label", "the {rare} odd of a")], min_coverage=0.8
    )
    assert index.postings == {"rare": [(0, 1)], "odd": [(0, 2)], "a": [(0, 4)]}


def test_distinguishes_notices_from_name_mentions_and_negations(spark):
    lgpl_notice = (
        "# This library is free software; you can redistribute it and/or\n# modify it under the terms of the GNU "
        "Lesser General Public\n# License version 2.1 as published by the Free Software Foundation."
    )
    bsd_notice = "Redistribution and use in source and binary forms, with or without modification, are {}permitted "
    bsd_notice += "provided that the following conditions are met:"
    expected = {
        MIT_HEADER: {"mit": 41 / 45},
        MIT_HEADER.replace("free of charge", "for a fee"): {},
        MIT_HEADER.replace("WITHOUT RESTRICTION", "with one restriction"): {},
        "Entry is free of charge and without restriction.": {},
        lgpl_notice: {"lgpl": 1.0},
        bsd_notice.format(""): {"bsd": 1.0},
        bsd_notice.format("not "): {},
        "// SPDX-License-Identifier: Apache-2.0": {"apache": 1.0},
        "Shared under CC BY-NC 4.0.": {"cc-by": 0.5, "cc-by-nc": 0.5},
        prose(1): {},
    }
    for (text, scores), matches in zip(
        expected.items(), scan_texts(spark, list(expected)), strict=True
    ):
        best_scores = {
            match["label"]: match["score"]
            for match in sorted(matches, key=lambda match: match["score"])
        }
        assert best_scores == pytest.approx(scores), text


def test_template_requires_key_phrase(spark):
    for text in ("no braces here", "{one}", "empty {} braces"):
        with pytest.raises(ValueError, match="key phrase"):
            build_index(documents(spark, []), [Template("label", text)])


def test_report_matches_reference_without_python_udfs_or_shuffle(spark, sample):
    texts = collect_by_key(
        jobs.read_corpus_table(spark, sample, "documents"), "doc_id", "text"
    )
    report_df = jobs.licence_report(spark, sample)
    assert_no_python_udfs(report_df)
    assert "Exchange" not in get_physical_plan(report_df)
    assert get_physical_plan(report_df).count("regexp_extract_all") == 1
    assert collect_by_key(report_df, "doc_id", *REPORT_COLUMNS) == {
        doc_id: plain_report(text) for doc_id, text in texts.items()
    }
    for doc_id, base_labels, labels, score in collect_rows(
        report_df, "doc_id", "base_labels", "labels", "score"
    ):
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert (
            (labels != "")
            == (0 < score <= 1)
            == (base_labels != "" or "reserved" in reference_tokenize(texts[doc_id]))
        )


def test_report_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    name_variants = [
        "CC_BY cc cc by by",
        "mİt license, MIT\xa0license, mit\x00LICENSE",
        "cc by " * 30_000,
        "license mit",
        "cc",
    ]
    texts = [*EDGE_CASE_TEXTS, *name_variants, *name_variants]
    docs_df = add_conflicting_columns(
        documents(spark, texts, [None, 1] * 9 + [1]), "scan", "word", "count"
    )
    docs_df.coalesce(1).write.parquet(f"{tmp_path}/full/documents.parquet")
    docs_df.where(lit(False)).write.parquet(f"{tmp_path}/empty/documents.parquet")
    assert collect_rows(
        jobs.licence_report(spark, f"{tmp_path}/full"), *REPORT_COLUMNS
    ) == list(map(plain_report, texts))
    assert jobs.licence_report(spark, f"{tmp_path}/empty").collect() == []

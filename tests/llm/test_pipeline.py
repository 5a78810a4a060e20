"""Test that each pipeline stage is applied and that a full run packs exactly the retained documents."""

from __future__ import annotations

from collections import defaultdict
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit

import corpus_pipeline
from millrace.llm.bpe import load_vocabulary
from millrace.llm.jobs import END_OF_TEXT
from millrace.llm.packing import SEQUENCE_COSTS
from millrace.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    add_conflicting_columns,
)
from tests.support import collect_by_key, collect_rows


def write_corpus(spark, corpus_dir, texts: list, ids: list, labels: list) -> str:
    docs_df = documents(spark, texts, ids).withColumns(
        {
            "lang": lit(None).cast("string"),
            "source": lit("made up"),
            "n_chars": length("text").cast("long"),
        }
    )
    add_conflicting_columns(
        docs_df, "kept", "fingerprint", "row", "n_tokens"
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def decoded(sequences_df: DataFrame) -> dict[int, str]:
    """Reassemble each document from its chunks in the packed sequences and return the decoded text by document ID."""
    vocabulary = load_vocabulary()
    chunks = []
    token_ids_by_doc = defaultdict(list)
    for _, input_ids, n_tokens, doc_ids, starts, first_tokens in collect_rows(
        sequences_df
    ):
        assert len(input_ids) in SEQUENCE_COSTS and set(input_ids[n_tokens:]) <= {
            vocabulary.special_ids[END_OF_TEXT]
        }
        slices = (input_ids[start:end] for start, end in pairwise([*starts, n_tokens]))
        chunks += zip(doc_ids, first_tokens, slices, strict=True)
    for doc_id, first_token, chunk in sorted(chunks):
        assert first_token == len(token_ids_by_doc[doc_id])
        token_ids_by_doc[doc_id] += chunk
    return dict(
        zip(
            token_ids_by_doc,
            vocabulary.decode(pa.array(token_ids_by_doc.values())).to_pylist(),
            strict=True,
        )
    )


def test_applies_every_stage(spark, tmp_path):
    clean_texts = [prose(i) for i in range(100)]
    toxic_texts = [prose(i) + " You nitwit, you dolt." for i in range(100, 140)]
    low_quality_texts = [prose(i).replace(" ", "$$$ ") for i in range(140, 160)]
    pii_text = prose(160) + " Write to kim@example.org."
    texts = [
        *clean_texts,
        *toxic_texts,
        *low_quality_texts,
        pii_text,
        clean_texts[0].replace("\n", "\n ").lower(),
        *EDGE_CASE_TEXTS,
    ]
    labels = [
        (doc_id, int(doc_id < 140), int(100 <= doc_id < 140))
        for doc_id in range(0, 160, 2)
    ] + [(1, None, None)]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [*texts, clean_texts[1], clean_texts[2]],
        [*range(len(texts)), 1, None],
        labels,
    )

    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    input_dtypes, ids_per_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_dtypes
        ids_per_stage.append({doc_id for (doc_id,) in collect_rows(docs_df, "doc_id")})
    retained_ids = {*range(100), 160}
    assert ids_per_stage == [
        {*range(140), 160, 161, None},
        retained_ids | {161, None},
        retained_ids,
        retained_ids,
    ]
    redacted_text = pii_text.replace("kim@example.org", "<EMAIL>")
    expected = {
        doc_id: (text, len(text))
        for doc_id, text in (*enumerate(clean_texts), (160, redacted_text))
    }
    assert collect_by_key(docs_df, "doc_id", "text", "n_chars") == expected
    sequences_df = corpus_pipeline.run(spark, corpus_dir)
    assert decoded(sequences_df) == {
        doc_id: text + END_OF_TEXT for doc_id, (text, _) in expected.items()
    }


def test_packed_sequences_round_trip_edge_case_and_long_texts(spark):
    sequences_df = corpus_pipeline.pack_sequences(
        spark, documents(spark, EDGE_CASE_TEXTS), ""
    )
    assert decoded(sequences_df) == {
        doc_id: (text or "") + END_OF_TEXT
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )

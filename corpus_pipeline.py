"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Cheap filters run first to reduce the input of later stages,
and deduplication runs before redaction so that documents are compared on their original text. Every stage except the
last preserves its input columns.

The first stage drops null, blank and very short texts, and the third removes duplicate rows. Very long texts are scored
and redacted whole, then split across several sequences. Null and duplicate ids are allowed. Extra columns pass through
the first four stages regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from millrace.llm import jobs, pii, quality_classifier, quality_rules, simhash
from millrace.sources.published import publish


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the weighted vote of the quality rules."""
    return quality_rules.filter_by_quality(docs)


def filter_by_grade(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents predicted to be clean. The model is trained on the unfiltered corpus, which covers all grades."""
    return quality_classifier.filter_by_predicted_grade(
        docs, jobs.fit_quality_model(spark, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` if the column exists."""
    redacted = pii.redact(docs, pii.fit_on_corpus(docs))
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into padded `input_ids` sequences, with `doc_ids` and their `starts` offsets."""
    return jobs.training_sequences(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_grade),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table of a corpus directory, materializing each result as Parquet.

    If `output` is set, each stage's result is published to that directory under the stage name.
    """
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = publish(stage(spark, docs, sf_dir), output, name)
    return docs

"""Jobs that run the operators on a corpus directory of Parquet tables: `documents`, `labels`, `pages`, `benchmark`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from millrace.llm import (
    bpe,
    infilling,
    lexical_search,
    licences,
    likeness_calibration,
    packing,
    pii,
    preferences,
    quality_classifier,
    quality_rules,
    simhash,
    style_tree,
    url_rules,
)
from millrace.llm.licence_templates import COMMON_NAMES, TEMPLATES
from millrace.llm.pii_spans import PATTERN_KINDS

# Site-specific allow/block rules as (host, path, verdict). These take precedence over the default patterns.
SITE_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
_SITE_PRIORITY = 1

END_OF_TEXT = "<|endoftext|>"


def read_corpus_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def fit_quality_model(
    spark: SparkSession, corpus: str
) -> quality_classifier.OrdinalModel:
    """Fit the quality model on the corpus labels: grade 0 is low quality, 1 is well written but toxic, 2 is clean.

    Labels that are too incomplete to determine a grade are excluded.
    """
    quality, toxic = col("quality"), col("toxic")
    grade = (
        when(quality == 0, 0)
        .when((quality == 1) & (toxic == 1), 1)
        .when((quality == 1) & (toxic == 0), 2)
    )
    ratings = read_corpus_table(spark, corpus, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return quality_classifier.fit_ordinal_model(
        read_corpus_table(spark, corpus, "documents"), ratings, top_grade=2
    )


def pack_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack documents by BPE token count, adding one token per document for the end-of-text token."""
    n_tokens = bpe.token_count("text", bpe.load_vocabulary(tokenizer)) + 1
    return packing.pack(documents.select("doc_id", n_tokens.alias("n_tokens")))


def training_sequences(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize documents, append `END_OF_TEXT` to each, and pack them into sequences padded with the same token."""
    vocabulary = bpe.load_vocabulary(tokenizer)
    eot_id = vocabulary.special_ids[END_OF_TEXT]
    tokens = documents.select(
        "doc_id", array_append(bpe.encode("text", vocabulary), eot_id).alias("ids")
    )
    return packing.build_packed_sequences(tokens, padding_id=eot_id)


def preference_examples(
    chosen: DataFrame, rejected: DataFrame, tokenizer: str | None = None
) -> DataFrame:
    """Format each conversation pair as a prompt and two completions, with token ids and loss masks."""
    return preferences.with_tokens(
        preferences.format_preferences(chosen, rejected), bpe.load_vocabulary(tokenizer)
    )


def document_grades(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's expected grade, its probability of being clean, and whether it is selected."""
    graded = quality_classifier.grade_documents(
        _texts(spark, corpus), fit_quality_model(spark, corpus)
    )
    return graded.drop("text")


def token_digests(
    spark: SparkSession, corpus: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    round_trip = bpe.encode_and_decode("text", bpe.load_vocabulary(tokenizer))
    return (
        _texts(spark, corpus)
        .select("doc_id", round_trip.alias("coded"))
        .select(
            "doc_id",
            size("coded.ids").cast("long").alias("n_tokens"),
            sha2(array_join(col("coded.ids").cast("array<string>"), ","), 256).alias(
                "ids_sha256"
            ),
            sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def page_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract the main text of each page and return it with its length."""
    pages = read_corpus_table(spark, corpus, "pages").select("page_id", "url", "html")
    extracted = style_tree.extract_main_text(pages)
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def personal_data_report(spark: SparkSession, corpus: str) -> DataFrame:
    """Report PII per document: counts and a digest of the pattern matches, and all spans including the model's."""
    documents = _texts(spark, corpus)
    detections = documents.select(
        "doc_id", pii.detect_pii("text", pii.fit_on_corpus(documents)).alias("found")
    )
    pattern_spans = F.filter("found", lambda span: span["by_pattern"])

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detections.select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def edited_fingerprints(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's fingerprint and its similarity to a half-replaced copy and to an unrelated document."""
    return likeness_calibration.compute_edit_similarity(_texts(spark, corpus))


def packed_sequences(
    spark: SparkSession, corpus: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_documents(_texts(spark, corpus), tokenizer)


def url_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the allow/block verdict for each page URL, with the site `rule` or default `pattern` that decided it."""
    rules = url_rules.create_rules_df(
        spark,
        [
            *((*rule, _SITE_PRIORITY) for rule in SITE_RULES),
            *url_rules.DEFAULT_BLOCK_RULES,
        ],
    )
    verdicts = url_rules.apply_url_rules(
        read_corpus_table(spark, corpus, "pages").select("page_id", "url"), rules
    )
    is_site_rule = col("priority") == _SITE_PRIORITY
    return verdicts.select(
        "page_id",
        "host",
        "path",
        when(is_site_rule, col("rule")).alias("rule"),
        "verdict",
        when(~is_site_rule, col("rule")).alias("pattern"),
    )


def quality_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's basic metrics, whether it passes the quality rules, and its quality probability."""
    return quality_rules.score_quality(_texts(spark, corpus)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
    )


def near_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(_texts(spark, corpus))
    return groups.select(
        "doc_id", simhash.as_hex("fingerprint").alias("fingerprint"), "component_id"
    )


def licence_report(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's licence `labels`, its highest match `score`, and all its `matches`.

    The base columns count and locate only name-only matches of the four most common licences.
    """
    documents = _texts(spark, corpus)
    scanned = documents.select(
        "doc_id", licences.build_index(documents, TEMPLATES).scan("text").alias("scan")
    )
    matches = col("scan.matches")
    base_matches = F.filter(
        matches,
        lambda match: match["template"].isin(*map(TEMPLATES.index, COMMON_NAMES)),
    )
    return scanned.select(
        "doc_id",
        "scan.n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        array_join(licences.distinct_labels(base_matches), ",").alias("base_labels"),
        array_join(licences.distinct_labels(matches), ",").alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
        matches,
    )


def benchmark_neighbours(spark: SparkSession, corpus: str, k: int = 10) -> DataFrame:
    """Return the top-k documents by BM25 for each benchmark item: the most likely sources of contamination."""
    items = read_corpus_table(spark, corpus, "benchmark").select(
        col("item_id").alias("query_id"), "text"
    )
    return lexical_search.search(_texts(spark, corpus), items, k).withColumnRenamed(
        "query_id", "item_id"
    )


def infilling_digests(spark: SparkSession, corpus: str, seed: int = 7) -> DataFrame:
    """Return each document's line count `n`, fill-in-the-middle split, and digests of its output and restored text."""
    return infilling.fill_in_middle(_texts(spark, corpus), seed).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(infilling.restore_original_text(col("output"), col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def _texts(spark: SparkSession, corpus: str) -> DataFrame:
    return read_corpus_table(spark, corpus, "documents").select("doc_id", "text")

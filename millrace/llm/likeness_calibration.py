"""Measure fingerprint similarity in a corpus, for half-overlapping texts and for unrelated ones.

Similarity depends on how the corpus is split into paragraphs and on how many paragraphs its documents already share. A
threshold for detecting edited copies of a document should lie between the two distributions measured here.

Null text is treated as empty, and a single document is paired with itself. Empty input returns no rows. Only `doc_id`
and `text` are read, so other columns cannot cause name collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lag,
    left,
    length,
    lit,
    sha2,
    shiftright,
    spark_partition_id,
    when,
)

from millrace.llm.multiset_hash import MultisetHash
from millrace.llm.text import sanitize_text

_MIN_ID = -(2**63)


def compute_edit_similarity(
    documents: DataFrame, hasher: MultisetHash = MultisetHash()
) -> DataFrame:
    """Fingerprint each (`doc_id`, `text`) and a copy whose second half is replaced by the start of the next document.

    `near_edited` is the similarity to the edited copy, and `near_next` is the similarity to the next document.
    The next document is the one with the next lower id, wrapping around from the lowest to the highest. Null ids sort
    lowest, and rows with the same id are ordered by text.
    """
    documents = documents.select(
        "doc_id",
        coalesce("doc_id", lit(_MIN_ID)).alias("key"),
        sanitize_text("text").alias("text"),
    )
    window = Window.partitionBy("range").orderBy("is_member", "key", "text")
    paired = (
        _partition_by_id_range(documents)
        .withColumn("own", hasher.of_text("text"))
        .withColumns(
            {"next_text": lag("text").over(window), "next": lag("own").over(window)}
        )
        .where("is_member")
        .withColumn("n_chars", length("text"))
    )
    half_length = shiftright("n_chars", 1)
    edited_text = concat(
        left("text", col("n_chars") - half_length), left("next_text", half_length)
    )
    edited = paired.withColumn("edited_text", edited_text).withColumn(
        "edited", hasher.of_text("edited_text")
    )
    return edited.select(
        "doc_id",
        col("n_chars").cast("long"),
        sha2("edited_text", 256).alias("edited_sha256"),
        hasher.as_hex("own").alias("fingerprint"),
        hasher.as_hex("edited").alias("edited_fingerprint"),
        hasher.likeness(col("own"), col("edited")).alias("near_edited"),
        hasher.likeness(col("own"), col("next")).alias("near_next"),
    )


def _partition_by_id_range(documents: DataFrame) -> DataFrame:
    """Range-partition the rows evenly by `key`, shuffling the texts once and avoiding a global window.

    The row with the highest key in each `range` is also copied into the next range, wrapping from the last to the
    first. `is_member` is false for these copies. Only one id per shuffle partition is collected to the driver.
    """
    n_ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys_df = documents.select("key").repartitionByRange(n_ranges, "key")
    bounds = sorted(
        bound
        for _, bound in keys_df.groupBy(spark_partition_id())
        .agg(F.max("key"))
        .collect()
    ) or [0]
    upper_bounds = from_json(lit(str(bounds)), "array<bigint>")
    key = col("key")

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(get(upper_bounds, index + step - 1) < key, index + step).otherwise(
            index
        )

    step_sizes = lit(
        [1 << power for power in reversed(range(len(bounds).bit_length()))]
    )
    range_id = col("home")
    member_flags = when(
        key == get(upper_bounds, range_id), lit([True, False])
    ).otherwise(lit([True]))
    return (
        documents.withColumn("home", aggregate(step_sizes, lit(0), binary_search_step))
        .withColumn("is_member", explode(member_flags))
        .withColumn(
            "range",
            when(col("is_member"), range_id).otherwise((range_id + 1) % len(bounds)),
        )
        .repartitionById(len(bounds), "range")
    )

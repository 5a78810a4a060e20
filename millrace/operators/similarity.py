"""Exact Jaccard set-similarity joins with prefix, length and positional filtering (Xiao et al., 2008).

A set is a sorted array without duplicates or nulls. Sets are deduplicated first, so duplicates add no comparisons.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    bit_or,
    bitwise_not,
    bool_or,
    call_function,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from millrace.functions.exact import ratio_at_least
from millrace.operators.joins import attach, hint_sort_merge
from millrace.sources.scratch import materialize

_BITMAP_WORDS = [f"bits_{word}" for word in range(4)]
# The filters use the threshold in integer millionths, rounded down. Only the final check needs decimal arithmetic.
_MILLION = 10**6


def find_similar_pairs(sets: DataFrame, threshold: Decimal) -> DataFrame:
    """Return all ordered (`probe`, `match`) pairs of `tokens` with `similarity` >= `threshold`, including self-pairs."""
    ranked = _sort_tokens_by_frequency(sets.select("tokens").distinct())
    return _similarity_join(ranked, ranked, threshold)


def find_best_matches(
    probes: DataFrame, reference: DataFrame, threshold: Decimal
) -> DataFrame:
    """Return the reference `match` with the highest `similarity` to the `tokens` of each `probe`, including ties.

    Probes whose best similarity is below `threshold` are omitted. Probes with an exact match skip the similarity join.
    """
    combined = probes.select("tokens", lit(True).alias("is_probe")).union(
        reference.select("tokens", lit(False))
    )
    is_probe = col("is_probe")
    is_known = col("is_known")
    sets = combined.groupBy("tokens").agg(
        bool_or(is_probe).alias("is_probe"), bool_or(~is_probe).alias("is_known")
    )
    ranked = _sort_tokens_by_frequency(sets)
    exact_matches = ranked.where(is_probe & is_known).select(
        "tokens", "tokens", lit(1.0)
    )
    fuzzy_matches = _similarity_join(
        ranked.where(is_probe & ~is_known), ranked.where(is_known), threshold
    )
    # Spark applies the rank limit within each task before the shuffle.
    rank = F.rank().over(Window.partitionBy("probe").orderBy(desc("similarity")))
    return (
        fuzzy_matches.withColumn("place", rank)
        .where(col("place") == 1)
        .drop("place")
        .union(exact_matches)
    )


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Return the distinct non-empty sets with an `id` and `ranked`, their tokens in ascending global frequency."""
    exploded = sets.withColumn("token", explode("tokens"))
    sorted_tokens = sort_array(collect_list(struct("count", "token")))["token"]
    with_counts = attach(exploded, exploded.groupBy("token").count(), "token")
    ranked = with_counts.groupBy(*sets.columns).agg(
        sorted_tokens.alias("ranked"), *_bitmap_aggregates("token")
    )
    return materialize(ranked.withColumn("id", monotonically_increasing_id()))


def _bitmap_aggregates(token_col: str) -> list[Column]:
    """Return one aggregate per word of a bitmap in which each token sets the bit it hashes to."""
    word_index = pmod(xxhash64(token_col), len(_BITMAP_WORDS))
    bit_index = pmod(F.hash(token_col), 64)
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    return [
        bit_or(when(word_index == i, mask).otherwise(0)).alias(name)
        for i, name in enumerate(_BITMAP_WORDS)
    ]


def _similarity_join(
    probes: DataFrame, reference: DataFrame, threshold: Decimal
) -> DataFrame:
    """Return the pairs that meet `threshold`. Only pairs from `_candidates` are joined to their tokens and verified."""
    if not 0 < threshold <= 1:
        raise ValueError("the least similarity must be over 0 and at most 1")
    overlap = col("overlap")
    union_size = F.size("probe") + F.size("match") - overlap
    return (
        _candidates(probes, reference, threshold)
        .transform(
            attach,
            hint_sort_merge(probes.select("id", col("tokens").alias("probe"))),
            id="probe_id",
        )
        .transform(
            attach,
            hint_sort_merge(reference.select("id", col("tokens").alias("match"))),
            id="match_id",
        )
        .withColumn("overlap", F.size(array_intersect("probe", "match")))
        .where(ratio_at_least(overlap, union_size, threshold))
        .select("probe", "match", (overlap / union_size).alias("similarity"))
    )


def _candidates(
    probes: DataFrame, reference: DataFrame, threshold: Decimal
) -> DataFrame:
    """Return the candidate (`probe_id`, `match_id`) pairs that pass the prefix, positional and bitmap filters.

    Similar sets must share a token in their prefixes, so only prefixes are joined; the smaller set can use a shorter
    one. The number of tokens following the rarest common token in each set gives an upper bound on the overlap.
    The bitmaps give another: a bit set on only one side implies a token missing from the other.
    """
    scaled_threshold = lit(int(threshold * _MILLION)).cast("long")

    def explode_prefixes(sets: DataFrame, alias: str, is_smaller: bool) -> DataFrame:
        size = F.size("ranked")
        min_overlap = (
            2 * size * scaled_threshold / (_MILLION + scaled_threshold)
            if is_smaller
            else size * scaled_threshold / _MILLION
        )
        prefix = posexplode(
            F.slice("ranked", 1, (size - ceil(min_overlap) + 1).cast("int"))
        )
        return sets.select(
            "id", *_BITMAP_WORDS, size.alias("size"), prefix.alias("at", "token")
        ).alias(alias)

    def overlap_upper_bound(side: str, other: str) -> Column:
        unmatched_bits = (
            col(f"{side}.{word}").bitwiseAND(bitwise_not(f"{other}.{word}"))
            for word in _BITMAP_WORDS
        )
        return col(f"{side}.size") - greatest(
            f"{side}.at", sum(map(bit_count, unmatched_bits))
        )

    def join_prefixes(probe_is_smaller: bool) -> DataFrame:
        max_overlap = least(
            overlap_upper_bound("a", "b"), overlap_upper_bound("b", "a")
        )
        join_conditions = [
            col("a.token") == col("b.token"),
            (col("a.size") < col("b.size")) == probe_is_smaller,
            max_overlap * (_MILLION + scaled_threshold)
            >= (col("a.size") + col("b.size")) * scaled_threshold,
        ]
        return (
            explode_prefixes(probes, "a", probe_is_smaller)
            .join(
                hint_sort_merge(explode_prefixes(reference, "b", not probe_is_smaller)),
                join_conditions,
            )
            .select(col("a.id").alias("probe_id"), col("b.id").alias("match_id"))
        )

    return join_prefixes(True).union(join_prefixes(False)).distinct()

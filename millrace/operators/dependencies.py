"""Approximate functional dependency discovery (Kivinen and Mannila, 1995)."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    count,
    exists,
    inline,
    lit,
    struct,
    when,
)


def profile_functional_dependencies(
    df: DataFrame, columns: Sequence[str], tolerance: Decimal
) -> DataFrame:
    """Test each subset of `columns` (`determinants`) against each remaining column (`dependent`). Nulls compare equal.

    `n_violations` is the minimum number of rows to remove for the dependency to hold exactly. A dependency `holds` if
    `n_violations / n_rows` is at most `tolerance`, and `is_minimal` if no proper subset of its determinants also holds.

    The table is scanned once, and duplicate rows are pre-aggregated before being exploded across the candidates.
    """

    def build_candidate(determinants: Sequence[str], dependent: str) -> Column:
        def project(names: Sequence[str]) -> Column:
            return struct(
                *(when(lit(name in names), col(name)).alias(name) for name in columns)
            )

        return struct(
            lit(list(determinants)).alias("determinants"),
            lit(dependent).alias("dependent"),
            project(determinants).alias("given"),
            project([dependent]).alias("found"),
        )

    subsets = (
        subset
        for size in range(1, len(columns))
        for subset in combinations(columns, size)
    )
    candidates = [
        build_candidate(subset, dependent)
        for subset in subsets
        for dependent in columns
        if dependent not in subset
    ]
    results = (
        df.groupBy(*columns)
        .agg(count("*").alias("n_rows"))
        .select("n_rows", inline(array(*candidates)))
        .groupBy("determinants", "dependent", "given", "found")
        .agg(F.sum("n_rows").alias("n_rows"))
        .groupBy("determinants", "dependent", "given")
        .agg(F.sum("n_rows").alias("n_rows"), F.max("n_rows").alias("n_agreeing"))
        .groupBy("determinants", "dependent")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(col("n_rows") - col("n_agreeing")).alias("n_violations"),
        )
        .withColumn("holds", col("n_violations") <= col("n_rows") * tolerance)
    )

    def is_proper_subset(other: Column) -> Column:
        return (F.size(array_except(other, "determinants")) == 0) & (
            F.size(other) < F.size("determinants")
        )

    valid_sets = collect_list(when(col("holds"), col("determinants"))).over(
        Window.partitionBy("dependent")
    )
    is_minimal = col("holds") & ~exists("holding", is_proper_subset)
    return (
        results.withColumn("holding", valid_sets)
        .withColumn("is_minimal", is_minimal)
        .drop("holding")
    )

"""Bounded-size sampling for model fitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64


def hash_sample(df: DataFrame, key: Column | str, size: int) -> DataFrame:
    """Return the `size` rows with the lowest key hash, adding the hash as `draw`. Independent of partitioning.

    Pre-filters to roughly twice `size` rows, since every task would otherwise send its own top rows to one partition.
    """
    fraction = (2 * size + 100) / max(df.count(), 1)
    max_hash = min(int(fraction * 2**64) - 2**63, 2**63 - 1)
    return (
        df.withColumn("draw", xxhash64(key))
        .where(col("draw") <= max_hash)
        .orderBy("draw")
        .limit(size)
    )

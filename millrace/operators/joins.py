"""Many-to-one joins that stay parallel when join keys are skewed."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def attach(
    rows: DataFrame,
    lookup: DataFrame,
    *shared: str,
    how: str = "left",
    **keys: Column | str,
) -> DataFrame:
    """Join `lookup` to `rows` and drop the lookup's join keys. Null keys never match.

    `shared` lists join keys with the same name on both sides. `keys` maps a key of `lookup` to a column of `rows`.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both sides of the join come directly
    from a shuffle and nothing downstream relies on its partitioning. A plain join breaks the first condition when
    the lookup was just aggregated by that key, and the second when the result is about to be. Null-safe equality
    hash-partitions on its own expressions, so it meets both. Two lookups on the same key would share those
    expressions, so join them to each other first and attach them once.

    No broadcast hint is set. Spark broadcasts a lookup it estimates to be small, unless `hint_sort_merge` is applied.
    """
    keys = {name: name for name in shared} | keys
    key_aliases = {name: f"_lookup_{name}" for name in keys}
    conditions = []
    for name, left in keys.items():
        right = col(key_aliases[name])
        conditions.append(
            right.isNotNull()
            & right.eqNullSafe(col(left) if isinstance(left, str) else left)
        )
    return rows.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def semi_join(
    rows: DataFrame, lookup: DataFrame, *shared: str, **keys: Column | str
) -> DataFrame:
    """Return rows whose key exists in `lookup`, which should have few duplicate keys. Keys work as in `attach`."""
    return attach(rows, lookup, *shared, how="left_semi", **keys)


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a DataFrame whose size grows with the input data.

    Spark estimates a table's size from its compressed files and the fraction of columns read. Millions of document
    numbers can be estimated at a few megabytes, yet take a hundred times as much memory on the driver and in every
    task when broadcast. A sort-merge join processes one partition at a time and can spill to disk.
    """
    return df.hint("merge")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

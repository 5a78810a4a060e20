"""Exact, level-wise frequent itemset mining and association rule generation (Zaki, 2000)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_append, array_remove, col, explode, size

from millrace.operators.joins import attach, semi_join, union_by_name
from millrace.sources.scratch import materialize


def find_frequent_itemsets(
    basket_items: DataFrame, min_support_count: int
) -> DataFrame:
    """Return each sorted itemset (`items`) found in at least `min_support_count` baskets, with its `count`.

    `basket_items` must be unique on (`basket`, `item`). Within a basket, two frequent itemsets that differ only in
    their last item form a candidate of the next size. Baskets are never collected into a single value, so Spark can
    split a large one like any other skewed join key, and only occurrences of frequent itemsets are materialized.
    """
    if min_support_count < 1:
        raise ValueError("least_baskets must be positive")
    empty_prefix = F.slice(array("item"), 1, 0)
    candidates = basket_items.select("basket", empty_prefix.alias("prefix"), "item")
    levels = []
    while True:
        frequent = materialize(
            candidates.groupBy("prefix", "item")
            .count()
            .where(col("count") >= min_support_count)
        )
        levels.append(
            frequent.select(array_append("prefix", col("item")).alias("items"), "count")
        )
        if frequent.isEmpty():
            return union_by_name(levels)
        occurrences = materialize(semi_join(candidates, frequent, "prefix", "item"))
        candidates = (
            occurrences.withColumnRenamed("item", "earlier")
            .join(occurrences, ["basket", "prefix"])
            .where(col("earlier") < col("item"))
            .select(
                "basket", array_append("prefix", col("earlier")).alias("prefix"), "item"
            )
        )


def derive_association_rules(itemsets: DataFrame, n_baskets: int) -> DataFrame:
    """Derive single-consequent rules, with support, confidence and lift, from `find_frequent_itemsets` output."""
    itemset_counts = itemsets.withColumnRenamed("items", "set")
    count = col("count")
    confidence = count / col("n_antecedent")
    return (
        itemsets.where(size("items") > 1)
        .withColumn("consequent", explode("items"))
        .withColumn("antecedent", array_remove("items", col("consequent")))
        .transform(
            attach,
            itemset_counts.withColumnRenamed("count", "n_antecedent"),
            set="antecedent",
        )
        .transform(
            attach,
            itemset_counts.withColumnRenamed("count", "n_consequent"),
            set=array("consequent"),
        )
        .select(
            "antecedent",
            "consequent",
            count,
            (count / n_baskets).alias("support"),
            confidence.alias("confidence"),
            (confidence / (col("n_consequent") / n_baskets)).alias("lift"),
        )
    )

"""Market basket analysis of domestic orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from millrace.operators.itemsets import derive_association_rules, find_frequent_itemsets
from millrace.plans.domestic import DomesticSales
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.scratch import materialize
from millrace.sources.tables import TableSource, read_tables


def materials_ordered_together(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    least_orders: int = 5,
) -> DataFrame:
    """Return association rules for materials that are frequently ordered together.

    Returns one row per item (`consecuente`) of each itemset of two or more materials found in at least
    `least_orders` orders. `confianza` (confidence) is the share of orders containing the other items (`antecedente`)
    that also contain this one. `elevacion` (lift) is the confidence divided by the item's share of all orders.
    Materials in the same itemset are best stocked at the same centre.
    """
    lines = DomesticSales.of(
        read_tables(spark, source, "vbak", "vbap"), settings
    ).lines()
    basket_items = materialize(
        lines.select("id_documento", "material")
        .dropna()
        .distinct()
        .toDF("basket", "item")
    )
    rules = derive_association_rules(
        find_frequent_itemsets(basket_items, least_orders),
        basket_items.select("basket").distinct().count(),
    )
    return rules.select(
        array_join("antecedent", ", ").alias("antecedente"),
        col("consequent").alias("consecuente"),
        (size("antecedent") + 1).cast("long").alias("materiales"),
        col("count").alias("pedidos"),
        col("support").alias("soporte"),
        col("confidence").alias("confianza"),
        col("lift").alias("elevacion"),
    )

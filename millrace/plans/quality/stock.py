"""Audit for stock that is excluded from reports or does not reconcile with batch quantities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from millrace.functions.choices import case_when
from millrace.functions.numbers import total
from millrace.operators.batches import aggregate_batch_quantities, read_batch_tables
from millrace.operators.joins import union_by_name
from millrace.operators.stock import PLACE_KEY, is_in_locations
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.tables import TableSource


def stock_location_audit(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the usage category, total stock and stock anomaly counts for each plant and storage location.

    `uso` is the stock bucket name, `dano` for a damaged-goods location, or `sin_asignar` for an unmapped location
    that no report counts, such as a new one not yet in the settings. A material is `descuadrado` when its batches'
    free stock does not sum to the location's stock, which makes batch monitors and stock reports disagree.
    """
    buckets = settings.factory_buckets + settings.logistics_buckets
    usage_category = case_when(
        *((is_in_locations(bucket.places), bucket.name) for bucket in buckets),
        (is_in_locations(settings.damage_places), "dano"),
        otherwise="sin_asignar",
    )
    tables = read_batch_tables(spark, source, "mard")
    stock = col("stock")
    return (
        union_by_name(
            [
                tables["mard"].select(*PLACE_KEY, "labst"),
                aggregate_batch_quantities(tables),
            ]
        )
        .groupBy(*PLACE_KEY)
        .agg(total("labst").alias("stock"), total("free").alias("in_batches"))
        .groupBy("werks", "lgort", usage_category.alias("uso"))
        .agg(
            count_if(stock != 0).alias("materiales"),
            total(stock).alias("unidades"),
            count_if(stock < 0).alias("materiales_negativos"),
            count_if(stock != col("in_batches")).alias("materiales_descuadrados"),
        )
    )

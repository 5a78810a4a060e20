"""Freight cost allocation to order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, bool_or, col, greatest, lit, when

from millrace.functions.numbers import QUANTITY_TYPE
from millrace.functions.text import document_key
from millrace.operators.allocation import prorate_amount
from millrace.operators.flow import (
    DELIVERY,
    filter_edges_by_target_type,
    later_documents,
)
from millrace.operators.joins import attach
from millrace.operators.orders import LINE_KEY, select_order_lines
from millrace.operators.running import with_running_total
from millrace.operators.transports import freight_amount, explode_freight_items, loads
from millrace.operators.units import build_unit_conversions, with_measures
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.scratch import materialize
from millrace.sources.tables import TableSource, Tables, read_tables


def freight_cost_allocation(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate each transport's freight cost per currency to its order lines, pro rata by delivered weight.

    Allocations sum to each cost to the cent. The cost is split equally if no line has a weight. Transports with no
    matching order lines keep their costs in rows with a null line key, so totals reconcile with the freight documents.
    """
    tables = read_tables(spark, source, "vttk", "vbfa", "vbap", "likp_vbrk", "mara")
    line_weights = materialize(_compute_carried_weights(tables, settings))
    weight_flags = line_weights.groupBy("tknum").agg(
        bool_or(col("kg") > 0).alias("is_weighed")
    )
    weight = when(col("is_weighed"), col("kg")).otherwise(1)
    allocation_weights = attach(line_weights, weight_flags, "tknum").withColumn(
        "weight", weight
    )
    cumulative_weights = with_running_total(
        allocation_weights,
        "weight",
        group=["tknum"],
        order=LINE_KEY,
        before="before",
        overall="overall",
    )
    costs = (
        explode_freight_items(tables["vttk"])
        .groupBy("tknum", "waers")
        .agg(freight_amount(settings))
    )
    allocated_amount = prorate_amount(
        *map(col, ("importe", "before", "weight", "overall"))
    ).alias("importe")
    allocations = attach(cumulative_weights, costs, "tknum", how="inner").select(
        "tknum", "waers", *LINE_KEY, "kg", allocated_amount
    )
    return allocations.unionByName(
        attach(costs, weight_flags, "tknum", how="left_anti"), allowMissingColumns=True
    )


def _compute_carried_weights(tables: Tables, settings: Settings) -> DataFrame:
    """Compute the delivered weight (`kg`) per transport and order line, for transports with freight cost items."""
    deliveries = later_documents(
        filter_edges_by_target_type(tables["vbfa"], DELIVERY),
        tables["likp_vbrk"],
        how="left",
    )
    transport_deliveries = loads(
        tables["vttk"].where(array_size("vfkp") > 0), "tknum"
    ).distinct()
    lines = (
        attach(
            deliveries, transport_deliveries, entrega=document_key("vbeln"), how="inner"
        )
        .groupBy(
            "tknum", col("vbelv").alias("id_documento"), col("posnv").alias("posicion")
        )
        .agg(F.sum("lfimg").cast(QUANTITY_TYPE).alias("cantidad_venta"))
        .transform(
            attach,
            select_order_lines(tables["vbap"]).drop("cantidad_venta"),
            *LINE_KEY,
            how="inner",
        )
        .transform(attach, build_unit_conversions(tables["mara"], settings), "material")
    )
    return with_measures(lines).select(
        "tknum", *LINE_KEY, greatest("kg_venta", lit(0)).alias("kg")
    )

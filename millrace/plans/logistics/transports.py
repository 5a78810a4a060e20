"""Jobs for freight costs, shipment consolidation and truck load packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from millrace.operators.fulfilment import truck_load_aggregates
from millrace.operators.graphs import group_by_component, node
from millrace.operators.joins import attach, semi_join
from millrace.operators.masters import select_master_table
from millrace.operators.packing import assign_trucks
from millrace.operators.transports import (
    CONSOLIDATOR_COST_TYPE,
    aggregate_freight_by_carrier,
    get_line_deliveries,
    loads,
)
from millrace.plans.domestic import DomesticSales
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.tables import TableSource, read_tables


def consolidator_freight(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate cargo consolidation charges by carrier and currency."""
    tables = read_tables(spark, source, "vttk", "masters")
    freight = aggregate_freight_by_carrier(
        tables["vttk"], CONSOLIDATOR_COST_TYPE, settings
    )
    return attach(
        freight,
        select_master_table(tables["masters"], "lfa1", proveedor="name1"),
        codigo="tdlnr",
    ).select("tdlnr", "waers", "proveedor", "posiciones", "transportes", "importe")


def shipment_consolidation_groups(
    spark: SparkSession, source: TableSource
) -> DataFrame:
    """Group orders that share transports, directly or transitively, into connected components.

    Orders and transports are connected through delivery nodes. Connecting them directly would produce the
    Cartesian product of each delivery's orders and transports.
    """
    tables = read_tables(spark, source, "vbfa", "vttk")
    order_deliveries = (
        get_line_deliveries(tables["vbfa"]).select("entrega", "vbeln").distinct()
    )
    transport_deliveries = loads(tables["vttk"], "tknum")
    delivery_node = node("D", "entrega").alias("a")
    order_edges = semi_join(
        order_deliveries, transport_deliveries.select("entrega").distinct(), "entrega"
    )
    transport_edges = semi_join(
        transport_deliveries, order_deliveries.select("entrega").distinct(), "entrega"
    )
    edges = order_edges.select(delivery_node, node("O", "vbeln").alias("b")).union(
        transport_edges.select(delivery_node, node("T", "tknum"))
    )
    return group_by_component(edges, "O", "id_documento", pedidos="O", transportes="T")


def truck_load_packing(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Bin-pack domestic orders into trucks by logistics zone and delivery date, subject to truck capacity."""
    sales = DomesticSales.of(
        read_tables(spark, source, "vbak", "vbap", "mara", "masters"), settings
    )
    delivery_date = col("fecha_entrega_preferente_efectiva").alias("fecha")
    orders = (
        sales.with_measures(
            sales.with_routing(sales.lines()).where(isnotnull("clase_camion"))
        )
        .groupBy("id_documento", "zona_logistica", delivery_date, "max_vol", "max_kg")
        .agg(*truck_load_aggregates())
        .drop("ocupacion_camion", "ocupacion_camion_kg")
    )
    return assign_trucks(orders, ["zona_logistica", "fecha"]).drop("max_vol", "max_kg")

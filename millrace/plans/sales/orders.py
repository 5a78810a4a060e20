"""Order-level sales plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.blocks import explode_blocks
from millrace.operators.fulfilment import (
    order_outcome_aggregates,
    truck_load_aggregates,
    with_shipping_status,
)
from millrace.operators.orders import (
    select_order_headers,
    with_code_texts,
    with_customers,
    with_deadlines,
    with_routing,
)
from millrace.plans.domestic import FLOW_SOURCES, DomesticSales
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.published import publish
from millrace.sources.tables import TableSource, read_table, read_tables


def order_partners(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each order's ship-to party and payer, and whether the payer is a key account."""
    tables = read_tables(spark, source, "vbak", "masters")
    orders = with_customers(
        select_order_headers(tables["vbak"]), tables["masters"], settings
    )
    return with_routing(orders, tables["masters"], settings).select(
        "id_documento",
        "codigo_destinatario_mercaderia",
        "nombre_destinatario_mercaderia",
        "mcod2_destinatario_mercaderia",
        "sortl_destinatario_mercaderia",
        "region",
        "codigo_responsable_factura",
        "nombre_responsable_factura",
        "cliente_fillrate",
    )


def order_deadlines(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each order's expiry date and requested delivery date, after correcting its guarantee date."""
    return with_deadlines(
        select_order_headers(read_table(spark, source, "vbak")), settings
    ).select(
        "id_documento",
        "cuenta_clave",
        "gwldt_ajustado",
        "fecha_vigencia",
        "fecha_entrega_preferente_efectiva",
        "plazo_restante",
        "dias_atraso_preferente",
    )


def order_routing(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the logistics zone, supplying centre and truck class for each order's destination."""
    tables = read_tables(spark, source, "vbak", "masters")
    return with_routing(
        select_order_headers(tables["vbak"]), tables["masters"], settings
    ).select(
        "id_documento",
        "region",
        "zona_logistica",
        "centro_abastecedor",
        "clase_camion",
        "max_vol",
        "max_kg",
    )


def order_code_texts(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Look up the descriptions of each order's sales group, channel, division and delivery block codes."""
    tables = read_tables(spark, source, "vbak", "masters")
    return with_code_texts(
        select_order_headers(tables["vbak"]), tables["masters"], settings
    ).select(
        "id_documento",
        "descripcion_grupo_vendedores",
        "descripcion_canal",
        "descripcion_sector",
        "descripcion_bloqueo_entrega",
    )


def order_fulfillment(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate each domestic order's lines into a single outcome and shipping status."""
    sales = DomesticSales.of(read_tables(spark, source, *FLOW_SOURCES), settings)
    lines = with_shipping_status(sales.lines_with_outcome(), settings)
    return lines.groupBy("id_documento").agg(*order_outcome_aggregates(settings))


def truck_occupancy(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the share of truck capacity that each domestic order uses, by volume and by gross weight."""
    sales = DomesticSales.of(
        read_tables(spark, source, "vbak", "vbap", "mara", "masters"), settings
    )
    return (
        sales.with_measures(sales.with_routing(sales.lines()))
        .groupBy("id_documento")
        .agg(*truck_load_aggregates())
    )


def block_intervals(
    spark: SparkSession, source: TableSource, output: str | None = None
) -> DataFrame:
    """Publish the intervals during which each order was under a credit or delivery block."""
    return publish(
        explode_blocks(select_order_headers(read_table(spark, source, "vbak"))),
        output,
        "block_intervals",
    )

"""Sales plans with one row per order line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.choices import any_of
from millrace.operators.demand import is_unexpired
from millrace.operators.flow import (
    DELIVERY,
    billing_kind_conditions,
    billing_aggregates,
    delivery_aggregates,
    filter_edges_by_target_type,
    later_documents,
    with_billing_flags,
    with_roll_up,
)
from millrace.operators.fulfilment import (
    OVERDUE,
    PENDING,
    has_outcome,
    with_aging,
    with_closure,
    with_shipping_status,
)
from millrace.operators.joins import attach, semi_join
from millrace.operators.orders import (
    LINE_KEY,
    select_order_headers,
    select_order_lines,
    with_commercial_terms,
    with_customer_order_number,
)
from millrace.operators.units import build_unit_conversions, with_measures
from millrace.plans.domestic import FLOW_SOURCES, DomesticSales
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.tables import TableSource, Tables, read_tables


def domestic_order_lines(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the period's domestic order lines with their header fields and net value in pesos."""
    sales = DomesticSales.of(read_tables(spark, source, "vbak", "vbap"), settings)
    return sales.lines().select(
        *LINE_KEY,
        "oc_cliente",
        "fecha_creacion",
        "fecha_garantia",
        "fecha_entrega_preferente",
        "grupo_vendedores",
        "canal_distribucion",
        "sector",
        "bloqueo_entrega",
        "status_credito",
        "descripcion_status_credito",
        "material",
        "cantidad_venta",
        "um_venta",
        "motivo_rechazo",
        "centro_vbap",
        "valor_neto_clp",
    )


def line_commercial_terms(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return each line's customer order number, Incoterm and first schedule date."""
    tables = read_tables(spark, source, "vbak", "vbap")
    lines = attach(
        select_order_lines(tables["vbap"]),
        with_commercial_terms(select_order_headers(tables["vbak"])),
        "id_documento",
    )
    return with_customer_order_number(lines).select(
        *LINE_KEY, "oc_cliente_posicion", "incoterm_cabecera", "primera_fecha"
    )


def line_delivery_rollup(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return each line's first delivery creation date, latest shipment date and total delivery quantity."""
    return _build_lines_with_deliveries(
        read_tables(spark, source, "vbap", "vbfa", "likp_vbrk")
    ).select(
        *LINE_KEY,
        "fecha_creacion_entrega",
        "fecha_envio",
        "cantidad_despachada",
        "dias_creacion_a_despacho",
    )


def line_billing_rollup(spark: SparkSession, source: TableSource) -> DataFrame:
    """Aggregate each line's invoices, credit notes and returns, with the latest date of each document type."""
    tables = read_tables(spark, source, "vbap", "vbfa", "likp_vbrk")
    lines = select_order_lines(tables["vbap"])
    # Filter early: half of all billing edges start at a delivery or an invoice and would be aggregated needlessly.
    edges = semi_join(
        tables["vbfa"], lines.select("id_documento").distinct(), id_documento="vbelv"
    )
    billing_documents = later_documents(edges, tables["likp_vbrk"]).where(
        any_of(billing_kind_conditions().values())
    )
    return with_billing_flags(
        with_roll_up(lines, billing_documents, *billing_aggregates())
    ).select(
        *LINE_KEY,
        "numero_factura",
        "tipos_factura",
        "fecha_factura",
        "facturado",
        "numero_nota_credito",
        "fecha_nota_credito",
        "tiene_nota_credito",
        "numero_devolucion",
        "fecha_devolucion",
        "tiene_devolucion",
    )


def line_measures(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Convert each line's quantity to base units, cubic metres and kilograms using the domestic conversion rules."""
    tables = read_tables(spark, source, "vbap", "mara")
    lines = attach(
        select_order_lines(tables["vbap"]),
        build_unit_conversions(tables["mara"], settings),
        "material",
    )
    return with_measures(lines).select(
        *LINE_KEY, "cantidad_base", "m3_venta", "kg_venta", "kg_neto_venta"
    )


def line_closures(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each line's rejection reason and classify automatically closed lines by how much had shipped."""
    tables = read_tables(spark, source, "vbap", "vbfa", "likp_vbrk", "masters")
    return with_closure(
        _build_lines_with_deliveries(tables), tables["masters"], settings
    ).select(
        *LINE_KEY, "descripcion_motivo_rechazo", "pedido_cerrado", "categoria_cierre"
    )


def line_shipping_status(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each domestic line's shipping status (shipped, awaiting pick-up or planned) and on-time flag."""
    sales = DomesticSales.of(read_tables(spark, source, *FLOW_SOURCES), settings)
    lines = with_shipping_status(sales.lines_with_deliveries(), settings)
    return lines.select(*LINE_KEY, "estado_envio", "envio_a_tiempo")


def line_fulfillment(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each domestic line's deadline and outcome: fulfilled, partial, late, lost, overdue or pending."""
    sales = DomesticSales.of(read_tables(spark, source, *FLOW_SOURCES), settings)
    return sales.lines_with_outcome().select(
        *LINE_KEY, "fecha_limite", "categoria_cumplimiento"
    )


def backlog_aging(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign overdue and pending domestic lines to aging buckets, ranked from most overdue to most days remaining."""
    sales = DomesticSales.of(read_tables(spark, source, *FLOW_SOURCES), settings)
    backlog = (
        sales.where(is_unexpired(settings))
        .lines_with_outcome()
        .where(has_outcome(OVERDUE, PENDING))
    )
    return with_aging(backlog, settings).select(
        *LINE_KEY, "dias", "segmento_dias_vigencia", "orden_segmento_dias_vigencia"
    )


def _build_lines_with_deliveries(tables: Tables) -> DataFrame:
    deliveries = later_documents(
        filter_edges_by_target_type(tables["vbfa"], DELIVERY), tables["likp_vbrk"]
    )
    return with_roll_up(
        select_order_lines(tables["vbap"]), deliveries, *delivery_aggregates()
    )

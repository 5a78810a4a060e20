"""Denormalized domestic sales report covering the full order cycle, with one row per order line."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from millrace.concurrency import run_concurrently
from millrace.functions.numbers import or_zero
from millrace.operators.demand import (
    aggregate_demand_by_material,
    is_open,
    segment_columns,
    with_open_demand,
    with_stock_categories,
)
from millrace.operators.flow import (
    billing_aggregates,
    delivery_aggregates,
    with_billing_flags,
    with_roll_up,
)
from millrace.operators.fulfilment import (
    order_outcome_aggregates,
    truck_load_aggregates,
    with_aging,
    with_closure,
    with_fulfilment,
    with_shipping_status,
)
from millrace.operators.joins import attach, hint_sort_merge
from millrace.operators.materials import pivot_material_attributes, with_catalog
from millrace.operators.orders import (
    with_code_texts,
    with_commercial_terms,
    with_customer_order_number,
    with_customers,
)
from millrace.operators.repack import (
    order_repack_aggregates,
    suggest_pack_sizes,
    count_lines_by_quantity,
    with_repack,
)
from millrace.operators.stock import aggregate_bucket_units, with_bucket_volumes
from millrace.plans.domestic import FLOW_SOURCES, DomesticSales
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.scratch import materialize
from millrace.sources.tables import TableSource, Tables, read_tables

SOURCES = (*FLOW_SOURCES, "mara", "mard", "zrc", "masters")

_LEVEL_COLUMN_ALIASES = {
    "nivel_2": "nivel_2_familia",
    "nivel_3": "nivel_3_subfamilia",
    "nivel_4": "nivel_4_marca",
}

_MASTER_COLUMNS = """
    descripcion_material tipo_material stock_pedido tipo_fillrate cant_min_pedido_tcdc volum voleh
""".split()

# Order columns used by line-level rules. The remaining order columns are descriptive and are joined last.
_ORDER_RULE_COLUMNS = """
    canal_distribucion incoterm_cabecera fecha_vigencia fecha_entrega_preferente_efectiva fecha_limite
    codigo_destinatario_mercaderia vbkd
""".split()


def domestic_sales_report(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every domestic line with its deadlines, shipping, billing, outcome, stock position and repacking.

    Order-level and material-level metrics are repeated on each line, so aggregate them with max rather
    than sum.
    """
    return sales_report_rows(read_tables(spark, source, *SOURCES), settings)


def sales_report_rows(tables: Tables, settings: Settings) -> DataFrame:
    """Build the report from two concurrently materialized tables: line facts and material facts."""
    sales = DomesticSales.of(tables, settings)
    line_facts, material_facts = run_concurrently(
        sales.orders.sparkSession,
        [
            lambda: materialize(_build_line_facts(sales)),
            lambda: materialize(_build_material_facts(sales)),
        ],
    )
    lines = (
        line_facts.transform(with_repack, settings)
        .transform(with_shipping_status, settings)
        .transform(with_fulfilment, settings)
    )
    demand = aggregate_demand_by_material(lines.where(is_open(settings)), settings)
    pack_suggestions = suggest_pack_sizes(count_lines_by_quantity(lines), settings)
    stock_columns = [
        name for name in material_facts.columns if name.startswith(("un_", "m3_"))
    ]

    # Join all material-level data first so that the lines are shuffled by material only once.
    materials = lines.select("material").distinct()
    for material_df in (material_facts, demand, pack_suggestions):
        materials = materials.join(hint_sort_merge(material_df), "material", "left")
    repack_applies = col("aplica_repaqueteo") == "S"
    return (
        _pack_into_struct(
            with_closure(lines, tables["masters"], settings), "_line", settings
        )
        .transform(
            attach,
            hint_sort_merge(_pack_into_struct(materials, "_material", settings)),
            "material",
        )
        .transform(
            attach,
            hint_sort_merge(
                _pack_into_struct(
                    _build_order_profiles(sales, lines), "_order", settings
                )
            ),
            "id_documento",
        )
        .select("*", "_line.*", "_material.*", "_order.*")
        .transform(with_billing_flags)
        .transform(with_open_demand, settings)
        .transform(with_stock_categories, settings)
        .transform(with_aging, settings)
        .withColumns(
            {name: or_zero(name) for name in stock_columns + _metric_columns(demand)}
            | {
                name: when(repack_applies, col(name))
                for name in _metric_columns(pack_suggestions)
            }
        )
        .withColumnsRenamed(_LEVEL_COLUMN_ALIASES)
        .select(report_columns(settings))
    )


def report_columns(settings: Settings) -> list[str]:
    """Return the report's column names in order. Stock bucket and urgency segment columns depend on the settings."""
    factory_buckets = settings.factory_buckets
    logistics_buckets = settings.logistics_buckets
    stock_columns = [
        f"m3_{bucket.name}" for bucket in factory_buckets + logistics_buckets
    ]
    stock_columns += [
        f"un_{bucket.name}" for bucket in logistics_buckets + factory_buckets
    ]
    return f"""
        id_documento oc_cliente oc_cliente_posicion incoterm_cabecera
        fecha_creacion fecha_garantia fecha_entrega_preferente fecha_entrega_preferente_efectiva fecha_vigencia
        plazo_restante dias_atraso_preferente primera_fecha
        fecha_creacion_entrega fecha_envio cantidad_despachada estado_envio dias_creacion_a_despacho
        envio_a_tiempo categoria_cumplimiento
        numero_factura tipos_factura fecha_factura facturado
        numero_nota_credito fecha_nota_credito tiene_nota_credito numero_devolucion fecha_devolucion tiene_devolucion
        grupo_vendedores descripcion_grupo_vendedores canal_distribucion descripcion_canal sector descripcion_sector
        bloqueo_entrega descripcion_bloqueo_entrega status_credito descripcion_status_credito
        posicion motivo_rechazo descripcion_motivo_rechazo pedido_cerrado categoria_cierre
        codigo_destinatario_mercaderia nombre_destinatario_mercaderia
        mcod2_destinatario_mercaderia sortl_destinatario_mercaderia
        codigo_responsable_factura nombre_responsable_factura cliente_fillrate
        material descripcion_material tipo_material nivel_2_familia nivel_3_subfamilia nivel_4_marca nivel_6_nivelrg
        stock_pedido tipo_fillrate cant_min_pedido_tcdc
        region zona_logistica centro_abastecedor centro_vbap clase_camion max_vol max_kg
        cantidad_venta um_venta unidades_por_paquete m3_venta kg_venta kg_neto_venta valor_neto_clp
        {" ".join(stock_columns)} m3_disponible_logistica
        docs_demanda_abierta m3_demanda_abierta_total un_demanda_abierta_total
        {" ".join(segment_columns(settings).values())}
        stock_centro_abastecedor m3_demanda_abierta_centro_zona m3_demanda_abierta_material_total
        categoria_cumplimiento_cabecera estado_envio_cabecera
        m3_pedido ocupacion_camion kg_pedido ocupacion_camion_kg
        segmento_dias_vigencia orden_segmento_dias_vigencia categoria_cobertura_stock categoria_posicionamiento_stock
        aplica_repaqueteo es_repaqueteo flag_repaqueteo tipo_cantidad_vs_paquete
        posiciones_evaluadas_material cantidad_mas_frecuente pct_cantidad_mas_frecuente
        pct_multiplo_paquete_actual paquete_sugerido pct_multiplo_paquete_sugerido
        posiciones_repaqueteo_pedido posiciones_pedido pct_repaqueteo_pedido
        categoria_repaqueteo_pedido orden_categoria_repaqueteo_pedido paquetes_completos piezas_repaqueteo
    """.split()


def _build_line_facts(sales: DomesticSales) -> DataFrame:
    """Join each line to its order's rule columns, material data, subsequent documents and routing."""
    orders = with_commercial_terms(
        sales.orders.select("id_documento", *_ORDER_RULE_COLUMNS)
    )
    return (
        with_customer_order_number(replace(sales, orders=orders).lines())
        .transform(sales.with_material)
        .transform(
            with_roll_up,
            sales.later_documents(),
            *delivery_aggregates(),
            *billing_aggregates(),
        )
        .transform(sales.with_routing)
        .drop("nivel_5")
    )


def _build_material_facts(sales: DomesticSales) -> DataFrame:
    """Return each material's descriptions, attributes and stock, scanning the material master only once."""
    tables, settings = sales.tables, sales.settings
    material_attributes = pivot_material_attributes(
        with_catalog(tables["mara"], settings),
        tables["masters"],
        settings,
        *_MASTER_COLUMNS,
    )
    return with_bucket_volumes(
        material_attributes.join(
            aggregate_bucket_units(tables["mard"], settings), "material", "full"
        ),
        settings,
    )


def _build_order_profiles(sales: DomesticSales, lines: DataFrame) -> DataFrame:
    """Return one row per order with its line aggregates and descriptive columns."""
    masters = sales.tables["masters"]
    settings = sales.settings
    enriched_orders = with_code_texts(
        with_customers(sales.orders, masters, settings), masters, settings
    )
    return (
        lines.groupBy("id_documento")
        .agg(
            *order_outcome_aggregates(settings),
            *truck_load_aggregates(),
            *order_repack_aggregates(),
        )
        .join(
            hint_sort_merge(enriched_orders.drop(*_ORDER_RULE_COLUMNS)), "id_documento"
        )
    )


def _pack_into_struct(df: DataFrame, struct_name: str, settings: Settings) -> DataFrame:
    """Pack the report columns, except the join keys, into a single struct.

    A join copies a struct as one block of bytes, but decodes and re-encodes each top-level column, which is slow for
    wide decimals. Non-report columns are excluded because Spark unpacks a struct unless all its fields are used.
    """
    output_columns = set(report_columns(settings)) - {"id_documento", "material"}
    struct_columns = [column for column in df.columns if column in output_columns]
    return df.withColumn(struct_name, struct(*struct_columns)).drop(*struct_columns)


def _metric_columns(material_df: DataFrame) -> list[str]:
    return [name for name in material_df.columns if name != "material"]

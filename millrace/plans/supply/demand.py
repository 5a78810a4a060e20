"""Open domestic demand and stock coverage reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit

from millrace.functions.numbers import ratio
from millrace.operators.demand import (
    centre_stock_and_demand,
    aggregate_demand_by_material,
    compute_forward_coverage,
    positioning_category,
    segment_columns,
    with_coverage_by_date,
    with_stock_categories,
)
from millrace.operators.fulfilment import FULFILLED_LATE, LOST, OVERDUE, has_outcome
from millrace.operators.joins import attach
from millrace.operators.materials import with_catalog
from millrace.operators.orders import LINE_KEY, with_customers
from millrace.operators.stock import aggregate_bucket_units, aggregate_bucket_volumes
from millrace.plans.domestic import FLOW_SOURCES, DomesticSales
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.bundles import TableBundle
from millrace.sources.published import resolve_job_folder
from millrace.sources.scratch import materialize
from millrace.sources.tables import TableSource, read_tables

_THRESHOLD_PERCENTAGES = list(range(10, 101, 10))

_ORDER_DETAIL_COLUMNS = """
    id_documento posicion codigo_responsable_factura nombre_responsable_factura
    codigo_destinatario_mercaderia nombre_destinatario_mercaderia zona_logistica
    material fecha_entrega_preferente_efectiva segmento_dias
""".split()


def open_demand_lines(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return open domestic order lines, with their volume pivoted by urgency segment."""
    sales = DomesticSales.of(
        read_tables(spark, source, *FLOW_SOURCES, "mara", "masters"), settings
    )
    return sales.with_routing(sales.open_lines()).select(
        *LINE_KEY,
        "material",
        "centro_abastecedor",
        "segmento_dias",
        "m3_demanda_abierta_total",
        "un_demanda_abierta_total",
        *segment_columns(settings).values(),
    )


def open_demand_by_material(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate open orders and open volume per material, in total and by supplying centre."""
    sales = DomesticSales.of(
        read_tables(spark, source, *FLOW_SOURCES, "mara", "masters"), settings
    )
    return aggregate_demand_by_material(
        sales.with_routing(sales.open_lines()), settings
    )


def forward_coverage_monitor(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each material's stock coverage of open demand and the urgency segment in which stock runs out."""
    sales = DomesticSales.of(
        read_tables(spark, source, *FLOW_SOURCES, "mara", "mard"), settings
    )
    return _compute_coverage(sales, sales.open_lines())


def customer_order_coverage(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Publish stock coverage of demand that has no delivery yet, by customer order line and by material.

    A line is covered if stock meets its material's cumulative demand up to and including its preferred date;
    otherwise, it may be due late enough to be covered by production. The `pedidos` and `materiales` tables are
    replaced together, and `pedidos` is returned.
    """
    sales = DomesticSales.of(
        read_tables(spark, source, "vbak", "vbap", "vbfa", "mara", "mard", "masters"),
        settings,
    )
    enriched_lines = with_customers(
        sales.with_routing(sales.undelivered_lines()), sales.tables["masters"], settings
    )
    lines = materialize(
        enriched_lines.select(*_ORDER_DETAIL_COLUMNS, "un_demanda_abierta_total")
    )
    material_coverage = materialize(_compute_coverage(sales, lines))
    line_coverage = with_coverage_by_date(lines, material_coverage, settings).select(
        *_ORDER_DETAIL_COLUMNS,
        col("un_demanda_abierta_total").alias("demanda"),
        "demanda_acumulada",
        "disponible_estricto",
        "disponible_amplio",
        "horizonte_dias",
        "cobertura",
    )
    bundle = TableBundle(
        spark, resolve_job_folder(spark, output, "customer_order_coverage")
    )
    bundle.replace(
        {"pedidos": line_coverage, "materiales": material_coverage},
        run_date=settings.run_date,
    )
    return bundle.read("pedidos")


def stock_positioning(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each domestic line by whether stock is available and whether it is at the customer's supplying centre."""
    sales = DomesticSales.of(
        read_tables(spark, source, *FLOW_SOURCES, "mara", "mard", "masters"), settings
    )
    lines = sales.with_routing(
        sales.with_measures(sales.lines(), _join_stock_and_demand(sales))
    )
    return with_stock_categories(lines, settings).select(
        *LINE_KEY,
        "stock_centro_abastecedor",
        "m3_demanda_abierta_centro_zona",
        "categoria_cobertura_stock",
        "categoria_posicionamiento_stock",
    )


def positioning_threshold_sweep(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the rate of late and lost lines per positioning category, for thresholds from 10% to 100%.

    A good threshold maximises the difference between categories. All lines of a material and centre share
    the same category, so they are pre-aggregated before the thresholds are evaluated.
    """
    sales = DomesticSales.of(
        read_tables(spark, source, *FLOW_SOURCES, "mara", "mard", "masters"), settings
    )
    outcome_counts = (
        sales.with_routing(sales.lines_with_outcome())
        .groupBy("material", "centro_abastecedor")
        .agg(
            count("*").alias("lineas"),
            count_if(has_outcome(LOST, OVERDUE, FULFILLED_LATE)).alias("incumplidas"),
        )
    )
    line_count = F.sum("lineas")
    missed_count = F.sum("incumplidas")
    category = positioning_category(
        *centre_stock_and_demand(settings),
        col("umbral_pct").cast("decimal(3,0)") * Decimal("0.01"),
    )
    return (
        attach(outcome_counts, _join_stock_and_demand(sales), "material")
        .withColumn(
            "umbral_pct", explode(lit(_THRESHOLD_PERCENTAGES).cast("array<long>"))
        )
        .groupBy("umbral_pct", category.alias("categoria_posicionamiento_stock"))
        .agg(
            line_count.alias("lineas"),
            missed_count.alias("incumplidas"),
            ratio(missed_count, line_count).alias("tasa"),
        )
    )


def _compute_coverage(sales: DomesticSales, lines: DataFrame) -> DataFrame:
    coverage = compute_forward_coverage(
        lines,
        aggregate_bucket_units(sales.tables["mard"], sales.settings),
        sales.settings,
    )
    horizons = with_catalog(sales.tables["mara"], sales.settings).select(
        "material", "horizonte_dias"
    )
    return coverage.join(horizons, "material", "left")


def _join_stock_and_demand(sales: DomesticSales) -> DataFrame:
    stock = aggregate_bucket_volumes(
        sales.tables["mard"], sales.tables["mara"], sales.settings
    )
    return stock.join(
        aggregate_demand_by_material(
            sales.with_routing(sales.open_lines()), sales.settings
        ),
        "material",
        "full",
    )

"""Stock allocation proposals for open order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, greatest, isnotnull, least, lit, when

from millrace.functions.choices import decode, case_when
from millrace.functions.dates import day
from millrace.functions.numbers import QUANTITY_TYPE, total
from millrace.functions.text import clean_text, document_key, normalize_item_number
from millrace.operators.allocation import allocate_stock_in_order
from millrace.operators.joins import attach
from millrace.operators.orders import CREDIT_BLOCKED, LINE_KEY
from millrace.operators.packing import assign_trucks
from millrace.operators.stock import aggregate_bucket_units, units_in_buckets
from millrace.operators.transports import get_first_transports
from millrace.plans.domestic import FLOW_SOURCES, DomesticSales
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.tables import TableSource, read_tables

# Allocation priorities, from highest to lowest.
ON_TRANSPORT = 1
KEY_ACCOUNT = 2
OTHER_CUSTOMER = 3
BLOCKED = 4


def stock_allocation_by_due_date(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate warehouse stock by earliest preferred date and return each open line's allocation and shortfall."""
    sales = DomesticSales.of(
        read_tables(spark, source, *FLOW_SOURCES, "mara", "mard"), settings
    )
    sort_cols = ["fecha_entrega_preferente_efectiva", *LINE_KEY]
    stock = units_in_buckets(settings.logistics_buckets).alias("stock")
    requests = _build_stock_requests(sales).select(
        "material", "demanda", stock, *sort_cols
    )
    allocated = _allocate_requests(requests, "stock", sort_cols)
    return allocated.select(
        *LINE_KEY,
        "material",
        "demanda",
        "asignado",
        _subtract_quantity("demanda", "asignado").alias("faltante"),
    )


def optimal_stock_allocation(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate network-wide stock to open lines by priority, minimising transfers, and propose truck assignments.

    `prioridad` is 1 for lines already on a transport, 2 for key accounts, 3 for other customers and 4 for
    blocked orders; ties are broken by earliest deadline. Rejected lines are excluded unless credit-blocked.
    Lines with no allocation are included, with their full demand as `faltante`.

    Any centre can supply any line through a transfer, so greedy allocation from network-wide stock fills every
    prefix of the sorted lines as fully as stock allows. Each centre then uses its own stock first, which limits
    transfers to its shortfall. Allocated goods that have no transport yet and are not blocked are packed into
    trucks by zone and dispatch date.
    """
    tables = read_tables(
        spark, source, *FLOW_SOURCES, "vttk", "mara", "mard", "masters"
    )
    sort_cols = ["prioridad", "fecha_limite", *LINE_KEY]
    centre_keys = ["material", "centro_abastecedor"]
    requests = _build_ranked_requests(DomesticSales.of(tables, settings))
    network_allocations = _allocate_requests(requests, "network_stock", sort_cols)
    centre_allocations = allocate_stock_in_order(
        network_allocations,
        need="asignado",
        stock="own_stock",
        group=centre_keys,
        order=sort_cols,
        served="desde_centro_propio",
    )
    return attach(
        centre_allocations,
        _propose_trucks(centre_allocations, settings),
        "id_documento",
    ).select(
        *LINE_KEY,
        "material",
        "centro_abastecedor",
        "zona_logistica",
        "prioridad",
        "fecha_limite",
        "demanda",
        "asignado",
        "desde_centro_propio",
        _subtract_quantity("asignado", "desde_centro_propio").alias("por_traslado"),
        _subtract_quantity("demanda", "asignado").alias("faltante"),
        "transporte",
        *(
            when(_needs_truck(), col(name)).alias(name)
            for name in ("fecha_despacho", "camion", "excede")
        ),
    )


def _build_stock_requests(sales: DomesticSales) -> DataFrame:
    """Return open lines with a non-null material, joined to that material's stock per bucket."""
    lines = sales.open_lines(
        aggregate_bucket_units(sales.tables["mard"], sales.settings)
    )
    return lines.where(isnotnull("material")).withColumnRenamed(
        "un_demanda_abierta_total", "demanda"
    )


def _allocate_requests(
    requests: DataFrame, stock_col: str, sort_cols: list[str]
) -> DataFrame:
    """Allocate stock, then keep lines with positive demand. Filtering first would compute demand twice."""
    allocated = allocate_stock_in_order(
        requests,
        need="demanda",
        stock=stock_col,
        group=["material"],
        order=sort_cols,
        served="asignado",
    )
    return allocated.where(col("demanda") > 0)


def _build_ranked_requests(sales: DomesticSales) -> DataFrame:
    stock_by_centre = {
        centre.name: greatest(units_in_buckets(centre.buckets), lit(0))
        for centre in sales.settings.centres
    }
    transports = get_first_transports(sales.tables["vbfa"], sales.tables["vttk"])
    is_credit_blocked = col("status_credito").eqNullSafe(CREDIT_BLOCKED)
    priority = case_when(
        (isnotnull("transporte_planificacion"), ON_TRANSPORT),
        (is_credit_blocked | clean_text("bloqueo_entrega").isNotNull(), BLOCKED),
        (col("cuenta_clave"), KEY_ACCOUNT),
        otherwise=OTHER_CUSTOMER,
    )
    return (
        sales.with_routing(_build_stock_requests(sales))
        .where(is_credit_blocked | clean_text("motivo_rechazo").isNull())
        .transform(
            attach,
            transports,
            vbeln=document_key("id_documento"),
            posnr=normalize_item_number("posicion"),
        )
        .select(
            *LINE_KEY,
            "material",
            "centro_abastecedor",
            "zona_logistica",
            "fecha_limite",
            "demanda",
            "fecha_entrega_preferente_efectiva",
            "fecha_vigencia",
            "m3_venta",
            "kg_venta",
            "max_vol",
            "max_kg",
            col("transporte_planificacion").alias("transporte"),
            priority.cast("long").alias("prioridad"),
            sum(stock_by_centre.values()).alias("network_stock"),
            decode(col("centro_abastecedor"), stock_by_centre).alias("own_stock"),
        )
    )


def _propose_trucks(allocated: DataFrame, settings: Settings) -> DataFrame:
    """Assign a truck per order, dispatched on the preferred date, capped at expiry and no earlier than tomorrow."""
    allocated_share = (col("asignado") / col("demanda")).cast("decimal(10,9)")
    target_date = least("fecha_entrega_preferente_efectiva", "fecha_vigencia")
    dispatch_date = greatest(target_date, date_add(day(settings.run_date), 1))
    orders = (
        allocated.where(_needs_truck())
        .groupBy(
            "id_documento",
            "zona_logistica",
            dispatch_date.alias("fecha_despacho"),
            "max_vol",
            "max_kg",
        )
        .agg(
            total(col("m3_venta") * allocated_share).alias("m3_pedido"),
            total(col("kg_venta") * allocated_share).alias("kg_pedido"),
        )
    )
    truck_assignments = assign_trucks(orders, ["zona_logistica", "fecha_despacho"])
    return truck_assignments.select(
        "id_documento", "fecha_despacho", "camion", "excede"
    )


def _needs_truck() -> Column:
    return (
        col("prioridad").isin(KEY_ACCOUNT, OTHER_CUSTOMER)
        & (col("asignado") > 0)
        & isnotnull("max_vol")
    )


def _subtract_quantity(left_col: str, right_col: str) -> Column:
    return (col(left_col) - col(right_col)).cast(QUANTITY_TYPE)

"""Aggregates of domestic sales, small enough for a dashboard to load."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    percentile_approx,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from millrace.functions.dates import day, days_between, month_start
from millrace.functions.numbers import MONEY_TYPE, clamp, total
from millrace.functions.text import clean_text
from millrace.operators.fulfilment import with_closure
from millrace.operators.orders import CREDIT_BLOCKED
from millrace.plans.domestic import FLOW_SOURCES, DomesticSales
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.tables import TableSource, read_tables

_LEAD_TIME_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Quantiles have a relative rank error of at most 1/2000. HLL sketches with 2^14 buckets have about 1% error.
_QUANTILE_ACCURACY = 2000
_SKETCH_BITS = 14


def sales_dashboard_cube(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a cube of line count, order count, volume and value over month, zone, family and outcome.

    `nivel` is the grouping ID: one bit per rolled-up dimension, with month as the most significant. An order
    belongs to one month and one zone, so the distinct order count is additive across those two dimensions. Only
    the other two are cubed at line level, which expands the rows 4x instead of the 16x of a plain cube.
    """
    sales = DomesticSales.of(
        read_tables(spark, source, *FLOW_SOURCES, "mara", "zrc", "masters"), settings
    )
    lines = sales.with_material(
        sales.with_routing(sales.lines_with_outcome())
    ).withColumns(
        {
            "mes": month_start("fecha_creacion"),
            "nivel_2_familia": col("nivel_2"),
            "lineas": lit(1),
        }
    )
    order_dims = ["mes", "zona_logistica"]
    line_dims = ["nivel_2_familia", "categoria_cumplimiento"]
    sums = [
        F.sum("lineas").alias("lineas"),
        total("m3_venta").alias("m3_venta"),
        total("valor_neto_clp", MONEY_TYPE).alias("valor_neto_clp"),
    ]
    per_order = _group_by_cube(lines, ["id_documento", *order_dims], line_dims).agg(
        F.grouping_id().alias("line_bits"), *sums
    )
    per_month_zone = per_order.groupBy("line_bits", *order_dims, *line_dims).agg(
        count("*").alias("pedidos"), *sums
    )
    grouping_id = shiftleft(F.grouping_id(), len(line_dims)) + col("line_bits")
    return (
        _group_by_cube(per_month_zone, ["line_bits", *line_dims], order_dims)
        .agg(grouping_id.alias("nivel"), F.sum("pedidos").alias("pedidos"), *sums)
        .select(
            "nivel",
            *order_dims,
            *line_dims,
            "lineas",
            "pedidos",
            "m3_venta",
            "valor_neto_clp",
        )
    )


def open_backlog_daily(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the open line count, order count and value per zone for each day of the period.

    The backlog is a running sum of deltas: positive on the day a line opens and negative on the day it closes.
    An order stays open until its last line closes. Only the daily totals are exploded to calendar days.
    """
    sales = DomesticSales.of(
        read_tables(spark, source, *FLOW_SOURCES, "masters"), settings
    )
    run_date = day(settings.run_date)
    open_date = col("fecha_creacion")
    close_date = clamp(
        least(date_add("fecha_vigencia", 1), "fecha_envio"),
        open_date,
        date_add(run_date, 1),
    )
    group_keys = ["zona_logistica", "fecha_creacion"]
    intervals = (
        sales.with_routing(sales.lines_with_deliveries())
        .withColumns({"closes": close_date, "line_closes": close_date})
        .groupingSets(
            [[*group_keys, "line_closes"], [*group_keys, "id_documento"]],
            *group_keys,
            "line_closes",
            "id_documento",
        )
        .agg(
            F.max("closes").alias("closes"),
            count("*").alias("lines"),
            F.sum("valor_neto_clp").alias("value"),
        )
    )
    is_order = isnotnull("id_documento")
    measures = {
        "lineas": (when(~is_order, col("lines")), "long"),
        "pedidos": (is_order.cast("long"), "long"),
        "valor_neto_clp": (when(~is_order, col("value")), MONEY_TYPE),
    }
    # The zero-delta event makes each zone's history start on the first day of the period.
    event_specs = ((day(settings.first_day), 0), (open_date, 1), (col("closes"), -1))
    events = array(
        *(
            struct(event_date.alias("fecha"), lit(sign).alias("sign"))
            for event_date, sign in event_specs
        )
    )
    zone_window = Window.partitionBy("zona_logistica").orderBy("fecha")
    return (
        intervals.select("*", inline(events))
        .where(col("fecha") <= run_date)
        .groupBy("zona_logistica", "fecha")
        .agg(
            *(
                total(amount * col("sign"), dtype).alias(name)
                for name, (amount, dtype) in measures.items()
            )
        )
        .withColumns(
            {
                name: F.sum(name).over(zone_window).cast(dtype)
                for name, (_, dtype) in measures.items()
            }
        )
        .withColumn(
            "until", coalesce(date_sub(lead("fecha").over(zone_window), 1), run_date)
        )
        .select(
            explode(sequence("fecha", "until")).alias("fecha"),
            "zona_logistica",
            *measures,
        )
    )


def rejection_reason_summary(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate rejected lines and their value by month and reason, grouping codes set by a credit block separately."""
    tables = read_tables(spark, source, *FLOW_SOURCES, "masters")
    sales = DomesticSales.of(tables, settings)
    rejected_lines = sales.lines_with_deliveries().where(
        clean_text("motivo_rechazo").isNotNull()
    )
    is_unshipped = isnull("fecha_envio")
    return (
        with_closure(rejected_lines, tables["masters"], settings)
        .groupBy(
            month_start("fecha_creacion").alias("mes"),
            "motivo_rechazo",
            "descripcion_motivo_rechazo",
            "pedido_cerrado",
            col("status_credito")
            .eqNullSafe(CREDIT_BLOCKED)
            .alias("por_bloqueo_credito"),
        )
        .agg(
            count("*").alias("lineas"),
            count_if(is_unshipped).alias("lineas_sin_despacho"),
            total("valor_neto_clp", MONEY_TYPE).alias("valor_clp"),
            total(when(is_unshipped, col("valor_neto_clp")), MONEY_TYPE).alias(
                "valor_sin_despacho_clp"
            ),
        )
    )


def approx_lead_time_percentiles(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of days from order to shipment, by zone and month."""
    sales = DomesticSales.of(
        read_tables(spark, source, *FLOW_SOURCES, "masters"), settings
    )
    quantiles = percentile_approx(
        days_between("fecha_creacion", "fecha_envio"),
        list(_LEAD_TIME_QUANTILES.values()),
        _QUANTILE_ACCURACY,
    )
    return (
        sales.with_routing(sales.lines_with_deliveries())
        .where(isnotnull("fecha_envio"))
        .groupBy("zona_logistica", month_start("fecha_creacion").alias("mes"))
        .agg(
            count("*").alias("lineas"),
            *(quantiles[i].alias(name) for i, name in enumerate(_LEAD_TIME_QUANTILES)),
        )
    )


def approx_customer_reach(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate monthly and cumulative distinct customers per material using mergeable HyperLogLog sketches."""
    sales = DomesticSales.of(read_tables(spark, source, "vbak", "vbap"), settings)
    customer = col("codigo_destinatario_mercaderia")
    # Hash the code first: HLL sketches ignore empty strings, which count as a valid customer code here.
    sketch = hll_sketch_agg(
        when(customer.isNotNull(), xxhash64(customer)), _SKETCH_BITS
    )
    material_window = Window.partitionBy("material").orderBy("mes")
    return (
        sales.lines()
        .where(isnotnull("material"))
        .groupBy("material", month_start("fecha_creacion").alias("mes"))
        .agg(count("*").alias("lineas"), sketch.alias("sketch"))
        .select(
            "material",
            "mes",
            "lineas",
            hll_sketch_estimate("sketch").alias("clientes"),
            hll_sketch_estimate(hll_union_agg("sketch").over(material_window)).alias(
                "clientes_acumulados"
            ),
        )
    )


def _group_by_cube(
    df: DataFrame, fixed_columns: list[str], dimensions: list[str]
) -> GroupedData:
    """Group by the fixed columns together with every subset of the dimensions."""
    subsets = (
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    )
    return df.groupingSets(
        [[*fixed_columns, *subset] for subset in subsets], *fixed_columns, *dimensions
    )

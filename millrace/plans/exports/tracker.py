"""The export order tracker report and its component views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull

from millrace.functions.dates import day, days_between
from millrace.functions.numbers import total
from millrace.operators.exports import (
    EXPORT_KEY,
    get_current_lines,
    filter_to_export_orders,
    order_status_aggregates,
    shipment_aggregates,
    with_order_line,
    with_planning_compliance,
    with_recovered_volume,
    with_stage,
    with_volume,
)
from millrace.operators.joins import attach, hint_sort_merge
from millrace.operators.transports import get_first_transports, filter_sea_transports
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.published import publish
from millrace.sources.scratch import materialize
from millrace.sources.tables import TableSource, Tables, read_table, read_tables

SOURCES = ("export_lines", "vbap", "mara", "vbfa", "vttk")

_ADDED_COLUMNS = """
    cta_ped_m3_b origen_m3_b motivo_rechazo_vbap estado_posicion
    transporte_planificacion fecha_creacion_transporte dias_desvio_planificacion cumplimiento_planificacion
    estado_pedido n_envios_pedido pct_m3_enviado_pedido ultimo_inicio_viaje_pedido
""".split()


def export_lines_clean(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the current export lines with padded keys, parsed dates and numbers, and codes converted to flags."""
    return get_current_lines(read_table(spark, source, "export_lines"), settings).drop(
        "original", "identity"
    )


def export_line_stage(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the stage of each export line: from received through shipped, or else rejected or blocked."""
    lines = build_lines_with_stage(
        read_tables(spark, source, "export_lines", "vbap"), settings
    )
    return lines.select(*EXPORT_KEY, "motivo_rechazo_vbap", "estado_posicion")


def export_blocked_volume(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each export line's volume and its source, recomputing from the ERP any volume missing due to a credit block."""
    lines = _build_lines_with_volume(
        read_tables(spark, source, "export_lines", "vbap", "mara"), settings
    )
    return lines.select(*EXPORT_KEY, "cta_ped_m3_b", "origen_m3_b")


def export_planning_compliance(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each export line's sea transport planning as early, on time, late or missing."""
    tables = read_tables(spark, source, "export_lines", "vbap", "vbfa", "vttk")
    lines = _materialise_lines(tables, settings)
    compliance = with_planning_compliance(
        lines, get_first_sea_transports(tables, settings, lines), settings
    )
    return compliance.select(
        *EXPORT_KEY, "cumplimiento_planificacion", "dias_desvio_planificacion"
    )


def export_order_status(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Derive each export order's status from the stages of its current lines."""
    lines = build_lines_with_stage(
        read_tables(spark, source, "export_lines", "vbap"), settings
    )
    return lines.groupBy("vbeln").agg(*order_status_aggregates())


def export_shipment_progress(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each export order's shipment count, share of volume shipped and latest departure date."""
    lines = _build_lines_with_volume(
        read_tables(spark, source, "export_lines", "vbap", "mara"), settings
    )
    return lines.groupBy("vbeln").agg(*shipment_aggregates())


def credit_blocked_export_orders(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the blocked volume and earliest due date for each export order with credit-blocked lines."""
    tables = read_tables(spark, source, "export_lines", "vbap", "mara")
    blocked_lines = with_recovered_volume(
        build_lines_with_stage(tables, settings).where("es_bloqueo_credito"),
        tables["mara"],
    )
    earliest_due_date = F.min("fecha_comprometida")
    return blocked_lines.groupBy("vbeln").agg(
        count("*").alias("posiciones_bloqueadas"),
        count_if(isnull("cta_ped_m3_b")).alias("posiciones_sin_volumen"),
        total("cta_ped_m3_b").alias("m3_bloqueado"),
        earliest_due_date.alias("primera_fecha_comprometida"),
        days_between(day(settings.run_date), earliest_due_date).alias("dias_restantes"),
    )


def export_orders_report(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Publish the current export lines with their raw columns, followed by volume, stage, planning and order metrics."""
    tables = read_tables(spark, source, *SOURCES)
    return publish(
        tracker_rows(tables, settings),
        output,
        "export_orders_report",
        run_date=settings.run_date,
    )


def tracker_rows(tables: Tables, settings: Settings) -> DataFrame:
    """Build the export orders report. Narrow line facts are materialized once, and the wide raw rows are joined last."""
    lines = _materialise_lines(tables, settings)
    transports = get_first_sea_transports(tables, settings, lines)
    line_facts = materialize(
        with_planning_compliance(
            with_volume(lines, tables["mara"]), transports, settings
        ).drop("vbap")
    )
    order_metrics = line_facts.groupBy("vbeln").agg(
        *order_status_aggregates(), *shipment_aggregates()
    )
    metrics = (
        attach(line_facts, order_metrics, "vbeln")
        .select("identity", *_ADDED_COLUMNS)
        .repartition("identity")
        .distinct()
    )
    raw_lines = get_current_lines(tables["export_lines"], settings).select(
        "identity", "original"
    )
    return raw_lines.join(hint_sort_merge(metrics), "identity").select(
        "original.*", *_ADDED_COLUMNS
    )


def build_lines_with_stage(tables: Tables, settings: Settings) -> DataFrame:
    """Join the current export lines to their ERP order lines and add their stage."""
    lines = get_current_lines(tables["export_lines"], settings)
    return with_stage(
        with_order_line(lines, filter_to_export_orders(tables["vbap"], "vbeln", lines))
    )


def get_first_sea_transports(
    tables: Tables, settings: Settings, export_lines: DataFrame | None = None
) -> DataFrame:
    """Return the first sea transport of each order line that has one, limited to the orders in `export_lines` if given."""
    vbfa = (
        tables["vbfa"]
        if export_lines is None
        else filter_to_export_orders(tables["vbfa"], "vbelv", export_lines)
    )
    return get_first_transports(vbfa, filter_sea_transports(tables["vttk"], settings))


def _materialise_lines(tables: Tables, settings: Settings) -> DataFrame:
    return materialize(build_lines_with_stage(tables, settings).drop("original"))


def _build_lines_with_volume(tables: Tables, settings: Settings) -> DataFrame:
    return with_volume(_materialise_lines(tables, settings), tables["mara"])

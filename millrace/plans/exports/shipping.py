"""Jobs for the sea transport of export orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    isnotnull,
    lit,
    when,
)

from millrace.functions.dates import day, month_start
from millrace.functions.numbers import clamp, or_zero, total
from millrace.operators.exports import (
    BLOCKED,
    BOOKED,
    EXPORT_KEY,
    IN_PRODUCTION,
    PRODUCED,
    RECEIVED,
    REJECTED,
    SHIPPED,
    get_current_lines,
    erp_line_key,
    is_in_stage,
)
from millrace.operators.transports import (
    ERP_LINE_KEY,
    reconcile_bookings,
    filter_sea_transports,
)
from millrace.plans.exports.tracker import (
    get_first_sea_transports,
    build_lines_with_stage,
)
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.tables import TableSource, read_tables


def first_sea_transport(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the earliest sea transport across each order line's deliveries, with its creation date."""
    return get_first_sea_transports(
        read_tables(spark, source, "vbfa", "vttk"), settings
    )


def booking_reconciliation(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile the booking that sales recorded on each export line against the bookings on its sea transports."""
    tables = read_tables(spark, source, "export_lines", "vbfa", "vttk")
    lines = tables["export_lines"].select(
        *EXPORT_KEY, *erp_line_key(tables["export_lines"]), "booking"
    )
    return reconcile_bookings(
        lines, tables["vbfa"], filter_sea_transports(tables["vttk"], settings)
    ).drop(*ERP_LINE_KEY)


def sea_shipment_potential(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate shipped, scheduled and potential sea freight volume by destination and committed month.

    Road shipments and rejected lines are excluded. Potential volume comes from released lines with neither a
    booking nor a sea transport, and is split into produced and not yet produced. `contenedores_listos` is the
    number of full containers the produced volume would fill today. Requires `pais_destino` in the export lines.
    """
    tables = read_tables(spark, source, "export_lines", "vbap", "vbfa", "vttk")
    lines = (
        build_lines_with_stage(tables, settings)
        .where(~col("es_camion") & ~is_in_stage(REJECTED))
        .join(
            get_first_sea_transports(
                tables, settings, get_current_lines(tables["export_lines"], settings)
            ),
            ERP_LINE_KEY,
            "left",
        )
    )
    volume = greatest("pedido_m3", lit(0))
    produced_volume = when(is_in_stage(PRODUCED), volume).otherwise(
        clamp(volume - or_zero("producir_m3"), 0, volume)
    )
    is_released = is_in_stage(PRODUCED, IN_PRODUCTION, RECEIVED)
    has_transport = isnotnull("transporte_planificacion")
    is_unscheduled = is_released & ~has_transport

    def sum_volume_if(condition: Column, amount: Column = volume) -> Column:
        return total(when(condition, amount))

    return lines.groupBy(
        "original.pais_destino", month_start("fecha_comprometida").alias("mes")
    ).agg(
        count("*").alias("posiciones"),
        count_if(is_in_stage(BLOCKED)).alias("posiciones_bloqueadas"),
        sum_volume_if(is_in_stage(SHIPPED)).alias("m3_enviado"),
        sum_volume_if(is_in_stage(BOOKED) | (is_released & has_transport)).alias(
            "m3_programado"
        ),
        sum_volume_if(is_unscheduled).alias("m3_potencial"),
        sum_volume_if(is_unscheduled, produced_volume).alias("m3_listo"),
        sum_volume_if(is_unscheduled, volume - produced_volume).alias(
            "m3_por_producir"
        ),
        sum_volume_if(
            is_unscheduled & (col("fecha_comprometida") < day(settings.run_date))
        ).alias("m3_vencido"),
        floor(sum_volume_if(is_unscheduled, produced_volume) / settings.container_m3)
        .cast("long")
        .alias("contenedores_listos"),
    )

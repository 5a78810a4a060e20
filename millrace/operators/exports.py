"""Export order lines: cleaning, volume, stage, transport planning and order-level aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from millrace.functions.choices import case_when, holds
from millrace.functions.dates import column_as_date, day, days_between
from millrace.functions.exact import Fraction, share
from millrace.functions.numbers import QUANTITY_TYPE, parse_decimal, total
from millrace.functions.text import (
    column_as_string,
    normalize_code,
    clean_text,
    document_key,
    normalize_item_number,
    trim_whitespace,
)
from millrace.operators.joins import attach, semi_join, hint_sort_merge
from millrace.operators.orders import CREDIT_BLOCKED
from millrace.operators.transports import ERP_LINE_KEY
from millrace.operators.units import (
    NO_CONVERSION,
    base_units_per_sales_unit,
    unit_ratios,
    with_export_volume,
)
from millrace.settings import Settings
from millrace.sources.schemas import SCHEMAS

EXPORT_KEY = ["documento_de_ventas", "posicion_ped_venta"]

REJECTED = "Rechazado"
SHIPPED = "Enviado"
BOOKED = "Envio programado"
BLOCKED = "Bloqueo crédito"
PRODUCED = "Producido"
IN_PRODUCTION = "En producción"
RECEIVED = "Recibido"
NO_STAGE = "Sin estado"

# Order status when only some of its valid lines are in a stage, most advanced stage first. If all are, the stage applies.
_PARTIAL_STAGE_LABELS = {
    SHIPPED: "Parcialmente enviado",
    BOOKED: "Parcialmente programado",
    PRODUCED: "Parcialmente producido",
}


def erp_line_key(export_lines: DataFrame) -> list[Column]:
    """Return the line's key columns, padded to the ERP format."""
    order, item = (column_as_string(export_lines, name) for name in EXPORT_KEY)
    return [
        document_key(order).alias("vbeln"),
        normalize_item_number(item).alias("posnr"),
    ]


def get_current_lines(export_lines: DataFrame, settings: Settings) -> DataFrame:
    """Parse the lines committed within the lookback window or later. The full input row is preserved as `original`.

    Rows share an `identity` if they match on every column the rules use, even when a key is null or duplicated.
    """

    def code_equals(name: str, value: str) -> Column:
        return holds(normalize_code(name) == value)

    booking = clean_text("booking")
    # Road shipments have no booking, so they are keyed by vehicle and departure date.
    fallback_key = array(
        lit("SIN_BOOKING"),
        trim_whitespace("nombre_de_nave"),
        column_as_string(export_lines, "inic_pl_transporte"),
    )
    return export_lines.select(
        struct("*").alias("original"),
        struct(
            *EXPORT_KEY, xxhash64(to_json(struct(*SCHEMAS["export_lines"].names)))
        ).alias("identity"),
        *EXPORT_KEY,
        *erp_line_key(export_lines),
        column_as_date(export_lines, "fecha_embarque_comprometida").alias(
            "fecha_comprometida"
        ),
        column_as_date(export_lines, "fecha_embarque_minus_10_dias").alias(
            "fecha_ventana_min"
        ),
        column_as_date(export_lines, "inic_pl_transporte").alias("fecha_inicio_viaje"),
        code_equals("credito", CREDIT_BLOCKED).alias("es_bloqueo_credito"),
        code_equals("salmer", "S").alias("es_enviado"),
        code_equals("nombre_de_nave", "CAMION").alias("es_camion"),
        booking.isNotNull().alias("tiene_booking"),
        normalize_code("estado_pos").alias("estado_pos_norm"),
        parse_decimal(col("ctd_ped_m3"), QUANTITY_TYPE).alias("pedido_m3"),
        parse_decimal(col("vol_producir_m3"), QUANTITY_TYPE).alias("producir_m3"),
        coalesce(booking, array_join(fallback_key, "|", null_replacement="")).alias(
            "envio_key"
        ),
    ).where(
        col("fecha_comprometida")
        >= add_months(day(settings.run_date), -settings.export_months)
    )


def filter_to_export_orders(
    erp_df: DataFrame, order_col: str, lines: DataFrame
) -> DataFrame:
    """Semi-join an ERP table to the export lines' orders on `order_col`. Only a small fraction of rows match."""
    return semi_join(
        erp_df, lines.select("vbeln").distinct(), vbeln=document_key(order_col)
    )


def with_order_line(lines: DataFrame, vbap: DataFrame) -> DataFrame:
    """Add the ERP order line as the struct `vbap`. Keys that collide after padding resolve to the lowest raw key."""
    order_lines = (
        vbap.select(
            document_key("vbeln").alias("vbeln"),
            normalize_item_number("posnr").alias("posnr"),
            struct(*ERP_LINE_KEY, "matnr", "kwmeng", "vrkme", "abgru").alias("vbap"),
        )
        .groupBy(*ERP_LINE_KEY)
        .agg(F.min("vbap").alias("vbap"))
    )
    return lines.join(order_lines, ERP_LINE_KEY, "left")


def with_stage(lines: DataFrame) -> DataFrame:
    """Add the most advanced stage that each line has reached.

    A credit block sets a rejection code as a side effect, so the code only counts as a rejection on unblocked lines.
    """
    rejection_reason = clean_text("vbap.abgru")
    is_blocked = col("es_bloqueo_credito")
    produced_volume = when(
        col("estado_pos_norm") == "PEND", col("pedido_m3") - col("producir_m3")
    )
    stage = case_when(
        (rejection_reason.isNotNull() & ~is_blocked, REJECTED),
        (col("es_enviado"), SHIPPED),
        (col("tiene_booking"), BOOKED),
        (is_blocked, BLOCKED),
        (is_produced(), PRODUCED),
        (produced_volume > 0, IN_PRODUCTION),
        (produced_volume <= 0, RECEIVED),
        otherwise=NO_STAGE,
    )
    return lines.withColumns(
        {"motivo_rechazo_vbap": rejection_reason, "estado_posicion": stage}
    )


def is_produced() -> Column:
    """Return whether production of the line is complete, regardless of its current stage."""
    return holds(
        col("estado_pos_norm").isin("CUMP", "SOBR") | (col("producir_m3") == 0)
    )


def is_in_stage(*stages: str) -> Column:
    """Return whether the line is in any of the given stages."""
    return col("estado_posicion").isin(*stages)


def with_recovered_volume(blocked_lines: DataFrame, mara: DataFrame) -> DataFrame:
    """Derive the volume of credit-blocked lines from the ERP order line, since they arrive with 0, and add its source."""
    materials = with_export_volume(mara).select(
        "matnr", "meins", unit_ratios(), "m3_por_unidad_exacto", "metodo_conversion_m3"
    )
    sales_unit = col("vbap.vrkme")
    unit_ratio = coalesce(
        base_units_per_sales_unit(sales_unit),
        when(sales_unit == col("meins"), Fraction.of(1).stored()),
    )
    base_quantity = Fraction.of(col("vbap.kwmeng")) * Fraction.stored_in("_ratio")
    volume_source = case_when(
        (isnotnull("cta_ped_m3_b"), col("metodo_conversion_m3")),
        (isnull("vbap"), "SIN_POSICION_VBAP"),
        otherwise=NO_CONVERSION,
    )
    return (
        attach(blocked_lines, hint_sort_merge(materials), matnr="vbap.matnr")
        .withColumn("_ratio", unit_ratio)
        .withColumn(
            "cta_ped_m3_b",
            (base_quantity * Fraction.stored_in("m3_por_unidad_exacto")).rounded(),
        )
        .withColumn("origen_m3_b", volume_source)
        .drop("_ratio", *materials.columns)
    )


def with_volume(lines: DataFrame, mara: DataFrame) -> DataFrame:
    """Add each line's volume and its source. Only blocked lines are joined to `mara`, so `lines` is scanned twice."""
    is_blocked = col("es_bloqueo_credito")
    original_volume_columns = {
        "cta_ped_m3_b": col("pedido_m3"),
        "origen_m3_b": lit("ORIGINAL"),
    }
    unblocked_lines = lines.where(~is_blocked).withColumns(original_volume_columns)
    return unblocked_lines.unionByName(
        with_recovered_volume(lines.where(is_blocked), mara)
    )


def with_planning_compliance(
    lines: DataFrame, transports: DataFrame, settings: Settings
) -> DataFrame:
    """Add each line's first sea transport, its compliance with the planning window, and the deviation in days."""
    window_start = col("fecha_ventana_min")
    window_end = col("fecha_comprometida")
    planned_date = col("fecha_creacion_transporte")
    run_date = day(settings.run_date)
    rules = (
        (is_in_stage(REJECTED), "No aplica (rechazado)", None),
        (col("es_camion"), "No aplica (camión)", None),
        (col("es_bloqueo_credito"), "No aplica (bloqueo crédito)", None),
        (window_start.isNull(), "Sin fecha comprometida", None),
        (
            planned_date < window_start,
            "Programado anticipado",
            days_between(window_start, planned_date),
        ),
        (
            planned_date > window_end,
            "Programado con retraso",
            days_between(window_end, planned_date),
        ),
        (planned_date.isNotNull(), "Programado a tiempo", 0),
        (
            run_date > window_end,
            "Sin programar con retraso",
            days_between(window_end, run_date),
        ),
    )
    return lines.join(transports, ERP_LINE_KEY, "left").withColumns(
        {
            "cumplimiento_planificacion": case_when(
                *((condition, label) for condition, label, _ in rules),
                otherwise="Sin programar",
            ),
            "dias_desvio_planificacion": case_when(
                *((condition, days) for condition, _, days in rules)
            ),
        }
    )


def order_status_aggregates() -> list[Column]:
    """Return order-level aggregates: total and valid line counts, and the order status."""
    n_valid = count_if(_has_valid_stage())
    stage_cases = []
    for stage, partial_label in _PARTIAL_STAGE_LABELS.items():
        n_in_stage = count_if(is_in_stage(stage))
        stage_cases.append(
            (
                n_in_stage > 0,
                when(n_in_stage == n_valid, stage).otherwise(partial_label),
            )
        )
    status = case_when(
        (bool_or(is_in_stage(BLOCKED)), BLOCKED),
        *stage_cases,
        *((bool_or(is_in_stage(stage)), stage) for stage in (IN_PRODUCTION, RECEIVED)),
        (bool_and(is_in_stage(REJECTED)), REJECTED),
        otherwise=NO_STAGE,
    )
    return [
        count("*").alias("n_posiciones"),
        n_valid.alias("n_validas"),
        status.alias("estado_pedido"),
    ]


def shipment_aggregates() -> list[Column]:
    """Return order-level aggregates: shipment count, share of volume shipped and latest departure date."""
    is_shipped = is_in_stage(SHIPPED)
    volume = col("cta_ped_m3_b")
    return [
        count_distinct(when(is_shipped, col("envio_key"))).alias("n_envios_pedido"),
        share(
            total(when(is_shipped, volume)), total(when(_has_valid_stage(), volume))
        ).alias("pct_m3_enviado_pedido"),
        F.max("fecha_inicio_viaje").alias("ultimo_inicio_viaje_pedido"),
    ]


def _has_valid_stage() -> Column:
    return ~is_in_stage(REJECTED, NO_STAGE)

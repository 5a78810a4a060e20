"""On-time, in-full (OTIF) fulfilment status for lines and orders.

Input lines must already include their order's deadlines and the document flow columns.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    isnotnull,
    isnull,
    when,
)

from millrace.functions.choices import bucket_number, case_when, label_at, yes_no_flag
from millrace.functions.dates import day
from millrace.functions.exact import share
from millrace.functions.numbers import QUANTITY_TYPE, or_zero, total
from millrace.operators.masters import with_code_text
from millrace.settings import Settings

FULFILLED = "Cumplido"
PARTIAL = "Cumple parcial"
FULFILLED_LATE = "Cumplido con atraso"
LOST = "Venta perdida"
OVERDUE = "Atrasado en curso"
PENDING = "Pendiente"

SHIPPED = "Despachado"
PICKUP = "Cliente retira"
PLANNED = "Planificado"
UNPLANNED = "No planificado"
ON_TIME = "A tiempo"


def with_shipping_status(lines: DataFrame, settings: Settings) -> DataFrame:
    """Add each line's shipping status and whether it shipped by the preferred date."""
    ship_date = col("fecha_envio")
    preferred_date = col("fecha_entrega_preferente_efectiva")
    return lines.withColumns(
        {
            "estado_envio": case_when(
                (ship_date.isNotNull(), SHIPPED),
                (col("incoterm_cabecera").isin(*settings.pickup_incoterms), PICKUP),
                (isnotnull("fecha_creacion_entrega"), PLANNED),
                otherwise=UNPLANNED,
            ),
            "envio_a_tiempo": case_when(
                (ship_date <= preferred_date, ON_TIME),
                (ship_date > preferred_date, "Atrasado"),
                (preferred_date < day(settings.run_date), "No enviado"),
            ),
        }
    )


def with_fulfilment(lines: DataFrame, settings: Settings) -> DataFrame:
    """Add each line's fulfilment outcome as of the run date."""
    return lines.withColumn(
        "categoria_cumplimiento", outcome_as_of(day(settings.run_date))
    )


def outcome_as_of(as_of_date: Column) -> Column:
    """Return a line's outcome as of a date. A line counts as fulfilled on its ship date, but only once invoiced.

    A key account's deadline is its expiry date, so `FULFILLED_LATE` and `OVERDUE` never apply to it.
    """
    fulfilled_date = when(isnotnull("fecha_factura"), col("fecha_envio"))
    deadline = col("fecha_limite")
    expiry = col("fecha_vigencia")
    return case_when(
        (
            fulfilled_date <= deadline,
            when(_is_fully_delivered(), FULFILLED).otherwise(PARTIAL),
        ),
        (fulfilled_date <= expiry, FULFILLED_LATE),
        (expiry < as_of_date, LOST),
        (deadline < as_of_date, OVERDUE),
        otherwise=PENDING,
    )


def has_outcome(*outcomes: str) -> Column:
    """Return whether the line has any of the given outcomes."""
    return col("categoria_cumplimiento").isin(*outcomes)


def with_closure(lines: DataFrame, masters: DataFrame, settings: Settings) -> DataFrame:
    """Add the rejection reason description, and categorise lines closed in the ERP by how much had shipped."""
    is_closed = col("motivo_rechazo").isin(*settings.closure_codes)
    category = case_when(
        (isnull("fecha_envio"), "Cerrado sin despacho"),
        (_is_fully_delivered(), "Cerrado con despacho completo"),
        otherwise="Cerrado con despacho parcial",
    )
    description_col = "descripcion_motivo_rechazo"
    return with_code_text(
        lines, masters, "tvagt", "motivo_rechazo", description_col, settings.language
    ).withColumns(
        {
            description_col: coalesce(description_col, "motivo_rechazo"),
            "pedido_cerrado": yes_no_flag(is_closed),
            "categoria_cierre": when(is_closed, category),
        }
    )


def with_aging(lines: DataFrame, settings: Settings) -> DataFrame:
    """Assign overdue and pending lines to aging buckets, ordered from most overdue to most days remaining."""
    bounds = settings.day_bands
    intervals = list(pairwise((0, *bounds)))
    labels = [
        f"Menos de -{bounds[-1]} días",
        *(f"{-upper} a {-lower} días" for lower, upper in reversed(intervals)),
        *(f"{lower}-{upper} días" for lower, upper in intervals),
        f"Más de {bounds[-1]} días",
    ]
    is_overdue = has_outcome(OVERDUE)
    is_pending = has_outcome(PENDING)
    days = case_when(
        (is_overdue, col("dias_atraso_preferente")), (is_pending, col("plazo_restante"))
    )
    bucket = bucket_number(days, bounds)
    midpoint = len(labels) // 2
    position = case_when(
        (is_overdue, midpoint + 1 - bucket), (is_pending, midpoint + bucket)
    )
    return lines.withColumns(
        {
            "dias": days,
            "segmento_dias_vigencia": label_at(position, labels),
            "orden_segmento_dias_vigencia": position,
        }
    )


def order_outcome_aggregates(settings: Settings) -> list[Column]:
    """Return order-level aggregates: delivered and committed units, fulfilment outcome and shipping status."""
    delivered = total("cantidad_despachada")
    committed = F.sum("cantidad_venta").cast(QUANTITY_TYPE)
    is_unexpired = F.max("fecha_vigencia") >= day(settings.run_date)
    outcome = case_when(
        (delivered == 0, when(is_unexpired, PENDING).otherwise(LOST)),
        (delivered < committed, PARTIAL),
        (bool_or(has_outcome(FULFILLED_LATE, OVERDUE)), FULFILLED_LATE),
        otherwise=FULFILLED,
    )
    line_status = col("estado_envio")
    shipping_status = case_when(
        (bool_and(line_status == SHIPPED), "Despachado total"),
        (bool_or(line_status == SHIPPED), "Despachado parcial"),
        *((bool_or(line_status == label), label) for label in (PICKUP, PLANNED)),
        otherwise=UNPLANNED,
    )
    return [
        delivered.alias("unidades_entregadas"),
        committed.alias("unidades_comprometidas"),
        outcome.alias("categoria_cumplimiento_cabecera"),
        shipping_status.alias("estado_envio_cabecera"),
    ]


def truck_load_aggregates() -> list[Column]:
    """Return order-level aggregates: total volume and weight, and truck utilisation by each."""
    volume = total("m3_venta")
    weight = total("kg_venta")
    return [
        volume.alias("m3_pedido"),
        weight.alias("kg_pedido"),
        share(volume, F.max("max_vol")).alias("ocupacion_camion"),
        share(weight, F.max("max_kg")).alias("ocupacion_camion_kg"),
    ]


def _is_fully_delivered() -> Column:
    return or_zero("cantidad_despachada") >= col("cantidad_venta")

"""Order headers and lines: scope, partners, deadlines, routing and commercial terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    array_min,
    coalesce,
    col,
    date_add,
    struct,
    transform,
    when,
    year,
)

from millrace.functions.choices import decode, case_when, holds
from millrace.functions.dates import MAX_DATE, MIN_DATE, day, days_between
from millrace.functions.lists import lookup_first, bucket_by_key, lookup_bucketed
from millrace.functions.numbers import rescale_zero_decimal_amount
from millrace.operators.joins import attach
from millrace.operators.masters import select_master_table, with_code_text
from millrace.settings import Settings

LINE_KEY = ["id_documento", "posicion"]
HEADER_ITEM = "000000"
SHIP_TO, BILL_TO = "WE", "RE"
CREDIT_BLOCKED = "B"
UNMAPPED_ZONE = "Región No Configurada"

_CREDIT_STATES = {"A": "OK", "B": "Bloqueado", "D": "Liberado"}

# ERP field names mapped to report column names.
_HEADER_COLUMN_ALIASES = {
    "vbeln": "id_documento",
    "bstnk": "oc_cliente",
    "erdat": "fecha_creacion",
    "gwldt": "fecha_garantia",
    "vdatu": "fecha_entrega_preferente",
    "vkgrp": "grupo_vendedores",
    "vtweg": "canal_distribucion",
    "spart": "sector",
    "lifsk": "bloqueo_entrega",
    "cmgst": "status_credito",
}
_LINE_COLUMN_ALIASES = {
    "vbeln": "id_documento",
    "posnr": "posicion",
    "matnr": "material",
    "kwmeng": "cantidad_venta",
    "vrkme": "um_venta",
    "abgru": "motivo_rechazo",
    "werks": "centro_vbap",
}

# Each entry is (text table, header code column, output description column).
_HEADER_TEXT_LOOKUPS = (
    ("tvgrt", "grupo_vendedores", "descripcion_grupo_vendedores"),
    ("tvtwt", "canal_distribucion", "descripcion_canal"),
    ("tspat", "sector", "descripcion_sector"),
    ("tvlst", "bloqueo_entrega", "descripcion_bloqueo_entrega"),
)


def filter_domestic_orders(vbak: DataFrame, settings: Settings) -> DataFrame:
    """Filter to domestic orders in the period, excluding the incomplete run date and orders void on creation."""
    creation_date = col("erdat")
    return vbak.where(
        (col("auart") == settings.order_type)
        & (col("vkorg") == settings.sales_organisation)
        & (creation_date >= day(settings.first_day))
        & (creation_date < day(settings.run_date))
        & ~creation_date.eqNullSafe(col("gwldt"))
    )


def header_partner(role: str) -> Column:
    """Return the customer number of the header-level partner with the given role."""
    return lookup_first("vbpa", "kunnr", posnr=HEADER_ITEM, parvw=role)


def select_order_headers(vbak: DataFrame) -> DataFrame:
    """Select one row per order with report column names, keeping the nested `vbkd` and `cdpos` arrays."""
    credit_status = col("cmgst")
    return vbak.select(
        *_HEADER_COLUMN_ALIASES,
        decode(credit_status, _CREDIT_STATES, otherwise=credit_status).alias(
            "descripcion_status_credito"
        ),
        header_partner(SHIP_TO).alias("codigo_destinatario_mercaderia"),
        header_partner(BILL_TO).alias("codigo_responsable_factura"),
        lookup_first("vbkd", "inco1", posnr=HEADER_ITEM).alias("incoterm_cabecera"),
        "vbkd",
        "cdpos",
    ).withColumnsRenamed(_HEADER_COLUMN_ALIASES)


def select_order_lines(vbap: DataFrame) -> DataFrame:
    """Select one row per order line with report column names, its net value and its first schedule date."""
    schedule_lines = transform(
        "vbep",
        lambda entry, index: struct(
            entry["etenr"], index, entry["edatu"].alias("edatu")
        ),
    )
    return vbap.select(
        *_LINE_COLUMN_ALIASES,
        rescale_zero_decimal_amount(col("netwr")).alias("valor_neto_clp"),
        # Use the lowest-numbered schedule line, even if another has an earlier date.
        array_min(schedule_lines)["edatu"].alias("primera_fecha"),
    ).withColumnsRenamed(_LINE_COLUMN_ALIASES)


def clean_guarantee_date(settings: Settings) -> Column:
    """Return the guarantee date with placeholder values set to null and mistyped years corrected."""
    guarantee_date = col("fecha_garantia")
    return case_when(
        (guarantee_date.isin(day(MIN_DATE), day(MAX_DATE)), None),
        (
            year(guarantee_date).isin(*settings.mistyped_guarantee_years),
            add_months(guarantee_date, -12),
        ),
        otherwise=guarantee_date,
    )


def with_deadlines(orders: DataFrame, settings: Settings) -> DataFrame:
    """Add each order's expiry date, preferred delivery date and applicable deadline.

    Key account orders expire on the guarantee date, if it is plausible, and use the expiry as their deadline.
    Other orders expire after the standard validity period and use the preferred date as their deadline.
    """
    standard_expiry = date_add("fecha_creacion", settings.validity_days)
    is_key_account = col("cuenta_clave")
    guarantee_date = col("gwldt_ajustado")
    is_plausible = days_between("fecha_creacion", guarantee_date).between(
        0, settings.longest_guarantee_days
    )
    expiry_date = when(is_key_account & is_plausible, guarantee_date).otherwise(
        standard_expiry
    )
    preferred_date = coalesce("fecha_entrega_preferente", standard_expiry)
    run_date = day(settings.run_date)
    return orders.withColumns(
        {
            "cuenta_clave": _is_key_account(settings),
            "gwldt_ajustado": clean_guarantee_date(settings),
        }
    ).withColumns(
        {
            "fecha_vigencia": expiry_date,
            "fecha_entrega_preferente_efectiva": preferred_date,
            "fecha_limite": when(is_key_account, expiry_date).otherwise(preferred_date),
            "plazo_restante": days_between(run_date, expiry_date),
            "dias_atraso_preferente": days_between(preferred_date, run_date),
        }
    )


def with_customers(
    orders: DataFrame, masters: DataFrame, settings: Settings
) -> DataFrame:
    """Add the ship-to and bill-to customer names and flag key accounts."""
    ship_to = select_master_table(
        masters,
        "kna1",
        nombre_destinatario_mercaderia="name1",
        mcod2_destinatario_mercaderia="mcod2",
        sortl_destinatario_mercaderia="sortl",
    )
    bill_to = select_master_table(masters, "kna1", nombre_responsable_factura="name1")
    orders = attach(orders, ship_to, codigo="codigo_destinatario_mercaderia")
    orders = attach(orders, bill_to, codigo="codigo_responsable_factura")
    return orders.withColumn("cliente_fillrate", when(_is_key_account(settings), "F"))


def with_routing(
    orders: DataFrame, masters: DataFrame, settings: Settings
) -> DataFrame:
    """Add the ship-to region and its logistics zone, supplying centre, truck class and truck capacity."""
    region = col("region")
    zone_cases, centre_cases = [], []
    for centre in settings.centres:
        zone_cases += [(region.isin(*zone.regions), zone.name) for zone in centre.zones]
        centre_cases.append(
            (
                region.isin([code for zone in centre.zones for code in zone.regions]),
                centre,
            )
        )

    def get_centre_attribute(attribute: str) -> Column:
        return case_when(
            *(
                (condition, getattr(centre, attribute))
                for condition, centre in centre_cases
            )
        )

    regions = select_master_table(masters, "kna1", region="regio")
    return attach(orders, regions, codigo="codigo_destinatario_mercaderia").withColumns(
        {
            "zona_logistica": case_when(*zone_cases, otherwise=UNMAPPED_ZONE),
            "centro_abastecedor": get_centre_attribute("name"),
            "clase_camion": get_centre_attribute("truck_class"),
            "max_vol": get_centre_attribute("truck_m3").cast("long"),
            "max_kg": get_centre_attribute("truck_kg").cast("long"),
        }
    )


def with_code_texts(
    orders: DataFrame, masters: DataFrame, settings: Settings
) -> DataFrame:
    """Add descriptions for the sales group, channel, division and delivery block codes."""
    for table, code_col, text_col in _HEADER_TEXT_LOOKUPS:
        orders = with_code_text(
            orders, masters, table, code_col, text_col, settings.language
        )
    return orders


def with_commercial_terms(orders: DataFrame) -> DataFrame:
    """Bucket each order's `vbkd` by line number for the lookups in `with_customer_order_number`."""
    return orders.withColumns(
        {
            "_terms": bucket_by_key("vbkd", "posnr"),
            "_header_number": lookup_first("vbkd", "bstkd_e", posnr=HEADER_ITEM),
        }
    ).drop("vbkd")


def with_customer_order_number(lines: DataFrame) -> DataFrame:
    """Add the line's customer purchase order number, falling back to the header's."""
    line_po = lookup_bucketed("_terms", "bstkd_e", "posnr", col("posicion"))
    return lines.withColumn(
        "oc_cliente_posicion", coalesce(line_po, "_header_number")
    ).drop("_terms", "_header_number")


def _is_key_account(settings: Settings) -> Column:
    return holds(col("codigo_responsable_factura").isin(*settings.key_accounts))

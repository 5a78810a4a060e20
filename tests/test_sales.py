"""Tests for the domestic sales rules, using hand-built orders with manually calculated results."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from millrace.plans.sales.lines import line_measures
from millrace.plans.sales.orders import order_deadlines
from millrace.plans.sales.report import domestic_sales_report
from millrace.settings import Bucket, Centre, Places, Settings, Zone
from tests.cases import KEY_ACCOUNT, MARCH, TODAY, OrderBuilder
from tests.support import collect_by_key, run_sql_statement, write_tables


@pytest.fixture(scope="module")
def replica(tmp_path_factory):
    orders = OrderBuilder()
    yesterday = TODAY - timedelta(1)
    orders.add("typo", payer=KEY_ACCOUNT, gwldt=date(2027, 3, 20))
    orders.add("far guarantee", payer=KEY_ACCOUNT, gwldt=date(2108, 2, 28))
    orders.add("plain guarantee", gwldt=date(2026, 3, 20))
    orders.add("created today", erdat=TODAY)
    orders.add("void", gwldt=MARCH)
    orders.add("not issued", issued=date(1, 1, 1))
    orders.add(
        "half late", vdatu=date(2026, 3, 5), issued=date(2026, 3, 9), delivered=5
    )
    orders.add(
        "half late key",
        payer=KEY_ACCOUNT,
        vdatu=date(2026, 3, 5),
        issued=date(2026, 3, 9),
        delivered=5,
    )
    orders.add("after expiry", vdatu=date(2026, 3, 5), issued=date(2026, 6, 1))
    for days in (-3, 7, 8, 61):
        orders.add(f"due in {days}", erdat=yesterday, vdatu=TODAY + timedelta(days))
    orders.add("packs", (40, 7, 47), material="01")
    orders.add("habits", (10, 10, 20, 30, 7), material="02")
    orders.add("one in five", (20, 20, 20, 20, 7), material="01")
    orders.add("exempt channel", (7,), material="01", vtweg="15")
    orders.add("litres", (1,), material="LITRES")
    pack_units = [{"meinh": "PAK", "umrez": Decimal(20), "umren": Decimal(1)}]
    return write_tables(
        tmp_path_factory.mktemp("sales"),
        **orders.tables,
        mara=[
            {
                "matnr": "PLAIN",
                "volum": Decimal("0.25"),
                "voleh": "M3",
                "brgew": Decimal(400),
                "gewei": "G",
            },
            {"matnr": "LITRES", "volum": Decimal(69), "voleh": "DM3"},
            {"matnr": "01", "marm": pack_units},
            {"matnr": "02", "marm": pack_units},
        ],
        zrc=[
            {"matnr": matnr, "n2": " mdf", "n3": "Desnudo"} for matnr in ("1", "0002")
        ],
        mard=[
            {"matnr": "PLAIN", "werks": plant, "lgort": "V001", "labst": Decimal(units)}
            for plant, units in (("TCDS", 16), ("TCDC", 4))
        ],
        masters=[{"tabla": "kna1", "codigo": "CAPITAL", "regio": "13"}],
    )


@pytest.fixture(scope="module")
def report(spark, replica):
    rows = domestic_sales_report(spark, replica).toArrow().to_pylist()
    return {(row["id_documento"], int(row["posicion"])): row for row in rows}


@pytest.mark.parametrize(
    ("order", "line", "expected"),
    [
        (
            "typo",
            1,
            {
                "fecha_vigencia": date(2026, 3, 20),
                "cliente_fillrate": "F",
                "valor_neto_clp": 286488,
            },
        ),
        ("far guarantee", 1, {"fecha_vigencia": date(2026, 4, 30)}),
        (
            "plain guarantee",
            1,
            {"fecha_vigencia": date(2026, 4, 30), "cliente_fillrate": None},
        ),
        (
            "not issued",
            1,
            {
                "fecha_envio": None,
                "estado_envio": "Planificado",
                "envio_a_tiempo": "No enviado",
            },
        ),
        (
            "half late",
            1,
            {
                "categoria_cumplimiento": "Cumplido con atraso",
                "envio_a_tiempo": "Atrasado",
            },
        ),
        (
            "half late key",
            1,
            {
                "categoria_cumplimiento": "Cumple parcial",
                "numero_factura": "half late keyM",
            },
        ),
        (
            "after expiry",
            1,
            {
                "categoria_cumplimiento": "Venta perdida",
                "categoria_cumplimiento_cabecera": "Cumplido",
            },
        ),
        (
            "due in -3",
            1,
            {"m3_demanda_seg1": 2.5, "segmento_dias_vigencia": "-7 a 0 días"},
        ),
        (
            "due in 7",
            1,
            {
                "m3_demanda_seg1": 2.5,
                "m3_demanda_seg2": 0,
                "segmento_dias_vigencia": "45-60 días",
            },
        ),
        (
            "due in 8",
            1,
            {"m3_demanda_seg1": 0, "m3_demanda_seg2": 2.5, "docs_demanda_abierta": 4},
        ),
        (
            "due in 61",
            1,
            {
                "m3_demanda_seg6": 2.5,
                "ocupacion_camion": Decimal("0.1471"),
                "kg_pedido": 4,
            },
        ),
        (
            "typo",
            1,
            {
                "stock_centro_abastecedor": 4,
                "categoria_posicionamiento_stock": "Pendiente posicionar",
            },
        ),
        (
            "packs",
            1,
            {"tipo_cantidad_vs_paquete": "Múltiplo exacto", "paquetes_completos": None},
        ),
        (
            "packs",
            2,
            {"tipo_cantidad_vs_paquete": "Menor a 1 paquete", "paquetes_completos": 0},
        ),
        (
            "packs",
            3,
            {
                "paquetes_completos": 2,
                "piezas_repaqueteo": 7,
                "pct_repaqueteo_pedido": Decimal("0.6667"),
            },
        ),
        (
            "habits",
            1,
            {
                "cantidad_mas_frecuente": 10,
                "pct_multiplo_paquete_actual": Decimal("0.2"),
            },
        ),
        (
            "habits",
            5,
            {"paquete_sugerido": 10, "pct_multiplo_paquete_sugerido": Decimal("0.8")},
        ),
        (
            "one in five",
            1,
            {
                "categoria_repaqueteo_pedido": "Hasta 20%",
                "orden_categoria_repaqueteo_pedido": 2,
            },
        ),
        (
            "exempt channel",
            1,
            {"aplica_repaqueteo": "N", "es_repaqueteo": None, "paquete_sugerido": None},
        ),
    ],
)
def test_report_line_has_expected_values(report, order, line, expected):
    assert {column: report[order, line][column] for column in expected} == expected


def test_report_excludes_incomplete_and_void_orders(report):
    assert not {"created today", "void"} & {order for order, _ in report}
    assert len(report["typo", 1]) == 125


def test_guarantee_date_correction_can_be_disabled(spark, replica):
    deadlines_df = order_deadlines(
        spark, replica, Settings(mistyped_guarantee_years=())
    )
    assert collect_by_key(deadlines_df, "id_documento", "gwldt_ajustado")[
        "typo"
    ] == date(2027, 3, 20)


def test_litres_are_converted_to_cubic_metres_only_when_configured(
    spark, replica, report
):
    converted_df = line_measures(
        spark, replica, Settings(domestic_volume_units=("CDM", "CM3", "DM3", "L"))
    )
    assert report["litres", 1]["m3_venta"] == 69
    assert converted_df.where("id_documento = 'litres'").first()["m3_venta"] == Decimal(
        "0.069"
    )


def test_report_uses_custom_supply_network_and_calendar(spark, replica):
    central_bucket = Bucket("central", (Places(("TCDS", "TCDC")),))
    centre = Centre(
        "UNICO",
        (Zone("País", ("13",)),),
        (central_bucket,),
        "X",
        truck_m3=10,
        truck_kg=100,
    )
    settings = Settings(centres=(centre,), day_bands=(10,), run_date=date(2026, 3, 10))
    row = (
        domestic_sales_report(spark, replica, settings)
        .where("id_documento = 'typo'")
        .first()
    )
    assert (row["zona_logistica"], row["m3_central"], row["ocupacion_camion"]) == (
        "País",
        5,
        Decimal("0.25"),
    )
    assert (row["categoria_cumplimiento"], row["segmento_dias_vigencia"]) == (
        "Pendiente",
        "0-10 días",
    )
    assert "m3_demanda_seg3" not in row


@pytest.mark.parametrize(
    ("name", "labels"),
    [
        (
            "domestic_sales_report",
            {
                "zona_logistica": 8,
                "estado_envio": 4,
                "envio_a_tiempo": 3,
                "categoria_cumplimiento": 6,
                "categoria_cierre": 3,
                "categoria_cumplimiento_cabecera": 5,
                "estado_envio_cabecera": 5,
                "segmento_dias_vigencia": 12,
                "categoria_cobertura_stock": 3,
                "categoria_posicionamiento_stock": 3,
                "tipo_cantidad_vs_paquete": 3,
                "categoria_repaqueteo_pedido": 6,
            },
        ),
        (
            "export_orders_report",
            {
                "origen_m3_b": 7,
                "estado_posicion": 8,
                "cumplimiento_planificacion": 9,
                "estado_pedido": 11,
            },
        ),
    ],
)
def test_sql_parity_datasets_cover_every_label(sample, awkward, name, labels):
    """Check that every label occurs, since the SQL parity tests only verify branches that the data exercises."""
    rows = run_sql_statement(sample, name) + run_sql_statement(awkward, name)
    assert {
        column: len({row[column] for row in rows} - {None}) for column in labels
    } == labels

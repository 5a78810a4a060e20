"""Tests for the export order tracker, using synthetic order lines."""

from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from millrace.plans.exports.shipping import (
    booking_reconciliation,
    first_sea_transport,
    sea_shipment_potential,
)
from millrace.plans.exports.tracker import export_orders_report
from millrace.sources.tables import get_table_locations
from tests.cases import make_flow_edge, make_records
from tests.support import (
    collect_by_key,
    get_physical_plan,
    collect_rows,
    write_tables,
    written_frames,
)

TRANSPORT_DATES = {
    "10": "2026-05-08",
    "20": "20260510",
    "30": "2026-05-20",
    "40": "20260523",
}


def line(order: str, item: str, **fields) -> dict:
    shipping_window = {
        "fecha_embarque_minus_10_dias": "20260510",
        "fecha_embarque_comprometida": "2026-05-20",
    }
    return {
        "documento_de_ventas": order,
        "posicion_ped_venta": item,
        **shipping_window,
        **fields,
    }


@pytest.fixture(scope="module")
def replica(tmp_path_factory):
    unit_conversions = [("PAK", 20, 1), ("M3", 100, 7)]
    two_packs = {"matnr": "M", "kwmeng": Decimal(2), "vrkme": "PAK"}
    return write_tables(
        tmp_path_factory.mktemp("exports"),
        export_lines=[
            line("1", "10", credito="b ", ctd_ped_m3=0.0),
            line("1", "20", credito="B", ctd_ped_m3=9.0),
            line(
                "2", "10", salmer="S", ctd_ped_m3=3.0, inic_pl_transporte="2026-05-11"
            ),
            line("02", "20", estado_pos="CUMP", ctd_ped_m3=1.0),
            line("2", "30", ctd_ped_m3=6.0, inic_pl_transporte="20260601"),
            line(
                "2",
                "40",
                salmer="S",
                ctd_ped_m3=50.0,
                fecha_embarque_comprometida="2026-04-20",
            ),
            *(line("3", item) for item in (*TRANSPORT_DATES, "50")),
        ],
        vbap=[
            {"vbeln": "0000000001", "posnr": "000010", "abgru": "ZD", **two_packs},
            {"vbeln": "0000000002", "posnr": "000030", "abgru": " 17"},
        ],
        mara=[
            {
                "matnr": "M",
                "marm": [
                    {"meinh": unit, "umrez": Decimal(num), "umren": Decimal(den)}
                    for unit, num, den in unit_conversions
                ],
            }
        ],
        vbfa=[
            {"vbelv": "3", "posnv": item, "vbeln": f"08{item}", "vbtyp_n": "J"}
            for item in TRANSPORT_DATES
        ],
        vttk=[
            {
                "tknum": f"T{item}",
                "erdat": created_date,
                "shtyp": "ZCL1",
                "vsart": "32",
                "vttp": [f"8{item}"],
            }
            for item, created_date in TRANSPORT_DATES.items()
        ],
    )


@pytest.fixture(scope="module")
def report(spark, replica):
    rows = export_orders_report(spark, replica).collect()
    return {
        (row["documento_de_ventas"], row["posicion_ped_venta"]): row for row in rows
    }


def test_blocked_line_uses_erp_volume_and_is_not_rejected(report):
    row = report["1", "10"]
    assert (row["cta_ped_m3_b"], row["origen_m3_b"]) == (Decimal("2.8"), "MARM_M3")
    assert (row["motivo_rechazo_vbap"], row["estado_posicion"]) == (
        "ZD",
        "Bloqueo crédito",
    )


def test_blocked_line_does_not_fall_back_to_extract_volume(report):
    assert (report["1", "20"]["cta_ped_m3_b"], report["1", "20"]["origen_m3_b"]) == (
        None,
        "SIN_POSICION_VBAP",
    )


def test_order_aggregates_exclude_rejected_and_old_lines_and_ignore_zero_padding(
    report,
):
    row = report["02", "20"]
    assert ("2", "40") not in report
    assert (row["estado_pedido"], row["pct_m3_enviado_pedido"]) == (
        "Parcialmente enviado",
        Decimal("0.75"),
    )
    assert (row["n_envios_pedido"], row["ultimo_inicio_viaje_pedido"]) == (
        1,
        date(2026, 6, 1),
    )


def test_planning_window_bounds_are_inclusive(report):
    deviation_days = [
        report["3", item]["dias_desvio_planificacion"]
        for item in (*TRANSPORT_DATES, "50")
    ]
    assert deviation_days == [-2, 0, 0, 3, 154]
    assert (
        report["3", "50"]["cumplimiento_planificacion"] == "Sin programar con retraso"
    )


def test_typed_extract_with_unknown_columns_passes_through_unchanged(spark, replica):
    late_evening = datetime(2026, 5, 20, 1, 30, tzinfo=UTC)
    extract_df = spark.createDataFrame(
        [
            (
                3,
                40.0,
                "A",
                "PEND",
                "N",
                None,
                None,
                Decimal(5),
                2.0,
                20260601,
                late_evening,
                date(2026, 5, 10),
                "x",
                "y",
            )
        ],
        """Documento_de_ventas long, Posicion_Ped_Venta double, credito string, estado_pos string, salmer string,
           booking string, nombre_de_nave string, ctd_ped_m3 decimal(9,2), vol_producir_m3 double,
           inic_pl_transporte int, fecha_embarque_comprometida timestamp, fecha_embarque_minus_10_dias date,
           `nota.interna` string, vbeln string""",
    )
    report_df = export_orders_report(
        spark, get_table_locations(replica) | {"export_lines": extract_df}
    )
    (row,) = report_df.collect()
    assert report_df.dtypes[:-12] == extract_df.dtypes
    assert row[:-12] == extract_df.first()
    assert (row["estado_posicion"], row["dias_desvio_planificacion"]) == (
        "En producción",
        3,
    )
    assert row["ultimo_inicio_viaje_pedido"] == date(2026, 6, 1)


def test_tracker_scans_each_erp_table_once_and_semi_joins_to_current_export_orders(
    spark, sample
):
    with written_frames() as writes:
        export_orders_report(spark, sample)
    written_dfs = [df for _, df in writes]
    for table_name in ("vbap", "vbfa", "mara"):
        (scan_df,) = (
            df
            for df in written_dfs
            if any(f"{table_name}.parquet" in path for path in df.inputFiles())
        )
        assert "LeftSemi" in get_physical_plan(scan_df)
    assert ["observaciones" in get_physical_plan(df) for df in written_dfs] == [
        False,
        False,
        True,
    ]


def test_reconciles_order_bookings_against_sea_transports(spark, tmp_path):
    cases = {
        "1": (" bk1", ["BK1 ", "bk1", "BK2"]),
        "2": ("BK3", ["BK1"]),
        "3": ("BK1", [" "]),
        "4": ("", ["BK1"]),
    }
    road_transport = {
        "tknum": "road",
        "signi": "BK9",
        "vttp": ["D5"],
        "shtyp": "ZCL1",
        "vsart": "01",
    }
    sea_transports = [
        {
            "tknum": item + signi,
            "signi": signi,
            "vttp": [f"D{item}"],
            "shtyp": "ZCL1",
            "vsart": "32",
        }
        for item, (_, transport_bookings) in cases.items()
        for signi in transport_bookings
    ]
    replica = write_tables(
        tmp_path,
        export_lines=[
            line("1", "5"),
            *(line("1", item, booking=booking) for item, (booking, _) in cases.items()),
        ],
        vbfa=[
            make_flow_edge("0000000001", f"D{item}", "J", posnv=item)
            for item in "12345"
        ],
        vttk=[road_transport, *sea_transports],
    )
    assert collect_by_key(
        booking_reconciliation(spark, replica),
        "posicion_ped_venta",
        "bookings_transporte",
        "resultado",
    ) == {
        "1": (2, "COINCIDE"),
        "2": (1, "DIFIERE"),
        "3": (0, "SOLO_PEDIDO"),
        "4": (1, "SOLO_TRANSPORTE"),
        "5": (0, "SIN_BOOKING"),
    }


def test_sea_potential_is_released_volume_without_a_sea_transport(spark, tmp_path):
    cases = [
        {"salmer": "S"},
        {"booking": "BK"},
        {"estado_pos": "CUMP"},
        {"estado_pos": "CUMP"},
        {"estado_pos": "PEND", "vol_producir_m3": "15"},
        {"credito": "B"},
        {"estado_pos": "CUMP", "nombre_de_nave": "Camion"},
    ]
    # The first transport is selected by the raw date string, whereas the earliest date uses the parsed value.
    sea_transports = make_records(
        "tknum erdat", ("late", "2026-05-09"), ("early", "20260501")
    )
    replica = write_tables(
        tmp_path,
        export_lines=[
            line("1", str(item), ctd_ped_m3=50.0, **case)
            for item, case in enumerate(cases)
        ],
        vbfa=[make_flow_edge("1", "D", "J", posnv="2")],
        vttk=[
            {"shtyp": "ZCL1", "vsart": "32", "vttp": ["D"], **transport}
            for transport in sea_transports
        ],
    )
    potential_df = sea_shipment_potential(spark, replica)
    assert collect_rows(potential_df) == [
        (None, date(2026, 5, 1), 6, 1, 50, 100, 100, 85, 15, 100, 2)
    ]
    assert collect_rows(first_sea_transport(spark, replica)) == [
        ("0000000001", "000002", "late", date(2026, 5, 1))
    ]


def test_tracker_returns_one_row_per_input_line_with_duplicate_keys(spark, tmp_path):
    lines = [
        line("1", "10", salmer="S"),
        line("1", "10", salmer="S"),
        line("1", "10", booking="S"),
        line(None, None),
    ]
    report_df = export_orders_report(spark, write_tables(tmp_path, export_lines=lines))
    assert sorted(collect_rows(report_df, "estado_posicion")) == [("Enviado",)] * 2 + [
        ("Envio programado",),
        ("Sin estado",),
    ]

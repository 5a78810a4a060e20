"""Tests for the data quality audits, using hand-crafted invalid records."""

from __future__ import annotations

from datetime import date

import pytest

from millrace.plans.quality.materials import (
    hierarchy_source_agreement,
    volume_method_audit,
)
from millrace.plans.quality.replica import guarantee_date_audit
from millrace.plans.quality.stock import stock_location_audit
from millrace.plans.supply.materials import material_volume_factors
from tests.cases import MARCH, OrderBuilder, place, make_records
from tests.support import collect_by_key, collect_rows, write_tables


def test_classifies_guarantee_dates(spark, tmp_path):
    cases = {
        "NULA": None,
        "CENTINELA": date(9999, 12, 31),
        "IGUAL_CREACION": MARCH,
        "ANTERIOR": date(2027, 2, 28),
        "LEJANA": date(2028, 1, 1),
        "CORREGIDA": date(2027, 3, 1),
        "VALIDA": date(2026, 12, 31),
    }
    orders = OrderBuilder()
    for name, guarantee_date in cases.items():
        orders.add(name, vkgrp=name, gwldt=guarantee_date)
    audit_df = guarantee_date_audit(spark, write_tables(tmp_path, **orders.tables))
    assert collect_by_key(audit_df, "vkgrp", "clase", "pedidos") == {
        name: (name, 1) for name in cases
    }


def test_reports_conversion_method_and_volume_mismatches_above_factor_of_two(
    spark, tmp_path
):
    unit_columns = "meinh umrez umren"
    mara = make_records(
        "matnr volum voleh marm",
        ("litres", 50, "L", None),
        (
            "just twice",
            2,
            "M3",
            make_records(unit_columns, ("L", 1, 7), ("M3", 2, 1), ("M3", 1, 1)),
        ),
        (
            "no volume",
            None,
            "M3",
            make_records(unit_columns, ("M3", 0, 1), ("CM3", 1, 500)),
        ),
        ("unknown unit", 3, "FT3", None),
    )
    replica_dir = write_tables(
        tmp_path,
        mara=mara,
        vbap=make_records("vbeln posnr matnr", ("1", "1", "litres")),
    )
    assert collect_by_key(
        material_volume_factors(spark, replica_dir),
        "material",
        "m3_por_unidad",
        "metodo_conversion_m3",
    ) == {
        "litres": (0.05, "MARA_VOLUM"),
        "just twice": (1, "MARM_M3"),
        "no volume": (0.0005, "MARM_CM3"),
        "unknown unit": (None, "SIN_CONVERSION"),
    }
    actual = collect_by_key(
        volume_method_audit(spark, replica_dir), "material", "razon", "lineas"
    )
    assert actual == {"litres": (pytest.approx(1000), 1), "no volume": (0, 0)}


def test_hierarchy_comparison_is_case_insensitive_but_accent_sensitive(spark, tmp_path):
    replica_dir = write_tables(
        tmp_path,
        mara=[
            {
                "matnr": "01",
                "ausp": make_records(
                    "atinn klart atwrt", ("1", "001", "mdf "), ("2", "001", "Único")
                ),
            }
        ],
        zrc=make_records("matnr n2 n3 n4", ("1", "MDF", "UNICO", "Roble")),
        masters=make_records(
            "tabla codigo name1",
            ("cabn", "1", "RG_FAMILIA"),
            ("cabn", "2", "RG_SUBFAMILIA"),
        ),
    )
    assert sorted(collect_rows(hierarchy_source_agreement(spark, replica_dir))) == [
        ("01", 3, "UNICO", "Único", "DIFIERE"),
        ("01", 4, "Roble", None, "SOLO_ZRC"),
    ]


def test_location_audit_reports_unassigned_stock_and_batch_mismatches(spark, tmp_path):
    batches = make_records("charg clabs", ("a", 2), ("a", 9), ("b", 3))
    mard = [
        place("A", 5, mchb=batches),
        place("B", 6, mchb=batches),
        place("A", -1, lgort="V111"),
        place("A", 0, "TCD2"),
    ]
    assert sorted(
        collect_rows(stock_location_audit(spark, write_tables(tmp_path, mard=mard)))
    ) == [
        ("TCD2", "V001", "sin_asignar", 0, 0, 0, 0),
        ("TCDS", "V001", "logistica_tcds", 2, 11, 0, 1),
        ("TCDS", "V111", "dano", 1, -1, 1, 1),
    ]

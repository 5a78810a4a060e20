"""Tests for customs size parsing, the monthly load and the exporter reports. All declarations are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from millrace.operators.customs import WidthParser, with_geometric_volume, with_size
from millrace.plans.customs.declarations import (
    customs_implied_density,
    customs_typed_load,
    customs_width_reading_drift,
)
from millrace.plans.customs.market import (
    customs_anonymous_attribution,
    customs_price_trend,
    customs_top_exporters,
)
from millrace.plans.customs.study import (
    customs_exporter_detail,
    customs_multi_id_report,
    customs_single_exporter_report,
)
from millrace.settings import Exporter, Settings
from millrace.sources.bundles import TableBundle
from millrace.sources.published import PublishedTable
from tests.support import collect_by_key, collect_rows, read_stored_rows, write_tables

EXPORTER = Exporter(("11", "22"), name="Alerce", brand="Lenga")
SETTINGS = Settings(single_id_exporter=EXPORTER, multi_id_exporter=EXPORTER)


def make_declaration(**fields) -> dict:
    return {
        "calmonth": "202403",
        "rut": "11",
        "pais_destino": "PERÚ",
        "tipo_familia": "MDF",
        **fields,
    }


@pytest.fixture(scope="module")
def replica(tmp_path_factory):
    moulding = {
        "descripcion": ' "A", 10mm\nx 3/4 ',
        "unidad_de_medida": "LF",
        "cantidad": "1000",
    }
    return write_tables(
        tmp_path_factory.mktemp("customs"),
        customs=[
            make_declaration(
                us_fob="100", volumen_m3="2", peso_neto="1000", **moulding
            ),
            make_declaration(us_fob="50.5", peso_neto="250", rut="22.0"),
            make_declaration(
                calmonth="202301", rut=None, variedad="lenga", pais_destino=None
            ),
            make_declaration(calmonth="202301", rut="11-5"),
            make_declaration(calmonth="202313"),
            make_declaration(rut="33", marca="ALERCE"),
        ],
    )


def test_parses_width_with_default_and_legacy_parsers(spark):
    expected = {
        "18MM X 3/4": (18, 0.75, 3),
        "18mm x 1 1/2": (18, 1.5, 1),
        "11,5 MM X 2-1/4": (11.5, 2.25, 2.25),
        "9MM X 2.5": (9, 2, 2),
        "9MM X 1/0": (9, None, 1),
        "palabra " * 5000 + "4\xa0MM\nX 7": (4, 7, 7),
        "sin medida": (None, None, None),
    }
    columns = ["descripcion", "unidad_de_medida", "cantidad"]
    df = spark.createDataFrame([(text, "LF", 1.0) for text in expected], columns)
    parsed_df = with_geometric_volume(
        with_geometric_volume(with_size(df)), WidthParser.LEGACY, "old", "old_volume"
    )
    assert (
        collect_by_key(parsed_df, "descripcion", "espesor_mm", "ancho_pulgadas", "old")
        == expected
    )


def test_reload_overwrites_only_the_loaded_month(spark, replica, tmp_path):
    output = str(tmp_path / "out")
    correction = write_tables(
        tmp_path / "correction", customs=[make_declaration(us_fob="7")]
    )
    assert customs_typed_load(spark, replica, output=output).count() == 5
    for _ in range(2):
        assert (
            customs_typed_load(
                spark, correction, Settings(run_date=date(2026, 10, 22)), output
            ).count()
            == 1
        )

    declarations_df, quarantine_df = (
        PublishedTable(spark, f"{output}/customs_typed_load/{name}").read()
        for name in ("declarations", "quarantine")
    )
    assert collect_by_key(
        declarations_df.groupBy("calmonth").count(), "calmonth", "count"
    ) == {"202301": 2, "202403": 1}
    assert collect_rows(quarantine_df, "calmonth", "motivo") == [
        ("202313", "calmonth is not a yyyyMM month from 1900 on")
    ]


def test_quarantine_accumulates_invalid_rows_idempotently(spark, tmp_path):
    def load_and_read_quarantine(name: str, day: int, *months: str) -> list[tuple]:
        source = write_tables(
            tmp_path / name,
            customs=[make_declaration(calmonth=month) for month in months],
        )
        customs_typed_load(
            spark, source, Settings(run_date=date(2026, 10, day)), str(tmp_path)
        )
        return sorted(
            collect_rows(
                PublishedTable(
                    spark, tmp_path / "customs_typed_load/quarantine"
                ).read(),
                "calmonth",
            )
        )

    assert load_and_read_quarantine("january", 1, "202601", "x", "x") == [("x",)] * 2
    assert load_and_read_quarantine("february", 1, "202602", "x", "y") == [
        ("x",)
    ] * 3 + [("y",)]
    assert load_and_read_quarantine("january again", 2, "202601", "x", "x") == [
        ("x",)
    ] * 3 + [("y",)]
    assert load_and_read_quarantine(
        "both", 3, "202601", "202602", "x", "x", "x", "y", "z"
    ) == [("x",)] * 3 + [("y",), ("z",)]


def test_computes_density_and_width_drift_for_goods_with_dimensions(spark, tmp_path):
    size_fields = {
        "descripcion": "10MM X 3/4",
        "unidad_de_medida": "LF",
        "cantidad": "1000",
        "volumen_m3": "2",
    }
    replica = write_tables(
        tmp_path,
        customs=[
            make_declaration(peso_neto=weight, **size_fields)
            for weight in ("1000", "1400")
        ],
    )
    assert collect_rows(customs_implied_density(spark, replica)) == [
        ("MDF", 10, 2, 500, 600, 700)
    ]
    (drift,) = collect_rows(customs_width_reading_drift(spark, replica))
    assert drift == pytest.approx((2024, 2, 2, 0.4645152, 0.1161288))


def test_market_share_denominator_includes_anonymous_exporters(spark, tmp_path):
    sales = [
        ("2", "30"),
        ("1", "10"),
        ("1.0", "20"),
        ("3", "5"),
        (" ", "35"),
        ("4", "-9"),
    ]
    replica = write_tables(
        tmp_path,
        customs=[make_declaration(rut=rut, us_fob=value) for rut, value in sales],
    )
    assert sorted(collect_rows(customs_top_exporters(spark, replica, top=2))) == [
        (2024, "MDF", 1, "1", 30, 0.3),
        (2024, "MDF", 2, "2", 30, 0.3),
    ]


def test_price_trend_window_uses_calendar_months(spark, tmp_path):
    sales = [
        ("202301", "20", "10"),
        ("202312", "40", "10"),
        ("202401", "120", "30"),
        ("202401", "9", "0"),
    ]
    rows = [
        make_declaration(calmonth=month, us_fob=value, peso_neto=weight)
        for month, value, weight in sales
    ]
    trend_df = customs_price_trend(spark, write_tables(tmp_path, customs=rows)).orderBy(
        "periodo"
    )
    assert collect_rows(trend_df, "fob_kg", "fob_kg_12m", "indice_anual") == [
        (2, 2, None),
        (4, 3, None),
        (4, 4, 2),
    ]


def test_attributes_anonymous_declarations_by_brand_then_variety(spark, tmp_path):
    identified = [
        make_declaration(rut=rut, importador="Alerce", marca="Lenga")
        for rut in ("7", "7", "8", "8.0")
    ]
    identified += [
        make_declaration(rut="9", marca=brand, variedad="Pino")
        for brand in ("LENGA", "Rare", "Rare")
    ]
    cases = {
        "brand": (" lenga", "pino"),
        "variety": ("Rare", "PINO"),
        "neither": ("Rare", ""),
    }
    anonymous = [
        make_declaration(
            rut=" ", numero_de_aceptacion=case, marca=brand, variedad=variety
        )
        for case, (brand, variety) in cases.items()
    ]
    attributed_df = customs_anonymous_attribution(
        spark, write_tables(tmp_path, customs=identified + anonymous)
    )
    assert collect_by_key(
        attributed_df, "numero_de_aceptacion", "grupo", "criterio", "confianza"
    ) == {
        "brand": ("7", "MARCA", 0.8),
        "variety": ("9", "VARIEDAD", 1.0),
        "neither": (None, "SIN_ATRIBUIR", None),
    }


def test_multi_id_report_writes_rounded_sorted_tables_with_notes_and_quarantine(
    spark, replica, tmp_path
):
    customs_multi_id_report(spark, replica, SETTINGS, str(tmp_path))
    table_paths = TableBundle(spark, tmp_path / "customs_multi_id_report").locations()
    tables = {name: read_stored_rows(path) for name, path in table_paths.items()}

    assert len(tables) == 8
    assert [tuple(row.values()) for row in tables["total_x_anio"]] == [
        (2023, 2, 0, 0, 0, None, None),
        (2024, 2, 2, 1.2, 150, 50, 0.12),
    ]
    assert [(row["anio"], row["filas"]) for row in tables["destino_x_anio"]] == [
        (2023, 1),
        (2024, 2),
    ]
    assert [row["m3_geometrico"] for row in tables["validacion_m3"]] == [0.06]
    assert [row["atribucion"] for row in tables["detalle"][:2]] == [
        "otro RUT 11-5, nombre/marca Alerce",
        "sin RUT, nombre/marca Alerce",
    ]
    assert [row["nota"] for row in tables["notas"][:4]] == [
        "2026-10-21",
        "4",
        "202301",
        "202403",
    ]
    assert [row["calmonth"] for row in tables["cuarentena"]] == ["202313"]


def test_single_exporter_report_round_trips_through_csv(spark, replica, tmp_path):
    customs_single_exporter_report(
        spark, replica, SETTINGS, str(tmp_path), file_format="csv"
    )
    bundle = TableBundle(spark, tmp_path / "customs_single_exporter_report")
    detail = collect_by_key(
        bundle.read("detalle"), "rut_original", "atribucion", "descripcion"
    )
    assert detail["11"] == ("RUT 11", ' "A", 10mm\nx 3/4 ')
    assert detail["11-5"] == detail[None] == ("sin RUT, marca Lenga", None)
    assert collect_rows(bundle.read("validacion_m3"), "m3_geometrico") == [(0.23,)]


def test_detail_is_sorted_by_period_and_destination_with_nulls_last(spark, sample):
    keys = collect_rows(
        customs_exporter_detail(spark, sample), "periodo", "pais_destino"
    )
    assert keys == sorted(keys, key=lambda key: (key[0], key[1] is None, key[1]))

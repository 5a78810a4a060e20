"""Check material master data, batches and stock coverage against hand-computed results."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from millrace.plans.assembly import assemble_replica
from millrace.plans.quality.materials import hierarchy_quality_profile
from millrace.plans.sales.lines import domestic_order_lines
from millrace.plans.supply import batches, demand, materials
from millrace.plans.supply.allocation import stock_allocation_by_due_date
from millrace.plans.supply.history import materials_of_interest
from millrace.plans.supply.stock import stock_by_location_report, stock_family_report
from millrace.sources.bundles import TableBundle
from millrace.sources.tables import get_table_locations
from tests.cases import CAPITAL, TODAY, OrderBuilder, movement, place, make_records
from tests.support import collect_by_key, collect_rows, write_tables


def policy(policy_code: str | None) -> list[dict]:
    return make_records(
        "werks preno maabc", ("TCP1", "S", "C"), ("TCDS", policy_code, "A")
    )


def days_ago(days: int) -> date:
    return TODAY - timedelta(days)


@pytest.fixture(scope="module")
def catalog(tmp_path_factory):
    common_fields = {
        "makt": make_records("spras maktx", ("E", "Edge"), ("S", "Canto")),
        "mvke": make_records(
            "vkorg vtweg aumng",
            ("CL11", "84", 5),
            ("CL11", "84", 8),
            ("CL11", "15", 99),
        ),
        "ausp": make_records(
            "atinn klart atwrt",
            ("1", "001", "A"),
            ("1", "001", "B"),
            ("1", "002", "Z"),
            ("2", "001", "Q"),
        ),
    }
    policy_codes = {"001": "P", "002": " D", "3": None, "4": "X", "5": "S"}
    translations = make_records(
        "atwrt spras texto", ("A", "S", "Zeta"), ("B", "E", "Beta"), ("B", "S", "Alfa")
    )
    return write_tables(
        tmp_path_factory.mktemp("catalog"),
        mara=[
            {"matnr": matnr, "mtart": "Z903", "marc": policy(code), **common_fields}
            for matnr, code in policy_codes.items()
        ],
        mard=[
            place("002", 9),
            place("3", 2),
            place("3", 4, "TCP7", "V004"),
            place("4", 7, lgort="V111"),
        ],
        zrc=make_records(
            "matnr n2 n3",
            *[("1", "B", "X"), ("01 ", " B", "X"), ("1", "A", "Y"), ("1", "A", "Z")],
            *[("2", "B", "A"), ("2", "A", "Z")],
            *[("3", "A", "A"), ("3", "", "Z")],
        ),
        masters=make_records(
            "tabla codigo name1 textos",
            ("cabn", "1", "RG_NIVELRG", translations),
            ("cabn", "2", "RG_MARCA", None),
        ),
    )


def test_modal_hierarchy_selects_most_frequent_path_and_breaks_ties_ascending(
    spark, catalog
):
    modes_df = materials.modal_hierarchy(spark, catalog)
    assert collect_by_key(
        modes_df, "matnr_norm", "nivel_2", "nivel_3", "filas", "filas_modal"
    ) == {
        "1": ("B", "X", 4, 2),
        "2": ("A", "Z", 2, 1),
        "3": (None, "Z", 2, 1),
    }
    assert collect_rows(hierarchy_quality_profile(spark, catalog)) == [
        ("Z903", 5, 2, 3, 8, 3, 2, 2)
    ]


def test_max_attribute_code_is_selected_before_translation(spark, catalog):
    levels_df = materials.material_attribute_levels(spark, catalog)
    assert collect_by_key(levels_df, "material", "familia", "marca", "nivel_6_nivelrg")[
        "001"
    ] == (None, "Q", "Alfa")


def test_production_horizon_uses_reference_plant_policy(spark, catalog):
    horizons = collect_by_key(
        materials.material_catalog(spark, catalog),
        "material",
        "tipo_fillrate",
        "horizonte_dias",
    )
    assert horizons == {
        "001": ("A", 20),
        "002": ("A", 0),
        "3": ("A", 20),
        "4": ("A", None),
        "5": ("A", 0),
    }


def test_stock_report_keeps_active_or_stocked_materials_in_hierarchy_order(
    spark, catalog
):
    columns = (
        "material",
        "nivel_3",
        "descripcion_material",
        "cant_min_pedido_tcdc",
        "un_disponible_logistica",
    )
    assert collect_rows(stock_family_report(spark, catalog), *columns) == [
        ("5", None, "Canto", 8, 0),
        ("3", "Z", "Canto", 8, 6),
        ("001", "X", "Canto", 8, 0),
    ]


@pytest.mark.parametrize("layout", ["lists", "flat tables"])
def test_batch_age_uses_highest_priority_date_source(spark, tmp_path, layout):
    mcha = make_records(
        "werks charg ersda", ("TCDS", "a", days_ago(10)), ("TCP1", "b", days_ago(99))
    )
    mch1 = make_records("charg ersda", ("a", days_ago(99)), ("b", days_ago(20)))
    undamaged = make_records(
        "charg clabs cinsm",
        ("a", 1, 2),
        ("a", 50, 0),
        ("b", 1, None),
        ("d", 1, 0),
        ("gone", 0, 0),
    )
    stock = {"V001": undamaged, "V111": make_records("charg cspem", ("c", 4), ("", 4))}
    material = {
        "matnr": "M",
        "mtart": "Z901",
        "marc": policy("D"),
        "volum": Decimal(2),
        "voleh": "M3",
    }
    postings = [
        movement(1, days_ago(30), 1, charg="c"),
        movement(2, TODAY, 1, charg="c"),
    ]
    postings.append(movement(3, days_ago(99), 1, charg="b"))
    if layout == "lists":
        mard = [
            place("M", 0, lgort=location, mchb=records)
            for location, records in stock.items()
        ]
        replica = write_tables(
            tmp_path,
            mara=[material | {"mcha": mcha, "mch1": mch1}],
            mard=mard,
            mseg=postings,
        )
    else:
        flat_tables = {
            "mcha": [{"matnr": "M", **record} for record in mcha],
            "mch1": [{"matnr": "M", **record} for record in mch1],
            "mchb": [
                place("M", 0, lgort=location, **record)
                for location in stock
                for record in stock[location]
            ],
        }
        replica = get_table_locations(
            write_tables(tmp_path, mara=[material], mseg=postings, **flat_tables)
        )
        assemble_replica(
            spark, {name: replica[name] for name in flat_tables}, str(tmp_path)
        )
        replica |= TableBundle(spark, tmp_path / "replica").locations()

    assert collect_by_key(
        batches.batch_age(spark, replica),
        "charg",
        "cantidad",
        "fuente",
        "antiguedad_dias",
    ) == {
        "a": (3, "MCHA", 10),
        "b": (1, "MCH1", 20),
        "c": (4, "MSEG", 30),
        "d": (1, "SIN_FECHA", None),
    }
    assert collect_by_key(
        batches.damaged_batch_monitor(spark, replica), "charg", "m3", "antiguedad_dias"
    ) == {"c": (8, 30)}
    assert collect_by_key(
        batches.obsolete_batch_monitor(spark, replica), "charg", "m3"
    ) == {"a": 6, "b": 2, "c": 8, "d": 2}


@pytest.fixture(scope="module")
def open_orders(tmp_path_factory):
    orders = OrderBuilder()
    for order_id, quantities, days_until_due in (
        ("a", (10,), 1),
        ("b", (2, 3), 10),
        ("c", (1,), 19),
        ("d", (11,), 20),
    ):
        orders.add(
            order_id,
            quantities,
            erdat=days_ago(1),
            vdatu=days_ago(-days_until_due),
            cmgst=order_id.upper(),
        )
    orders.add("picked", (4,), erdat=days_ago(1), vdatu=TODAY)
    orders.follow("picked", "delivery", "J")
    orders.add("unnamed", material=None, erdat=days_ago(1))
    return write_tables(
        tmp_path_factory.mktemp("open_orders"),
        **orders.tables,
        mara=[
            {"matnr": "PLAIN", "marc": policy("P"), "volum": Decimal(1), "voleh": "M3"}
        ],
        mard=[place("PLAIN", 10), place("PLAIN", 5, "TCP5", "PAP1")],
        masters=[CAPITAL],
    )


def test_open_demand_is_compared_with_strict_and_broad_availability(spark, open_orders):
    coverage_df = demand.forward_coverage_monitor(spark, open_orders)
    assert collect_rows(coverage_df) == [("PLAIN", 31, 10, 15, 10 / 31, 15 / 31, 2, 20)]
    assert collect_rows(demand.open_demand_by_material(spark, open_orders)) == [
        ("PLAIN", 5, 31, 31, 0)
    ]
    lines_df = demand.stock_positioning(spark, open_orders).where(
        "id_documento IN ('a', 'd', 'unnamed')"
    )
    coverage_by_order = collect_by_key(
        lines_df, "id_documento", "categoria_cobertura_stock"
    )
    assert coverage_by_order == {
        "a": "Stock disponible",
        "d": "Stock parcial",
        "unnamed": "Sin stock",
    }


def test_lines_without_delivery_are_covered_in_requested_date_order(
    spark, open_orders, tmp_path
):
    detail_df = demand.customer_order_coverage(spark, open_orders, output=str(tmp_path))
    assert sorted(
        collect_rows(detail_df, "id_documento", "demanda_acumulada", "cobertura")
    ) == [
        ("a", 10, "CUBIERTO"),
        *[("b", 15, "CUBIERTO_EN_PLANTA")] * 2,
        ("c", 16, "QUIEBRE"),
        ("d", 27, "POR_PRODUCIR"),
        ("unnamed", None, "SIN_DATOS"),
    ]
    by_material_df = TableBundle(spark, tmp_path / "customer_order_coverage").read(
        "materiales"
    )
    assert collect_rows(by_material_df) == [
        ("PLAIN", 27, 10, 15, 10 / 27, 15 / 27, 3, 20)
    ]


def test_credit_status_codes_map_to_descriptions(spark, open_orders):
    statuses = dict(
        collect_rows(
            domestic_order_lines(spark, open_orders),
            "status_credito",
            "descripcion_status_credito",
        )
    )
    assert statuses == {
        "A": "OK",
        "B": "Bloqueado",
        "C": "C",
        "D": "Liberado",
        None: None,
    }


def test_stock_is_allocated_to_earliest_requested_dates_first(spark, open_orders):
    allocation_df = stock_allocation_by_due_date(spark, open_orders).orderBy(
        "id_documento", "posicion"
    )
    assert collect_rows(allocation_df, "asignado", "faltante") == [
        (6, 4),
        (0, 2),
        (0, 3),
        (0, 1),
        (0, 11),
        (4, 0),
    ]


def test_one_third_stock_coverage_is_positioned_up_to_30_percent_threshold(
    spark, open_orders
):
    sweep_df = demand.positioning_threshold_sweep(spark, open_orders)
    positioned = collect_by_key(
        sweep_df.where("categoria_posicionamiento_stock = 'Posicionado'"),
        "umbral_pct",
        "lineas",
    )
    assert positioned == {
        threshold_pct: 7 if threshold_pct <= 30 else 1
        for threshold_pct in range(10, 101, 10)
    }


def test_sellable_stock_is_classified_by_storage_location(spark, open_orders):
    report_df = stock_by_location_report(spark, open_orders)
    assert collect_by_key(report_df, "lgort", "clase", "m3") == {
        "V001": ("LOGISTICA", 10),
        "PAP1": ("OPERACIONES", 5),
    }
    assert collect_rows(materials_of_interest(spark, open_orders)) == [("PLAIN",)]

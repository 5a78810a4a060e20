"""Tests for fill rates, order blocks and status history, using synthetic orders and hand-computed results.

By default, an order is created on 1 March, expires on 30 April and is worth 286,488 pesos per line.
"""

from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from millrace.plans.sales import fill_rate
from millrace.plans.sales.dashboards import open_backlog_daily, sales_dashboard_cube
from millrace.plans.sales.history import line_status_history
from millrace.plans.sales.orders import block_intervals
from millrace.plans.sales.repacking import pack_candidate_coverage, pack_size_analysis
from millrace.plans.supply.history import stockout_spells
from tests.cases import (
    CAPITAL,
    KEY_ACCOUNT,
    MARCH,
    TODAY,
    OrderBuilder,
    march_date,
    movement,
    place,
    make_records,
)
from tests.support import collect_by_key, collect_rows, write_tables

LINE_VALUE = 286_488


def at(day: int, hour: int = 0) -> datetime:
    return datetime(2026, 3, day, hour, tzinfo=UTC)


@pytest.fixture(scope="module")
def replica(tmp_path_factory):
    changes = make_records(
        "fname changed_at value_new",
        *[
            ("CMGST", at(3, 6), "D"),
            ("CMGST", at(2), "B"),
            ("CMGST", at(2, 9), " B"),
            ("CMGST", None, "B"),
        ],
        *[("LIFSK", at(3, 1), "01"), ("LIFSK", at(4), "02"), ("VDATU", at(1), "B")],
    )
    orders = OrderBuilder()
    orders.add("on time", (20,), vdatu=march_date(5), issued=march_date(3))
    orders.add("late", (7,), vdatu=march_date(5), issued=march_date(9), cdpos=changes)
    orders.add("lost", (9, 50), vdatu=march_date(12))
    orders.add(
        "key", (20,), payer=KEY_ACCOUNT, vdatu=march_date(5), issued=march_date(9)
    )
    return write_tables(
        tmp_path_factory.mktemp("fill_rate"),
        **orders.tables,
        mara=[
            {
                "matnr": "PLAIN",
                "volum": Decimal(2),
                "marm": make_records("meinh umrez umren", ("PAK", 20, 1)),
            }
        ],
        zrc=[{"matnr": "PLAIN", "n2": "MDF", "n3": "DESNUDO"}],
        mard=[place("PLAIN", 10), place("PLAIN", 8, "TCP1", "PPT1")],
        mseg=[
            movement(1, date(2026, 2, 27), -4, matnr="PLAIN"),
            movement(2, march_date(6), 10, matnr="PLAIN"),
        ],
        masters=[CAPITAL],
    )


def test_monthly_fill_rate_uses_expiry_date_as_key_account_deadline(spark, replica):
    rates_df = fill_rate.fill_rate_monthly(spark, replica)
    assert collect_by_key(
        rates_df,
        "cliente",
        "mes",
        "lineas",
        "cumplidas",
        "valor_cumplido_clp",
        "fill_rate_valor",
    ) == {
        "OTROS": (MARCH, 4, 1, LINE_VALUE, 0.25),
        KEY_ACCOUNT: (MARCH, 1, 1, LINE_VALUE, 1),
    }


def test_repack_effect_compares_repacked_and_full_pack_lines(spark, replica):
    assert sorted(collect_rows(fill_rate.fill_rate_repack_effect(spark, replica))) == [
        ("Menor a 1 paquete", False, 2, 0, 0, 8),
        ("Múltiplo exacto", False, 1, 1, 1, 2),
        ("Múltiplo exacto", True, 1, 1, 1, 8),
        ("Paquetes + sueltas", False, 1, 0, 0, None),
    ]


def test_pack_coverage_counts_quantities_divisible_by_pack_size(spark, replica):
    coverage = collect_by_key(
        pack_candidate_coverage(spark, replica),
        "paquete_candidato",
        "posiciones_multiplo",
    )
    assert coverage == dict.fromkeys(range(1, 21), 0) | {
        1: 5,
        2: 3,
        3: 1,
        4: 2,
        5: 3,
        7: 1,
        9: 1,
        10: 3,
        20: 2,
    }
    assert collect_rows(
        pack_size_analysis(spark, replica), "cantidad_mas_frecuente", "paquete_sugerido"
    ) == [(20, 1)]


def test_block_interval_ends_at_next_value_change(spark, replica):
    assert sorted(collect_rows(block_intervals(spark, replica))) == [
        ("late", "CMGST", 1, "B", at(2), at(3, 6), 30 * 3600),
        ("late", "LIFSK", 1, "01", at(3, 1), at(4), 23 * 3600),
        ("late", "LIFSK", 2, "02", at(4), None, None),
    ]


def test_overlapping_blocks_count_each_day_once(spark, replica):
    assert sorted(
        collect_rows(fill_rate.fill_rate_block_attribution(spark, replica))
    ) == [
        ("late", "1", 5, 2, 3, 4),
        ("lost", "1", 12, 0, 0, 0),
        ("lost", "2", 12, 0, 0, 0),
    ]


def test_root_cause_classifies_missed_lines_by_stock_as_of_deadline(spark, replica):
    assert sorted(collect_rows(fill_rate.fill_rate_root_cause(spark, replica))) == [
        ("late", "1", march_date(5), 0, 8, "ESTADO_NO_DISPONIBLE"),
        ("lost", "1", march_date(12), 10, 8, "CON_STOCK"),
        ("lost", "2", march_date(12), 10, 8, "SIN_STOCK"),
    ]


def test_stockout_spans_last_issue_to_day_before_next_receipt(spark, replica):
    assert collect_rows(stockout_spells(spark, replica)) == [
        ("PLAIN", date(2026, 2, 27), march_date(5), 7, 5)
    ]


def test_backlog_includes_line_until_shipped_or_expired(spark, replica):
    backlog = collect_by_key(
        open_backlog_daily(spark, replica), "fecha", "lineas", "pedidos"
    )
    days = [
        date(2026, 2, 28),
        march_date(2),
        march_date(3),
        march_date(9),
        date(2026, 4, 30),
        date(2026, 5, 1),
    ]
    assert [backlog[day] for day in days] == [
        (0, 0),
        (5, 4),
        (4, 3),
        (2, 1),
        (2, 1),
        (0, 0),
    ]
    assert len(backlog) == 294


def test_cube_includes_all_subtotals(spark, replica):
    cube_rows = collect_rows(sales_dashboard_cube(spark, replica))
    assert len(cube_rows) == 8 * 3 + 8
    assert (15, None, None, None, None, 5, 4, 212, 5 * LINE_VALUE) in cube_rows
    assert (
        2,
        MARCH,
        "Zona Metropolitana",
        None,
        "Venta perdida",
        2,
        1,
        118,
        2 * LINE_VALUE,
    ) in cube_rows


def test_confirmed_goods_issues_can_downgrade_or_upgrade_line_status(spark, tmp_path):
    orders = OrderBuilder()
    for order_id in ("planned", "also planned"):
        orders.add(order_id, vdatu=march_date(5), issued=march_date(3))
    orders.add("better", vdatu=march_date(5), issued=march_date(20))
    orders.follow(
        "better", "confirmed", "J", units=10, wadat_ist=march_date(4), wbstk="C"
    )
    orders.add("not due", vdatu=TODAY)
    transitions_df = fill_rate.fill_rate_confirmed_issue(
        spark, write_tables(tmp_path, **orders.tables)
    ).drop("mes", "cliente")
    assert sorted(collect_rows(transitions_df)) == [
        ("Cumplido", "Venta perdida", 2, 2, 2 * LINE_VALUE, 2 / 3, 1 / 3),
        ("Cumplido con atraso", "Cumplido", 1, 1, LINE_VALUE, 2 / 3, 1 / 3),
        ("Venta perdida", "Venta perdida", 1, 0, LINE_VALUE, 2 / 3, 1 / 3),
    ]


def test_scorecard_target_is_inclusive_and_missed_month_streak_spans_gaps(
    spark, tmp_path
):
    orders = OrderBuilder()
    for month, (fulfilled_count, line_count) in {
        1: (0, 1),
        2: (7, 10),
        3: (1, 3),
        6: (0, 2),
    }.items():
        created_date = date(2026, month, 1)
        for line in range(line_count):
            orders.add(
                f"{month}-{line}",
                payer=KEY_ACCOUNT,
                erdat=created_date,
                issued=created_date if line < fulfilled_count else None,
            )
    scorecard_df = fill_rate.key_account_target_scorecard(
        spark, write_tables(tmp_path, **orders.tables)
    ).orderBy("mes")
    assert collect_rows(
        scorecard_df,
        "lineas_faltantes",
        "cumple_meta",
        "fill_rate_acumulado",
        "meses_bajo_meta",
    ) == [
        (1, False, 0, 1),
        (0, True, 7 / 11, 0),
        (2, False, 8 / 14, 1),
        (2, False, 8 / 16, 2),
    ]


def test_status_history_respects_document_creation_and_effective_dates(spark, tmp_path):
    orders = OrderBuilder()
    orders.add("1", vdatu=march_date(5))
    orders.follow(
        "1", "half", "J", units=5, erdat=march_date(2), wadat_ist=march_date(4)
    )
    orders.follow("1", "invoice", "M", erdat=march_date(8), fkdat=march_date(4))
    orders.follow(
        "1", "rest", "J", units=5, erdat=march_date(10), wadat_ist=march_date(15)
    )
    history_df = line_status_history(
        spark, write_tables(tmp_path, **orders.tables)
    ).drop("id_documento", "posicion")
    assert sorted(collect_rows(history_df)) == [
        (1, "Pendiente", MARCH, march_date(5), 5, False),
        (2, "Atrasado en curso", march_date(6), march_date(7), 2, False),
        (3, "Cumple parcial", march_date(8), march_date(9), 2, False),
        (4, "Cumplido", march_date(10), march_date(14), 5, False),
        (5, "Cumplido con atraso", march_date(15), TODAY, 221, True),
    ]

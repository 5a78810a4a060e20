"""Tests for deliveries, invoices, credit notes and freight, using synthetic orders and hand-computed results."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from millrace.plans.logistics import documents
from millrace.plans.logistics.freight import freight_cost_allocation
from millrace.plans.logistics.transports import (
    consolidator_freight,
    shipment_consolidation_groups,
)
from millrace.plans.sales.dashboards import rejection_reason_summary
from millrace.plans.sales.lines import (
    line_billing_rollup,
    line_closures,
    line_commercial_terms,
)
from millrace.plans.sales.orders import order_code_texts, order_fulfillment
from millrace.statements import build_statement
from tests.cases import OrderBuilder, make_flow_edge, march_date, make_records
from tests.support import (
    assert_equals_sql,
    collect_by_key,
    collect_rows,
    run_sql_statement,
    write_tables,
)


@pytest.fixture(scope="module")
def replica(tmp_path_factory):
    orders = OrderBuilder()
    terms = make_records(
        "posnr bstkd_e inco1",
        ("1", "own", "FOB"),
        ("2", None, None),
        ("000000", "header's", "CIF"),
    )
    orders.add("sale", (10, 5), payer="BUYER", vbkd=terms, vtweg="84", spart="01")
    folios = make_records(
        "tipdoc nfolio", ("FAE", "8"), ("FAE", "7"), ("GDE", "3"), ("XXX", "1")
    )
    orders.follow(
        "sale", "left", "J", units=6, wadat_ist=march_date(4), wbstk="C", zconfol=folios
    )
    orders.follow(
        "sale",
        "inv 2",
        "M",
        fkart="F2",
        fkdat=march_date(7),
        zconfol=folios,
        xblnr="FE:8",
    )
    orders.tables["vbfa"][-1]["vbtyp_v"] = "C"
    orders.follow(
        "sale",
        "inv 1",
        "M",
        fkart="F1",
        fkdat=march_date(6),
        zconfol=folios,
        xblnr="FE:1",
    )
    orders.follow("sale", "note", "M", fkart="ZNC", fkdat=march_date(9))
    orders.follow("sale", "return", "O", fkart="ZDV1", fkdat=march_date(11))
    orders.follow("inv 1", "cancellation", "N")
    orders.tables["vbfa"] += [
        make_flow_edge("sale", "inv 2", "M", posnn="2"),
        make_flow_edge("left", "inv 2", "M", vbtyp_v="J"),
        make_flow_edge("inv 2", "return", "O"),
    ]
    orders.add("waiting")
    orders.follow("waiting", "unissued", "J", wadat_ist=date(1, 1, 1), wbstk="C")
    orders.add("planned")
    orders.follow("planned", "plan", "J", units=10, wadat_ist=march_date(5))
    for line in orders.tables["vbap"]:
        line["abgru"] = "70"
    orders.tables["vbap"][0]["vbep"] = make_records(
        "etenr edatu", ("0002", march_date(2)), ("0001", march_date(20))
    )
    channel_texts = make_records("spras texto", ("E", "Retail"), ("S", "Minorista"))
    return write_tables(
        tmp_path_factory.mktemp("documents"),
        **orders.tables,
        vttk=make_records("tknum vttp", ("T2", ["left"]), ("T1", ["000left"])),
        masters=make_records(
            "tabla codigo textos",
            ("tvtwt", "84", channel_texts),
            ("tspat", "01", channel_texts[:1]),
        ),
    )


def test_classifies_credit_notes_and_returns_by_billing_type(spark, replica):
    line_df = line_billing_rollup(spark, replica).where(
        "id_documento = 'sale' AND posicion = '1'"
    )
    assert collect_rows(line_df.drop("id_documento", "posicion")) == [
        (
            "inv 1, inv 2, note",
            "F1, F2, ZNC",
            march_date(9),
            "S",
            "note",
            march_date(9),
            "S",
            "return",
            march_date(11),
            "S",
        )
    ]


def test_counts_active_invoices_once_and_excludes_credit_notes(spark, replica):
    assert collect_rows(documents.cancelled_invoice_lines(spark, replica)) == [
        ("sale", "1", 1, 1)
    ]


def test_lineage_uses_shortest_path(spark, replica):
    lineage_df = documents.document_flow_lineage(spark, replica).where(
        "id_documento = 'sale' AND item = '1'"
    )
    assert collect_by_key(lineage_df, "documento", "saltos", "es_final") == {
        **dict.fromkeys(["left", "inv 1", "inv 2"], (1, False)),
        **dict.fromkeys(["note", "return"], (1, True)),
        "cancellation": (2, True),
    }


def test_groups_orders_connected_by_shared_transports(spark, tmp_path):
    flow_edges = [
        make_flow_edge(order, delivery, "J")
        for order, delivery in ("3a", "2b", "2c", "1d", "4e", "5f")
    ]
    transports = make_records(
        "tknum vttp", ("T1", ["a", "b", None]), ("T2", ["c", "d", "d"]), ("T3", ["e"])
    )
    groups_df = shipment_consolidation_groups(
        spark, write_tables(tmp_path, vbfa=flow_edges, vttk=transports)
    )
    assert sorted(tuple(map(int, row)) for row in collect_rows(groups_df)) == [
        *((n, 1, 3, 2) for n in (1, 2, 3)),
        (4, 4, 1, 1),
    ]


def test_confirmed_goods_issue_requires_completed_movement_status(spark, replica):
    assert collect_by_key(
        documents.confirmed_goods_issue(spark, replica),
        "entrega",
        "fecha_salida",
        "solo_planificada",
    ) == {
        "left": (march_date(4), False),
        "unissued": (None, False),
        "plan": (None, True),
    }
    assert collect_rows(documents.ship_to_invoice_days(spark, replica)) == [
        ("left", march_date(4), 1, march_date(7), 3)
    ]


def test_invoice_reference_must_match_one_of_its_domestic_folios(spark, replica):
    results = collect_by_key(
        documents.fiscal_folio_match(spark, replica),
        "vbeln",
        "folio",
        "folios",
        "resultado",
    )
    assert [
        results[document_id] for document_id in ("inv 2", "inv 1", "left", "note")
    ] == [
        ("8", 2, "COINCIDE"),
        ("7", 2, "DIFIERE"),
        ("3", 1, "CON_FOLIO"),
        (None, 0, "SIN_FOLIO"),
    ]


def test_traces_returned_invoice_to_source_documents(spark, replica):
    columns = "factura devoluciones fecha_devolucion folio pedido entrega cliente fecha_salida transporte".split()
    assert collect_rows(
        documents.returned_invoice_monitor(spark, replica), *columns
    ) == [
        ("inv 2", 1, march_date(11), "7", "sale", "left", "BUYER", march_date(4), "T1")
    ]


def test_terms_fall_back_to_header_and_code_texts_use_spanish(spark, replica):
    assert sorted(
        collect_rows(
            line_commercial_terms(spark, replica).where("id_documento = 'sale'")
        )
    ) == [
        ("sale", "1", "own", "CIF", march_date(20)),
        ("sale", "2", "header's", "CIF", None),
    ]
    texts = collect_by_key(
        order_code_texts(spark, replica),
        "id_documento",
        "descripcion_canal",
        "descripcion_sector",
    )
    assert texts["sale"] == ("Minorista", None)


def test_derives_closure_category_and_order_status_from_shipped_quantity(
    spark, replica
):
    assert collect_by_key(
        line_closures(spark, replica).where("posicion = '1'"),
        "id_documento",
        "categoria_cierre",
    ) == {
        "sale": "Cerrado con despacho parcial",
        "waiting": "Cerrado sin despacho",
        "planned": "Cerrado con despacho completo",
    }
    summary_df = rejection_reason_summary(spark, replica)
    assert collect_rows(
        summary_df, "pedido_cerrado", "lineas", "lineas_sin_despacho"
    ) == [("S", 4, 2)]
    assert collect_by_key(
        order_fulfillment(spark, replica), "id_documento", "estado_envio_cabecera"
    ) == {
        "sale": "Despachado parcial",
        "waiting": "Planificado",
        "planned": "Despachado total",
    }


def test_freight_is_aggregated_by_carrier_and_allocated_by_weight(spark, tmp_path):
    orders = OrderBuilder()
    for order_id, material, units in (
        ("a", "HEAVY", 1),
        ("b", "HEAVY", 2),
        ("c", "UNWEIGHED", 5),
        ("d", "UNWEIGHED", 1),
    ):
        orders.add(order_id, material=material, issued=march_date(2), delivered=units)
    fields = "fknum fkpty tdlnr netwr waers"
    costs_with_duplicates = make_records(
        fields,
        ("1", "ZE18", "X", 1, "CLP"),
        ("1", "ZE18", "X", 9, "CLP"),
        ("2", "Z1", "Y", 3, "USD"),
    )
    transports = make_records(
        "tknum vttp vfkp",
        ("by weight", ["aJ", "bJ", "bJ", "cJ"], costs_with_duplicates),
        ("equally", ["cJ", "dJ"], make_records(fields, ("1", "Z1", "Y", -1, None))),
        ("empty", ["unknown"], make_records(fields, ("1", "ZE18", "X", 2, "CLP"))),
    )
    mara = make_records("matnr brgew gewei", ("HEAVY", 10, "KG"))
    replica = write_tables(tmp_path, **orders.tables, vttk=transports, mara=mara)
    assert collect_rows(consolidator_freight(spark, replica)) == [
        ("X", "CLP", None, 2, 2, 300)
    ]
    allocation_df = freight_cost_allocation(spark, replica).drop("posicion")
    assert collect_rows(allocation_df.orderBy("tknum", "waers", "id_documento")) == [
        ("by weight", "CLP", "a", 10, Decimal("33.33")),
        ("by weight", "CLP", "b", 20, Decimal("66.67")),
        ("by weight", "CLP", "c", 0, 0),
        ("by weight", "USD", "a", 10, 1),
        ("by weight", "USD", "b", 20, 2),
        ("by weight", "USD", "c", 0, 0),
        ("empty", "CLP", None, None, 200),
        ("equally", None, "c", 0, Decimal("-0.5")),
        ("equally", None, "d", 0, Decimal("-0.5")),
    ]


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_freight_allocations_sum_to_cost_and_are_within_a_cent_of_pro_rata_share(
    spark, request, source
):
    replica = request.getfixturevalue(source)
    allocation_df = freight_cost_allocation(spark, replica)
    expected_sql = (
        f"SELECT * EXCLUDE (cost) FROM ({build_statement('carried_freight')})"
    )
    assert_equals_sql(allocation_df.drop("importe"), replica, expected_sql)

    costs = {
        (row["tknum"], row["waers"]): Fraction(row["cost"])
        for row in run_sql_statement(replica, "carried_freight")
    }
    allocations = defaultdict(list)
    for transport, currency, weight, amount in collect_rows(
        allocation_df, "tknum", "waers", "kg", "importe"
    ):
        allocations[transport, currency].append(
            (Fraction(weight or 0), Fraction(amount))
        )
    for key, cost in costs.items():
        weights, amounts = zip(*allocations[key], strict=True)
        weights = weights if any(weights) else [1] * len(weights)
        assert sum(amounts) == cost
        assert all(
            100 * abs(allocated - cost * line_weight / sum(weights)) < 1
            for line_weight, allocated in zip(weights, amounts, strict=True)
        )

"""Tests for stock history, inventory provision valuation and stock allocation."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import groupby
from operator import itemgetter

import pytest

from millrace.plans.logistics.transports import truck_load_packing
from millrace.plans.supply.allocation import optimal_stock_allocation
from millrace.plans.supply.batches import inventory_provision_valuation
from millrace.plans.supply.extracts import merge_movement_extracts
from millrace.plans.supply.history import daily_stock_backfill
from millrace.plans.supply.stock import stock_family_report
from millrace.settings import Settings
from millrace.sources.published import PublishedTable
from tests.cases import (
    CAPITAL,
    KEY_ACCOUNT,
    TODAY,
    OrderBuilder,
    movement,
    place,
    make_records,
)
from tests.support import (
    assert_valid_truck_packing,
    collect_by_key,
    collect_rows,
    run_sql_statement,
    read_stored_rows,
    write_table,
    write_tables,
)


def test_stock_report_is_returned_and_stored_in_hierarchy_order(
    spark, sample, tmp_path
):
    expected = [
        row["material"] for row in run_sql_statement(sample, "stock_family_report")
    ]
    report_df = stock_family_report(spark, sample, output=str(tmp_path))
    (path,) = (
        PublishedTable(spark, tmp_path / "stock_family_report").locations().values()
    )
    assert [row["material"] for row in report_df.collect()] == expected
    assert [row["material"] for row in read_stored_rows(path)] == expected


def test_backfill_reconstructs_daily_stock_from_snapshot(spark, tmp_path):
    first_day = TODAY - timedelta(3)
    receipt = movement(1, TODAY, 4)
    replica = write_tables(
        tmp_path,
        vbak=[{"vbeln": "1", "auart": "ZPN"}],
        vbap=[{"vbeln": "1", "posnr": "1", "matnr": "M"}],
        mard=[{"matnr": "M", "werks": "TCDS", "lgort": "V001", "labst": Decimal(3)}],
        mseg=[
            receipt,
            receipt,
            movement(2, first_day, 100),
            movement(3, TODAY + timedelta(1), 100),
            movement(4, TODAY - timedelta(1), -5, lgort=None),
            movement(5, TODAY, 1, matnr="never ordered"),
        ],
    )
    history_df = daily_stock_backfill(
        spark, replica, Settings(first_day=first_day)
    ).orderBy("lgort", "fecha")
    assert [stock for (stock,) in collect_rows(history_df, "stock")] == [
        5,
        5,
        0,
        0,
        -1,
        -1,
        -1,
        3,
    ]


def test_backfill_partitions_by_month_and_rerun_overwrites_all_partitions(
    spark, tmp_path
):
    orders = OrderBuilder()
    orders.add("1")
    replica = write_tables(tmp_path / "in", **orders.tables, mard=[place("PLAIN", 3)])
    table = PublishedTable(spark, tmp_path / "daily_stock_backfill")
    for first_day, months in (
        (date(2026, 9, 30), ["2026-09-01", "2026-10-01"]),
        (TODAY, ["2026-10-01"]),
    ):
        daily_stock_backfill(
            spark, replica, Settings(first_day=first_day), str(tmp_path)
        )
        assert list(table.locations()) == months
    assert collect_rows(table.read(), "fecha", "stock") == [(TODAY, 3)]


def test_extract_merge_upserts_monthly_partitions_and_resumes_after_failure(
    spark, tmp_path
):
    august = date(2026, 8, 31)
    september = date(2026, 9, 30)
    extracts = [
        [
            movement(1, august, 1),
            movement(2, september, 2),
            movement(2, september, 2),
            movement(3, september, 3),
        ],
        [movement(3, september, 30), movement(4, TODAY, -4)],
    ]
    paths = [str(tmp_path / f"extract-{number}.parquet") for number in (1, 2)]
    output = str(tmp_path / "out")
    table = PublishedTable(spark, f"{output}/movements")

    write_table(tmp_path / "extract-1.parquet", "mseg", extracts[0])
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        merge_movement_extracts(spark, paths, output)
    initial_locations = table.locations()
    write_table(tmp_path / "extract-2.parquet", "mseg", extracts[1])
    for input_paths in (paths, paths, paths[:1], paths[1:]):
        summary_df = merge_movement_extracts(spark, input_paths, output)
        assert sorted(
            collect_rows(summary_df, "mes", "carga", "filas", "tardias", "neto")
        ) == [
            (date(2026, 8, 1), 1, 1, 1, 1),
            (date(2026, 9, 1), 1, 1, 1, 2),
            (date(2026, 9, 1), 2, 1, 1, 30),
            (date(2026, 10, 1), 2, 1, 0, -4),
        ]
    assert table.locations()["2026-08-01"] == initial_locations["2026-08-01"]
    assert table.locations()["2026-09-01"] != initial_locations["2026-09-01"]


def test_extract_merge_rejects_single_path_string(spark):
    with pytest.raises(TypeError):
        merge_movement_extracts(spark, "extract.parquet")


def test_provision_values_month_end_stock_at_last_known_cost(spark, tmp_path):
    def make_stock_row(material: str, location: str, units: int) -> dict:
        batches = [{"charg": "L", "clabs": Decimal(units)}]
        return {"matnr": material, "werks": "TCDS", "lgort": location, "mchb": batches}

    september = date(2026, 9, 1)
    october = date(2026, 10, 1)
    obsolete_fields = {"mtart": "Z901", "marc": [{"werks": "TCDS", "preno": "D"}]}
    costs = [
        ("M", date(2025, 1, 1), 100),
        ("M", october, 200),
        ("M", date(2026, 11, 1), 999),
    ]
    replica = write_tables(
        tmp_path,
        mara=[
            {
                "matnr": "M",
                **obsolete_fields,
                "mch1": [{"charg": "L", "ersda": date(2026, 4, 10)}],
            }
        ],
        mard=[
            make_stock_row("M", "V001", 4),
            make_stock_row("M", "V111", 1),
            make_stock_row("uncosted", "V111", 2),
            make_stock_row("sound", "V001", 9),
        ],
        mseg=[movement(1, date(2026, 10, 5), -6, charg="L")],
        ledger_costs=[
            {"matnr": m, "periodo": period, "costo_unitario": Decimal(cost)}
            for m, period, cost in costs
        ],
        booked_provision=[
            {
                "periodo": TODAY,
                "werks": "TCDS",
                "motivo": "DANO",
                "importe": Decimal(150),
            }
        ],
    )
    valuation_df = inventory_provision_valuation(
        spark, replica, Settings(first_day=september)
    )
    assert sorted(collect_rows(valuation_df.drop("werks", "lotes_posteriores"))) == [
        (september, "DANO", 2, 1, 3, 100, 100, 0, 100),
        (september, "OBSOLETO", 1, 0, 10, 1000, 250, 0, 250),
        (october, "DANO", 2, 1, 3, 200, 200, 150, 50),
        (october, "OBSOLETO", 1, 0, 4, 800, 400, 0, 400),
    ]


def test_provision_excludes_batches_created_after_period_end(spark, tmp_path):
    replica = write_tables(
        tmp_path,
        mara=[{"matnr": "M", "mch1": [{"charg": "L", "ersda": date(2026, 10, 1)}]}],
        mard=[place("M", 4, lgort="V111", mchb=make_records("charg clabs", ("L", 4)))],
        ledger_costs=make_records(
            "matnr periodo costo_unitario", ("M", date(2026, 1, 1), 100)
        ),
    )
    valuation_df = inventory_provision_valuation(
        spark, replica, Settings(first_day=date(2026, 9, 1))
    )
    assert collect_by_key(
        valuation_df,
        "periodo",
        "lotes",
        "lotes_posteriores",
        "cantidad",
        "provision_requerida",
    ) == {
        date(2026, 9, 1): (0, 1, 0, 0),
        date(2026, 10, 1): (1, 0, 4, 400),
    }


def test_allocation_follows_priority_and_includes_unallocated_lines(spark, tmp_path):
    orders = OrderBuilder()
    recent_fields = {"erdat": TODAY - timedelta(1)}
    orders.add("a blocked", cmgst="B", vdatu=TODAY, **recent_fields)
    orders.add("b other", vdatu=TODAY, **recent_fields)
    orders.add("c key", payer=KEY_ACCOUNT, **recent_fields)
    orders.add("d loaded", **recent_fields)
    orders.follow("d loaded", "delivery", "J")
    orders.add("no stock", (10, 0), material="SCARCE", **recent_fields)
    orders.add("rejected", **recent_fields)
    orders.tables["vbap"][-1]["abgru"] = "17"
    stock = [place("PLAIN", 12), place("PLAIN", 11, "TCDC")]
    transports = [{"tknum": "T", "vttp": ["delivery"]}]
    replica = write_tables(
        tmp_path, **orders.tables, mard=stock, vttk=transports, masters=[CAPITAL]
    )
    columns = "id_documento", "prioridad", "asignado", "por_traslado", "faltante"
    assert collect_by_key(optimal_stock_allocation(spark, replica), *columns) == {
        "d loaded": (1, 10, 0, 0),
        "c key": (2, 10, 8, 0),
        "b other": (3, 3, 3, 7),
        "a blocked": (4, 0, 0, 10),
        "no stock": (3, 0, 0, 10),
    }


@pytest.mark.parametrize("replica", ["sample", "awkward"])
def test_allocation_follows_priority_and_minimizes_transfers(spark, request, replica):
    replica_path = request.getfixturevalue(replica)
    stock = defaultdict(dict)
    for row in run_sql_statement(replica_path, "stock_buckets"):
        pooled_units = row["un_logistica_tcdc"] + row["un_logistica_tcd4"]
        stock[row["material"]] = {
            "TCDS": max(row["un_logistica_tcds"], 0),
            "TCDC_TCD4": max(pooled_units, 0),
        }
    rows = optimal_stock_allocation(spark, replica_path).toArrow().to_pylist()
    rows.sort(
        key=itemgetter(
            "material", "prioridad", "fecha_limite", "id_documento", "posicion"
        )
    )

    line_key = itemgetter("id_documento", "posicion")
    rejected_keys = {
        line_key(line)
        for line in run_sql_statement(replica_path, "domestic_order_lines")
        if (line["motivo_rechazo"] or "").strip() and line["status_credito"] != "B"
    }
    assert sorted((line_key(row), row["demanda"]) for row in rows) == sorted(
        (line_key(line), line["un_demanda_abierta_total"])
        for line in run_sql_statement(replica_path, "open_demand_lines")
        if line["material"] is not None
        and line["un_demanda_abierta_total"] > 0
        and line_key(line) not in rejected_keys
    )

    for material, lines in groupby(rows, key=itemgetter("material")):
        remaining_stock = sum(stock[material].values())
        allocated, transferred = defaultdict(Decimal), defaultdict(Decimal)
        for line in lines:
            assert (
                line["asignado"]
                == min(remaining_stock, line["demanda"])
                == line["demanda"] - line["faltante"]
            )
            assert (
                line["desde_centro_propio"] + line["por_traslado"] == line["asignado"]
            )
            assert line["camion"] is None or (
                line["transporte"] is None and line["asignado"] > 0
            )
            remaining_stock -= line["asignado"]
            allocated[line["centro_abastecedor"]] += line["asignado"]
            transferred[line["centro_abastecedor"]] += line["por_traslado"]
        assert transferred == {
            centre: max(units - stock[material].get(centre, 0), 0)
            for centre, units in allocated.items()
        }
    assert all(
        any(row[column] for row in rows)
        for column in ("por_traslado", "faltante", "camion", "transporte")
    )


@pytest.mark.parametrize("replica", ["sample", "awkward"])
def test_every_routed_order_is_packed_within_truck_capacity(spark, request, replica):
    replica_path = request.getfixturevalue(replica)
    routes = {
        row["id_documento"]: row
        for row in run_sql_statement(replica_path, "order_routing")
    }
    expected_loads = {
        row["id_documento"]: (max(row["m3_pedido"], 0), max(row["kg_pedido"], 0))
        for row in run_sql_statement(replica_path, "truck_occupancy")
        if routes[row["id_documento"]]["clase_camion"]
    }
    rows = truck_load_packing(spark, replica_path).toArrow().to_pylist()
    assert len(rows) == len(expected_loads)
    assert {
        row["id_documento"]: (row["m3_pedido"], row["kg_pedido"]) for row in rows
    } == expected_loads
    assert_valid_truck_packing(
        [row | routes[row["id_documento"]] for row in rows], ["zona_logistica", "fecha"]
    )

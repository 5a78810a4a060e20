"""Check that the production plan covers net demand exactly, never overlaps runs on a line, and minimizes delays."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise

import pytest

from millrace.plans.supply.production import production_line_plan
from millrace.sources.published import PublishedTable
from millrace.statements import build_statement
from tests.cases import TODAY, place
from tests.support import assert_equals_sql, collect_rows, run_sql, write_tables


def test_plan_matches_hand_computed_results(spark, tmp_path):
    # (material, days from the run date to the committed ship date, volume in cubic metres)
    demands = [
        ("A", -9, 3),
        ("A", 4, 8),
        ("B", 0, 60),
        ("C", 4, 24),
        ("bought in", 9, 1),
        (None, 9, 2),
        ("A", 5, 7),
    ]
    export_lines = [
        {
            "documento_de_ventas": str(i),
            "posicion_ped_venta": "10",
            "estado_pos": "PEND",
            "ctd_ped_m3": float(volume),
            "vol_producir_m3": str(volume),
            "fecha_embarque_comprometida": str(TODAY + timedelta(days_until_due)),
        }
        for i, (_, days_until_due, volume) in enumerate(demands)
    ]
    export_lines[-1]["booking"] = "already booked"
    line_specs = {1: (10, True), 2: (20, True), 3: (99, False), 4: (0, True)}
    replica = write_tables(
        tmp_path / "replica",
        export_lines=export_lines,
        vbap=[
            {"vbeln": f"{i:010}", "posnr": "000010", "matnr": material}
            for i, (material, *_) in enumerate(demands)
        ],
        mara=[
            {"matnr": material, "mtart": "Z901", "volum": Decimal("0.5"), "voleh": "M3"}
            for material in "ABC"
        ],
        mard=[place("A", 10), place("B", -5), place("C", 5, "TCP1", "PPT1")],
        production_lines=[
            {
                "linea": line,
                "mtart": "Z901",
                "m3_dia": Decimal(daily_capacity),
                "activa": is_active,
            }
            for line, (daily_capacity, is_active) in line_specs.items()
        ],
    )
    plan_df = production_line_plan(spark, replica, output=str(tmp_path))
    assert {
        (material, (due_date - TODAY).days): (
            *metrics,
            [tuple(round(value, 9) for value in run.values()) for run in runs],
        )
        for material, due_date, *metrics, runs in collect_rows(plan_df)
    } == {
        ("A", -9): (3, 0, False, 0, []),
        ("B", 0): (60, 60, False, 1, [(1, 20, 0, 2), (2, 40, 0, 2)]),
        ("A", 4): (8, 6, False, 0, [(1, 6, 2, 2.6)]),
        ("C", 4): (24, 24, False, 0, [(1, 4, 2.6, 3), (2, 20, 2, 3)]),
        ("bought in", 9): (1, 1, True, None, []),
        (None, 9): (2, 2, True, None, []),
    }
    first_line_df = (
        PublishedTable(spark, f"{tmp_path}/production_line_plan")
        .read(["1"])
        .orderBy("inicio")
    )
    assert collect_rows(first_line_df, "material") == [("B",), ("A",), ("C",)]


@pytest.mark.parametrize("replica", ["sample", "awkward"])
def test_plan_is_feasible_and_minimizes_delays(spark, request, replica):
    data_dir = request.getfixturevalue(replica)
    plan_df = production_line_plan(spark, data_dir)
    assert (
        assert_equals_sql(
            plan_df.drop("tramos"), data_dir, build_statement("production_needs")
        )
        > 0
    )

    material_types = dict(run_sql(data_dir, "SELECT matnr, mtart FROM mara")[1])
    active_lines_sql = "SELECT linea, mtart, m3_dia::DOUBLE FROM production_lines WHERE activa AND m3_dia > 0"
    line_specs = {
        line: (mtart, daily_capacity)
        for line, mtart, daily_capacity in run_sql(data_dir, active_lines_sql)[1]
    }
    intervals_by_line = defaultdict(list)
    split_counts = defaultdict(int)
    for (
        material,
        due_date,
        _,
        net_demand,
        has_no_line,
        delay_days,
        runs,
    ) in collect_rows(plan_df):
        assert sum(run["m3"] for run in runs) == pytest.approx(
            0 if has_no_line else float(net_demand)
        )
        split_counts[material_types.get(material), due_date] += len(runs) - 1
        for line, volume, start, end in map(dict.values, runs):
            assert line_specs[line] == (
                material_types[material],
                pytest.approx(volume / (end - start)),
            )
            assert 0 <= start < end <= (due_date - TODAY).days + 1 + delay_days + 1e-9
            intervals_by_line[line].append((start, end))
    assert all(
        prev[1] <= curr[0] + 1e-9
        for intervals in intervals_by_line.values()
        for prev, curr in pairwise(sorted(intervals))
    )
    assert all(
        n_splits < [mtart for mtart, _ in line_specs.values()].count(key[0])
        for key, n_splits in split_counts.items()
    )


def test_empty_sources_return_no_rows(spark, empty):
    assert production_line_plan(spark, empty).collect() == []

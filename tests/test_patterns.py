"""Compare frequent itemsets, change points and functional dependencies with brute-force results."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from millrace.operators.change_points import find_change_points
from millrace.operators.dependencies import profile_functional_dependencies
from millrace.operators.itemsets import find_frequent_itemsets
from millrace.plans.customs.market import customs_level_shifts
from millrace.plans.quality.materials import hierarchy_dependency_audit
from millrace.plans.sales.baskets import materials_ordered_together
from tests.cases import MARCH
from tests.support import collect_rows, write_tables


def powerset(items) -> list[tuple]:
    return [
        subset for size in range(len(items) + 1) for subset in combinations(items, size)
    ]


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = Random(0)
    baskets = [
        sorted(set(rng.choices(range(12), range(12, 0, -1), k=rng.randint(1, 9))))
        for _ in range(120)
    ]
    counts = Counter(subset for basket in baskets for subset in powerset(basket)[1:])
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = spark.createDataFrame(rows, ["basket", "item"])
    expected = sorted(
        (list(subset), count) for subset, count in counts.items() if count >= 4
    )
    assert max(len(subset) for subset, _ in expected) >= 4
    assert sorted(collect_rows(find_frequent_itemsets(basket_items_df, 4))) == expected


def test_association_rules_match_hand_computed_results(spark, tmp_path):
    orders = [
        ["A", "B", "C", "A"],
        ["A", "B", "C"],
        ["A", "B"],
        ["A", None],
        ["D"],
        [None],
    ]
    replica = write_tables(
        tmp_path,
        vbak=[
            {"vbeln": str(order_id), "auart": "ZPN", "vkorg": "CL11", "erdat": MARCH}
            for order_id in range(len(orders))
        ],
        vbap=[
            {"vbeln": str(order_id), "posnr": str(line_number), "matnr": material}
            for order_id, materials in enumerate(orders)
            for line_number, material in enumerate(materials)
        ],
    )
    rules = {
        row[:2]: row[2:]
        for row in collect_rows(
            materials_ordered_together(spark, replica, least_orders=2)
        )
    }
    assert len(rules) == 3 * 2 + 3
    assert rules["A", "B"] == pytest.approx((2, 3, 3 / 5, 3 / 4, 5 / 4))
    assert rules["A, B", "C"] == pytest.approx((3, 2, 2 / 5, 2 / 3, 5 / 3))
    assert rules["B, C", "A"] == pytest.approx((3, 2, 2 / 5, 1, 5 / 4))


@pytest.mark.parametrize("seed", range(20))
def test_change_points_match_brute_force_segmentation(seed):
    rng = np.random.default_rng(seed)
    values = rng.normal(size=1 + seed // 2).cumsum()
    penalty = rng.exponential()

    def compute_cost(change_points: tuple) -> float:
        segments = (
            values[start:end]
            for start, end in pairwise([0, *change_points, len(values)])
        )
        return sum(
            len(segment) * segment.var() for segment in segments
        ) + penalty * len(change_points)

    assert find_change_points(values, penalty) == list(
        min(powerset(range(1, len(values))), key=compute_cost)
    )


def test_detects_density_shift_and_ignores_noise_and_outliers(spark, tmp_path):
    rng = Random(0)

    def make_declaration(year: int, month: int, error_factor: float) -> dict:
        volume = error_factor * 1000 / (500 if (year, month) < (2024, 7) else 600)
        fob_value = rng.gauss(800, 20)
        measures = {
            "peso_neto": "1000",
            "volumen_m3": str(volume),
            "us_fob": str(fob_value),
        }
        return {"calmonth": f"{year}{month:02}", "tipo_familia": "MDF", **measures}

    months = [(year, month) for year in (2023, 2024, 2025) for month in range(1, 13)]
    replica = write_tables(
        tmp_path,
        customs=[
            make_declaration(*month, factor)
            for month in months
            for factor in (1, 1, 1000)
        ],
    )
    shifts = collect_rows(
        customs_level_shifts(spark, replica),
        "medida",
        "desde",
        "meses",
        "filas",
        "nivel",
        "cambio",
    )
    assert sorted(shifts) == [
        ("DENSIDAD", date(2023, 1, 1), 18, 54, pytest.approx(500), None),
        ("DENSIDAD", date(2024, 7, 1), 18, 54, pytest.approx(600), pytest.approx(1.2)),
        ("FOB_KG", date(2023, 1, 1), 36, 108, pytest.approx(0.8, rel=0.02), None),
    ]


def test_dependency_violations_equal_minimum_row_removals(spark):
    rng = Random(3)
    pairs = [(rng.choice([0, 1, None]), rng.randrange(2)) for _ in range(11)]
    rows = [
        {"a": a, "b": b, "c": ((a or 0) + b) % 2, "d": 5 if a == 0 else None}
        for a, b in pairs
    ]
    rows.append({"a": 0, "b": 0, "c": 7, "d": 7})

    def count_min_removals(lhs: tuple, rhs: str) -> int:
        def is_consistent(row_subset: tuple) -> bool:
            values = {
                (tuple(row[column] for column in lhs), row[rhs]) for row in row_subset
            }
            return len(values) == len(dict(values))

        return len(rows) - max(map(len, filter(is_consistent, powerset(rows))))

    candidate_fds = [
        (lhs, rhs) for lhs in powerset("abcd")[1:] for rhs in "abcd" if rhs not in lhs
    ]
    violations = {fd: count_min_removals(*fd) for fd in candidate_fds}
    valid_fds = {fd for fd in candidate_fds if violations[fd] <= 1}
    minimal_fds = {
        (lhs, rhs)
        for lhs, rhs in valid_fds
        if not any((subset, rhs) in valid_fds for subset in powerset(lhs)[:-1])
    }
    assert {(("a", "b"), "c"), (("a",), "d")} <= minimal_fds < valid_fds

    df = spark.createDataFrame(rows, "a int, b int, c int, d int")
    assert sorted(
        collect_rows(profile_functional_dependencies(df, list("abcd"), Decimal("0.1")))
    ) == sorted(
        (
            list(fd[0]),
            fd[1],
            len(rows),
            violations[fd],
            fd in valid_fds,
            fd in minimal_fds,
        )
        for fd in candidate_fds
    )


@pytest.mark.parametrize(
    "job",
    [materials_ordered_together, customs_level_shifts, hierarchy_dependency_audit],
)
def test_empty_sources_return_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []

"""Tests that sketch-based estimates stay within their error bounds relative to exact results."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from millrace.plans.sales.dashboards import (
    approx_customer_reach,
    approx_lead_time_percentiles,
)
from millrace.plans.supply.history import approx_busiest_materials
from millrace.sources.tables import read_table
from tests.support import collect_rows, run_sql_statement


@pytest.fixture(params=["sample", "awkward"])
def replica(request):
    return request.getfixturevalue(request.param)


def test_lead_time_percentiles_are_within_rank_error(spark, replica):
    zones = {
        row["id_documento"]: row["zona_logistica"]
        for row in run_sql_statement(replica, "order_routing")
    }
    lead_times = defaultdict(list)
    for line in run_sql_statement(replica, "dated_lines"):
        if line["fecha_envio"]:
            days = (line["fecha_envio"] - line["fecha_creacion"]).days
            lead_times[zones[line["id_documento"]], line["mes"]].append(days)

    rows = collect_rows(approx_lead_time_percentiles(spark, replica))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(days)) for key, days in lead_times.items()
    )
    for zone, month, line_count, *estimates in rows:
        days = lead_times[zone, month]
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in days
            assert (
                sum(value < estimate for value in days) / line_count <= quantile + 0.005
            )
            assert (
                sum(value <= estimate for value in days) / line_count
                >= quantile - 0.005
            )


def test_customer_reach_approximates_exact_distinct_count(spark, replica):
    customers = defaultdict(lambda: defaultdict(list))
    for line in run_sql_statement(replica, "dated_lines"):
        if line["material"] is not None:
            customers[line["material"]][line["mes"]].append(line["ship_to"])

    rows = collect_rows(approx_customer_reach(spark, replica))
    assert len(rows) == sum(map(len, customers.values()))
    for material, month, line_count, monthly, cumulative in rows:
        customers_to_date = {
            customer
            for order_month, customer_ids in customers[material].items()
            if order_month <= month
            for customer in customer_ids
        }
        assert line_count == len(customers[material][month])
        assert monthly == pytest.approx(
            len(set(customers[material][month]) - {None}), rel=0.03
        )
        assert cumulative == pytest.approx(len(customers_to_date - {None}), rel=0.03)


def test_busiest_materials_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, replica
):
    long_tail_df = spark.range(90_000).select(
        when(col("id") % 100 == 0, "just one percent")
        .otherwise(col("id").cast("string"))
        .alias("matnr"),
        lit("BIG").alias("werks"),
    )
    movements_df = read_table(spark, replica, "mseg").unionByName(
        long_tail_df, allowMissingColumns=True
    )
    exact_counts = Counter(
        collect_rows(movements_df.where("matnr IS NOT NULL"), "werks", "matnr")
    )
    plant_totals = Counter(plant for plant, _ in exact_counts.elements())

    rows = collect_rows(approx_busiest_materials(spark, {"mseg": movements_df}))
    assert {row[:2] for row in rows} >= {
        key
        for key, count in exact_counts.items()
        if 100 * count >= plant_totals[key[0]]
    }
    for plant, material, estimate, total in rows:
        assert total == plant_totals[plant]
        assert exact_counts[plant, material] >= 0.005 * total
        assert abs(estimate - exact_counts[plant, material]) <= 0.001 * total

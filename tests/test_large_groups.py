"""Compare skew-resistant operators with brute-force references, forcing groups to span multiple tasks."""

from __future__ import annotations

import statistics
from collections import defaultdict, deque
from decimal import Decimal
from random import Random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from millrace.operators.graphs import connected_components, shortest_paths
from millrace.operators.joins import attach, semi_join
from millrace.operators.kernels import local_forests
from millrace.operators.packing import assign_trucks
from millrace.operators.running import exact_median, forward_fill, with_running_total
from millrace.plans.exports.shipping import booking_reconciliation
from tests.cases import make_flow_edge
from tests.support import (
    assert_valid_truck_packing,
    collect_by_key,
    most_rows_in_a_step,
    get_physical_plan,
    collect_rows,
    session_options,
    write_tables,
    written_frames,
)


def reference_distances(edges: list[tuple], start) -> dict:
    adjacency = defaultdict(list)
    for origin, target in edges:
        adjacency[origin].append(target)
    distances, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for target in adjacency[node]:
            if target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


def test_null_join_keys_do_not_match(spark):
    df = spark.createDataFrame([("a",), ("",), (None,)], "key string")
    lookup_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, value int")
    assert collect_by_key(attach(df, lookup_df, "key"), "key", "value") == {
        "a": 1,
        "": None,
        None: None,
    }
    assert collect_rows(semi_join(df, lookup_df, "key")) == [("a",)]


def test_skew_join_applies_between_aggregations_on_join_key(spark, uncoalesced):
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", col("id") % 2 * col("id")
    )
    counts_df = df.groupBy("key").agg(count("*").alias("size"))
    result_df = (
        attach(df, counts_df, "key")
        .groupBy("key")
        .agg(F.sum(xxhash64("id") % col("size")))
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    }
    with session_options(spark, skew_join_conf):
        assert result_df.toArrow().num_rows == 30_001
    assert "skew=true" in get_physical_plan(result_df)


def test_running_totals_span_range_partitions(spark, uncoalesced):
    rng = Random(5)
    rows = [
        (rng.choice(["hot"] * 8 + ["a", None]), step, rng.choice([None, -2, 1, 7]))
        for step in range(900)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "name string, step int, amount long"
    )
    result_df = with_running_total(
        df, "amount", group=["name"], order=["step"], before="before", overall="overall"
    )

    totals, expected = defaultdict(int), {}
    for name, step, amount in rows:
        expected[step] = totals[name]
        totals[name] += amount or 0
    assert collect_by_key(result_df, "step", "before", "overall") == {
        step: (expected[step], totals[name]) for name, step, _ in rows
    }


def test_forward_fill_spans_range_partitions(spark, uncoalesced):
    rng = Random(7)
    names = rng.choices(["hot", "a", None], [8, 1, 1], k=900)
    rows = [
        (name, step, step if step % 200 == 50 else None, step % 3 or None)
        for step, name in enumerate(names)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "name string, step int, rare int, common int"
    )
    latest = defaultdict(lambda: (None, None))
    expected = {}
    for name, step, rare, common in rows:
        expected[step] = latest[name] = (
            rare or latest[name][0],
            common or latest[name][1],
        )
    filled_df = forward_fill(df, ["rare", "common"], group=["name"], order=["step"])
    assert collect_by_key(filled_df, "step", "rare", "common") == expected


def test_median_is_exact_for_odd_even_and_repeated_values(spark, uncoalesced):
    rng = Random(6)
    groups = {
        "one": [3.0],
        "two": [1.0, 4.0],
        None: [2.0, 2.0, 2.0, 9.0],
        "split": [1.0, 1.0, 5.0, 5.0],
    }
    groups |= {
        f"hot {size}": [float(rng.randint(0, 400)) for _ in range(size)]
        for size in (600, 601)
    }
    rows = [(name, x) for name, values in groups.items() for x in values]
    df = spark.createDataFrame(rows, "name string, x double")
    assert collect_by_key(
        exact_median(df, "x", ["name"]), "name", "count", "median"
    ) == {
        name: (len(values), statistics.median(values))
        for name, values in groups.items()
    }


@pytest.mark.parametrize("links_per_forest", [100, 10_000])
def test_connected_components_merge_chains_and_hubs_across_tasks(
    spark, uncoalesced, links_per_forest
):
    rng = Random(7)
    edges = [(f"chain {i:04d}", f"chain {i + 1:04d}") for i in range(600)]
    edges += [("hub", f"spoke {i}") for i in range(400)] + [("alone", "alone")]
    edges += [
        (f"n{rng.randrange(300)}", f"n{rng.randrange(300)}") for _ in range(170)
    ] * 2
    components_df = connected_components(
        spark.createDataFrame(edges, ["a", "b"]), links_per_forest
    )
    nodes_by_root = defaultdict(set)
    for node, root in collect_by_key(components_df, "node", "leader").items():
        nodes_by_root[root].add(node)

    undirected_edges = edges + [(b, a) for a, b in edges]
    assert set().union(*nodes_by_root.values()) == {
        node for node, _ in undirected_edges
    }
    assert all(
        nodes == reference_distances(undirected_edges, root).keys()
        for root, nodes in nodes_by_root.items()
    )


def test_shortest_paths_handle_long_chains_cycles_and_shortcuts(spark):
    edges = [(i, i + 1) for i in range(40)] + [
        (40, 0),
        (5, 5),
        (10, 14),
        (10, 14),
        (50, 51),
        (51, 50),
        (60, 12),
    ]
    origins = [0, 20, 50, 99]
    paths_df = shortest_paths(
        spark.createDataFrame(edges, ["origin", "target"]),
        spark.createDataFrame([(node,) for node in origins], ["origin"]),
    )
    expected = [
        (start, end, hops)
        for start in origins
        for end, hops in reference_distances(edges, start).items()
        if hops
    ]
    assert sorted(collect_rows(paths_df)) == sorted(expected)


def test_local_forests_limit_edges_held_in_memory():
    batches = [pd.DataFrame({"a": [i], "b": [i + 1]}) for i in range(5)]
    forests = list(local_forests(batches, links_per_forest=2))
    assert [sorted(forest["node"]) for forest in forests] == [
        [0, 1, 2],
        [2, 3, 4],
        [4, 5],
    ]
    assert all(forest["root"].nunique() == 1 for forest in forests)


def test_shortest_paths_avoid_row_explosion_at_hub_nodes(spark):
    chain = [(i, i + 1) for i in range(-12, 0)]
    edges = (
        chain
        + [(spoke, 0) for spoke in range(1, 501)]
        + [(0, spoke) for spoke in range(501, 1001)]
    )
    with written_frames() as writes:
        paths_df = shortest_paths(
            spark.createDataFrame(edges, ["origin", "target"]),
            spark.range(-12, -11).toDF("origin"),
        )
    assert paths_df.count() == 512
    assert max(most_rows_in_a_step(df) for _, df in writes) <= 2 * len(edges)


def test_booking_reconciliation_avoids_join_fanout_on_shared_deliveries(
    spark, tmp_path
):
    order_ids = [str(i) for i in range(1, 301)]
    sea_freight = {"shtyp": "ZCL1", "vsart": "32"}
    replica = write_tables(
        tmp_path,
        export_lines=[
            {"documento_de_ventas": n, "posicion_ped_venta": "1", "booking": f"b{n}"}
            for n in order_ids
        ],
        vbfa=[
            make_flow_edge(n, delivery, "J")
            for n in order_ids
            for delivery in ("hub", "twin" if int(n) > 150 else f"own{n}")
        ],
        vttk=[
            {"tknum": f"B{n}", "signi": f"B{n}", "vttp": ["hub", "twin"], **sea_freight}
            for n in order_ids
        ]
        + [
            {"tknum": f"C{n}", "signi": f"C{n}", "vttp": [f"own{n}"], **sea_freight}
            for n in order_ids
        ],
    )
    with written_frames() as writes:
        result_df = booking_reconciliation(spark, replica)
    assert max(
        map(most_rows_in_a_step, [result_df, *(df for _, df in writes)])
    ) <= 10 * len(order_ids)
    actual = collect_by_key(
        result_df, "documento_de_ventas", "bookings_transporte", "resultado"
    )
    assert actual == {n: (300 + (int(n) <= 150), "COINCIDE") for n in order_ids}


def test_large_group_is_packed_in_chunks_without_leaving_mergeable_trucks(spark):
    rng = Random(8)
    load_sizes = [
        (6, 10),
        (1, 60),
        (1, 5),
        (4, 40),
        (0, 0),
        (10, 100),
        (11, 1),
        (-1, 3),
    ]
    rows = [
        (
            f"{i:04d}",
            rng.choice(["hot"] * 9 + ["calm"]),
            *map(Decimal, rng.choice(load_sizes)),
            10,
            100,
        )
        for i in range(400)
    ]
    schema = "id_documento string, zone string, m3_pedido decimal, kg_pedido decimal, max_vol long, max_kg long"
    forward_result, reversed_result = (
        assign_trucks(spark.createDataFrame(data, schema), ["zone"], loads_per_task=25)
        .toArrow()
        .sort_by("id_documento")
        for data in (rows, rows[::-1])
    )
    assert forward_result.num_rows == len(rows)
    assert_valid_truck_packing(forward_result.to_pylist(), ["zone"])
    assert forward_result == reversed_result

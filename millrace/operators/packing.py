"""Bin packing of orders into trucks by volume and weight."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    get,
    greatest,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    udf,
    when,
    xxhash64,
    zip_with,
)

from millrace.operators.graphs import resolve_component_labels
from millrace.operators.joins import attach, union_by_name
from millrace.operators.kernels import first_fit
from millrace.operators.running import with_running_total
from millrace.sources.scratch import materialize


def assign_trucks(
    orders: DataFrame, group: Sequence[str], loads_per_task: int = 4000
) -> DataFrame:
    """Flag orders that exceed truck capacity as `excede`, and assign the rest a truck number `camion` within `group`.

    `orders` has `m3_pedido`, `kg_pedido`, `max_vol` and `max_kg`, with one truck size per group. No truck is
    overloaded, no two trucks in a group could be merged into one, and the result is deterministic.

    A large group is hashed into batches that are packed independently with first-fit decreasing. Trucks that could
    still be merged become the loads of the next iteration, until none remain or they all fit in one batch.
    """
    volume = greatest("m3_pedido", lit(0))
    weight = greatest("kg_pedido", lit(0))
    is_oversized = (volume > col("max_vol")) | (weight > col("max_kg"))
    orders = materialize(
        orders.withColumns(
            {"m3_pedido": volume, "kg_pedido": weight, "excede": is_oversized}
        )
    )

    size_cols = {
        "volume": "m3_pedido",
        "weight": "kg_pedido",
        "max_volume": "max_vol",
        "max_weight": "max_kg",
    }
    scaled_cols = {
        name: (col(column) * 1000).cast("long").alias(name)
        for name, column in size_cols.items()
    }
    loads = orders.where(~col("excede")).select(
        struct(*group, scaled_cols["max_volume"], scaled_cols["max_weight"]).alias(
            "fleet"
        ),
        col("id_documento").alias("node"),
        scaled_cols["volume"],
        scaled_cols["weight"],
    )
    leader_mappings = []
    for seed in count():
        packed = materialize(_pack_load_batches(loads, loads_per_task, seed))
        leader_mappings.append(packed.select("node", "leader"))
        pending = packed.where(col("hands") > 1)
        if pending.isEmpty():
            break
        trucks = pending.groupBy("fleet", col("leader").alias("node"))
        loads = _filter_mergeable_trucks(
            trucks.agg(F.sum("volume").alias("volume"), F.sum("weight").alias("weight"))
        )

    # Each truck is identified by its leader order, which sorts last in the truck and increments the truck counter.
    assigned = attach(
        orders, resolve_component_labels(leader_mappings), node="id_documento"
    ).withColumn("_counts", col("leader").eqNullSafe(col("id_documento")).cast("long"))
    sort_cols = ["leader", "_counts", "id_documento"]
    numbered = with_running_total(
        assigned, "_counts", group=group, order=sort_cols, before="camion"
    )
    return numbered.withColumn("camion", when(~col("excede"), col("camion") + 1)).drop(
        "leader", "_counts"
    )


def _pack_load_batches(loads: DataFrame, loads_per_task: int, seed: int) -> DataFrame:
    """Hash each fleet's loads into bounded batches, pack each batch, and label each load with its truck's `leader`."""
    batch_counts = loads.groupBy("fleet").agg(
        ceil(F.count("*") / loads_per_task).alias("hands")
    )
    fill = greatest(
        col("volume") / col("fleet.max_volume"), col("weight") / col("fleet.max_weight")
    )
    largest_first = sort_array(
        collect_list(struct(fill.alias("fill"), "node", "volume", "weight")), asc=False
    )
    batch = col("loads")
    leader_indices = udf(first_fit, "array<int>", useArrow=True)(
        batch["volume"], batch["weight"], "fleet.max_volume", "fleet.max_weight"
    )
    assigned = zip_with(
        batch,
        "placement",
        lambda load, idx: load.withField("leader", get(batch, idx)["node"]),
    )
    return (
        attach(loads, batch_counts, "fleet")
        .groupBy("fleet", "hands", pmod(xxhash64(lit(seed), "node"), "hands"))
        .agg(largest_first.alias("loads"))
        .withColumn("placement", leader_indices)
        .select("fleet", "hands", inline(assigned))
    )


def _filter_mergeable_trucks(trucks: DataFrame) -> DataFrame:
    """Filter to trucks with spare capacity for some truck's load in the same fleet, without pairwise comparisons.

    A running minimum of weight by volume gives the lightest load that fits each truck's free volume. Volumes are
    whole litres up to one truck's capacity, which bounds the window size regardless of the number of trucks.
    """
    free_volume = col("fleet.max_volume") - col("volume")
    volume_window = Window.partitionBy("fleet").orderBy("volume")
    min_weights = (
        union_by_name(
            [
                trucks.select("fleet", "volume", "weight"),
                trucks.select("fleet", free_volume.alias("volume")),
            ]
        )
        .groupBy("fleet", "volume")
        .agg(F.min("weight").alias("weight"))
        .select(
            "fleet", "volume", F.min("weight").over(volume_window).alias("lightest")
        )
    )
    within_weight_limit = col("weight") + col("lightest") <= col("fleet.max_weight")
    return (
        attach(trucks, min_weights, "fleet", volume=free_volume)
        .where(within_weight_limit)
        .drop("lightest")
    )

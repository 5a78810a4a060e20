"""First-in, first-out (FIFO) matching of supply to demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, inline, lit, struct, when

from millrace.operators.running import forward_fill, with_running_total


def match_fifo(lots: DataFrame) -> DataFrame:
    """Allocate supply to demand in FIFO order within each `queue`.

    `lots` has a `queue`, `is_supply`, a positive `quantity`, and a `lot` that orders and identifies the rows of one
    side. The result has one row per matched `supply` and `demand` with the allocated `quantity`, and one row per
    unmatched remainder of a lot, with null on the other side.

    Each lot is an interval of its side's running total, and matches are overlaps between supply and demand intervals.
    Every overlap ends where a lot ends, so a single sweep over the endpoints of both sides finds them all. This
    avoids pairwise comparisons and distributes a queue of any length across all tasks.
    """
    qty_type = lots.schema["quantity"].dataType
    end = col("end")
    is_supply = col("is_supply")
    cumulative = with_running_total(
        lots,
        "quantity",
        group=["queue", "is_supply"],
        order=["lot"],
        before="start",
        overall="total",
    ).withColumn("end", col("start") + col("quantity"))

    def make_interval(lower: Column, upper: Column, lot: Column) -> Column:
        return struct(
            lower.cast(qty_type).alias("start"),
            upper.cast(qty_type).alias("end"),
            lot.alias("lot"),
        )

    # An unbounded sentinel interval with a null lot follows each side's last lot, to match the other side's remainder.
    current = make_interval(col("start"), end, col("lot"))
    sentinel = make_interval(end, lit(None), lit(None))
    intervals = when(end == col("total"), array(current, sentinel)).otherwise(
        array(current)
    )
    endpoints = cumulative.select("queue", is_supply, inline(intervals)).select(
        "queue",
        is_supply,
        (-end).alias("backward"),
        when(is_supply, struct("start", "lot")).alias("supply"),
        when(~is_supply, struct("start", "lot")).alias("demand"),
    )
    filled = forward_fill(
        endpoints,
        ["supply", "demand"],
        group=["queue"],
        order=["backward", "is_supply"],
    )
    return filled.select(
        "queue",
        col("supply.lot").alias("supply"),
        col("demand.lot").alias("demand"),
        (-col("backward") - greatest("supply.start", "demand.start"))
        .cast(qty_type)
        .alias("quantity"),
    ).where(col("quantity") > 0)

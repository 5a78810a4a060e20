"""Running totals, forward fill and exact medians over groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    last,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from millrace.functions.numbers import or_zero
from millrace.sources.scratch import materialize


def with_running_total(
    df: DataFrame,
    value_col: str,
    *,
    group: Sequence[str],
    order: Sequence[str],
    before: str,
    overall: str | None = None,
) -> DataFrame:
    """Add `before`, the sum of `value_col` over the group's preceding rows, and optionally `overall`, the group total.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned evenly, regardless
    of group boundaries. Each partition is summed independently and offset by the group's subtotals in the
    preceding partitions. `order` must uniquely identify the rows within a group.
    """
    partitioned = _partition_by_range(df, group, order)
    group_window = Window.partitionBy(*group)
    preceding_ranges = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*group, "_range")
        .agg(F.sum(value_col).alias("_subtotal"))
        .select(
            struct(*group, "_range").alias("_piece"),
            F.sum("_subtotal").over(preceding_ranges).alias("_offset"),
            *(
                [F.sum("_subtotal").over(group_window).alias(overall)]
                if overall
                else []
            ),
        )
    )
    preceding_rows = (
        Window.partitionBy("_piece")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned.withColumn(before, F.sum(value_col).over(preceding_rows))
        .join(offsets, "_piece", "left")
        .withColumn(before, or_zero(before) + or_zero("_offset"))
        .drop("_piece", "_range", "_offset")
    )


def forward_fill(
    df: DataFrame, columns: Sequence[str], *, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Fill nulls in `columns` with the last preceding non-null value in the group.

    As in `with_running_total`, each partition is processed independently. Its leading nulls are then filled with
    the last values from the preceding partitions.
    """
    partitioned = _partition_by_range(df, group, order)
    last_values = (
        max_by(name, when(isnotnull(name), struct(*order))).alias(name)
        for name in columns
    )
    preceding_ranges = (
        Window.partitionBy(*group)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = struct(
        *(
            last(name, ignorenulls=True).over(preceding_ranges).alias(name)
            for name in columns
        )
    )
    initial_values = (
        partitioned.groupBy(*group, "_range")
        .agg(*last_values)
        .select(struct(*group, "_range").alias("_piece"), carry_over.alias("_carried"))
    )
    fill_window = (
        Window.partitionBy("_piece")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumns(
            {name: last(name, ignorenulls=True).over(fill_window) for name in columns}
        )
        .join(initial_values, "_piece", "left")
        .withColumns({name: coalesce(name, col("_carried")[name]) for name in columns})
        .drop("_piece", "_range", "_carried")
    )


def exact_median(df: DataFrame, value_col: str, group: Sequence[str]) -> DataFrame:
    """Compute the per-group `count`, `min`, `median` and `max` of a double column without nulls.

    Spark's `median` holds all of a group's values in one task's memory; this uses cumulative counts instead.
    """
    frequencies = df.groupBy(*group, value_col).agg(count("*").alias("_rows"))
    ranked = with_running_total(
        frequencies,
        "_rows",
        group=group,
        order=[value_col],
        before="_below",
        overall="_all",
    )
    count_below = col("_below")
    total_count = col("_all")
    is_middle_value = (2 * count_below <= total_count) & (
        2 * (count_below + col("_rows")) >= total_count
    )
    return ranked.groupBy(*group).agg(
        F.sum("_rows").alias("count"),
        F.min(value_col).alias("min"),
        avg(when(is_middle_value, col(value_col))).alias("median"),
        F.max(value_col).alias("max"),
    )


def _partition_by_range(
    df: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition `df`, adding the partition ID as `_range` and the (group, partition ID) key as `_piece`."""
    # Range boundaries are sampled, so materialize the result to give all consumers the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*group, *order).withColumn("_range", spark_partition_id())
    )
    return partitioned.withColumn("_piece", struct(*group, "_range"))
